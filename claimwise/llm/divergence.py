"""How the sources of a language differ from one another and from the language as a whole.

Every source of a language gives each term a share, smoothed by one occurrence.
Two shares ``p`` and ``q`` differ by ``(p - q)^2 / q``. All terms that occur equally
often in both places share that value, so it is worked out once per cell: a pair of
counts with the number of its terms.

- Between two sources, the values of all terms are summed up over the cells.
- Within a source, the cells are ranked by value: cells of equal value are merged,
  those that the ``REPORTED`` highest ranks do not reach are dropped by their
  cumulative number of terms, and only the rest are expanded to terms.

Terms are counted per task before anything moves, so a hot source adds no more rows
to a shuffle than its vocabulary. All arithmetic is on whole numbers.

Defined results: NULL text, language or source counts as empty. A source without
terms is compared like any other. A language without kept terms has differences
of 0 and no terms. Repeated rows count each. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.tables import small_side, stored
from claimwise.llm.words import pieces

LEAST_DOCUMENTS = 3
REPORTED = 200
PARTS = 1_000_000_000
HELD_TERMS = 1_000_000

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COUNTED = "lang string, source string, term string, n long, docs long"
RESULT = ["lang", "source", "part", "item", "value", "rank"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source; a NULL term stands for the pair itself."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in found.items():
            terms = pa.array([None, *(t.decode() for t in occurrences)], pa.string())
            many = lambda value: pa.array([value] * len(terms), pa.string())
            counts = [pa.array([0, *c], pa.int64()) for c in (occurrences.values(), map(docs.__getitem__, occurrences))]
            yield pa.RecordBatch.from_arrays([many(lang), many(source), terms, *counts], ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for piece in pieces(batch, "text"):
            for text, lang, source in zip(*(c.to_pylist() for c in piece.select(["text", "lang", "source"]).columns)):
                occurrences, docs = found.setdefault((lang or "", source or ""), (Counter(), Counter()))
                own = Counter(TERM.findall((text or "").encode().lower()))
                occurrences.update(own)
                docs.update(own.keys())
            if sum(len(docs) for _, docs in found.values()) > HELD_TERMS:
                yield from summed()
    yield from summed()


def _share(count: str, total: str, terms: str) -> str:
    """A term's share in billionths, smoothed by one occurrence of every term, at least 1."""
    return f"(1 + (cast({count} + 1 as decimal(28, 0)) * {PARTS}) div cast({total} + {terms} as decimal(28, 0)))"


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _between_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed difference of every two sources of a language.

    Terms with equal counts in all sources fold into one row first, so the pairs of
    sources are formed once per such row. Only terms that both sources hold are
    paired; a term missing from one or both is added from the counts of a single
    source and from the number of all terms.
    """
    folded = terms.groupBy("lang", "counts").agg(F.count("*").alias("m"))
    one = folded.select("lang", "m", "counts", F.explode("counts").alias("a"))
    alone = one.groupBy("lang", F.col("a.source").alias("source"), F.col("a.n").alias("n")).agg(F.sum("m").alias("m"))
    both = (
        one.select("lang", "m", "a", F.explode("counts").alias("b"))
        .filter("a.source <> b.source")
        .groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), F.col("a.n").alias("n"), F.col("b.n").alias("o"))
        .agg(F.sum("m").alias("m"))
    )
    held = groups.select("lang", "source", "terms", F.col("total").alias("n_total"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("o_total"))
    pairs = held.join(other, "lang").filter("source <> item")  # the rows of the result
    zero = F.lit(0).cast("long")
    cells = [
        pairs.withColumns({"n": zero, "o": zero, "m": F.col("terms"), "kind": F.lit("none")}),
        pairs.join(alone, ["lang", "source"]).withColumns({"o": zero, "kind": F.lit("own")}),
        pairs.join(alone.select("lang", F.col("source").alias("item"), F.col("n").alias("o"), "m"), ["lang", "item"]).withColumns({"n": zero, "kind": F.lit("other")}),
        pairs.join(both, ["lang", "source", "item"]).withColumn("kind", F.lit("both")),
    ]
    columns = ["lang", "source", "item", "terms", "n_total", "o_total", "n", "o", "m", "kind"]
    every = cells[0].select(*columns)
    for cell in cells[1:]:
        every = every.unionByName(cell.select(*columns))
    shares = {name: F.expr(_share(count, total, "terms")) for name, count, total in (("p", "n", "n_total"), ("q", "o", "o_total"), ("p0", "0", "n_total"), ("q0", "0", "o_total"))}
    # A term's counts replace the zeros that "none" gave it, first one, then the other, then both.
    filled = every.filter("terms > 0").withColumns(shares).select(
        "lang", "source", "item", "m",
        F.when(F.col("kind") == "none", _difference("p0", "q0"))
        .when(F.col("kind") == "own", _difference("p", "q0") - _difference("p0", "q0"))
        .when(F.col("kind") == "other", _difference("p0", "q") - _difference("p0", "q0"))
        .otherwise(_difference("p", "q") - _difference("p", "q0") - _difference("p0", "q") + _difference("p0", "q0"))
        .alias("f"),
    )
    exact = F.col("f").cast("decimal(19, 0)") * F.col("m").cast("decimal(18, 0)")
    sums = filled.groupBy("lang", "source", "item").agg(F.sum(exact).cast("long").alias("value"))
    return pairs.select("lang", "source", "item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def _typical_terms(terms: DataFrame, groups: DataFrame, reported: int) -> DataFrame:
    """``(lang, source, item, value)`` of the terms that may be among the ``reported`` highest of their source."""
    cell = ["lang", "source", "n", "all"]
    rows = terms.select("lang", "term", "all", F.explode("counts").alias("c")).select("lang", "c.source", "c.n", "all", "term")
    shares = {"p": F.expr(_share("n", "total", "terms")), "q": F.expr(_share("all", "lang_total", "terms"))}
    cells = rows.groupBy(*cell).agg(F.count("*").alias("m")).join(groups, ["lang", "source"]).withColumns(shares)
    cells = cells.filter("p > q").select(*cell, "m", _difference("p", "q").alias("value"))
    highest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    merged = cells.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
    # Every value has a term or more, so the first values are enough, and a task keeps no more of them.
    merged = merged.withColumn("nth", F.row_number().over(highest)).filter(F.col("nth") <= reported)
    before = F.coalesce(F.sum("m").over(highest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = merged.withColumn("before", before).filter(F.col("before") < reported).select("lang", "source", "value")
    wanted = cells.join(reached, ["lang", "source", "value"]).select(*cell, "value")
    return rows.join(small_side(wanted), cell).select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, reported: int = REPORTED) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` over ``documents(text, lang, source)``.

    Part ``pair`` ranks the other sources of the language by their difference, part
    ``term`` the ``reported`` terms that a source uses most beyond the language.
    A language keeps the terms in at least ``least_documents`` of its documents.
    """
    counted = documents.select("text", "lang", "source").mapInArrow(_count_terms, COUNTED)
    counted = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence-counts")
    # One entry per source of the language at most.
    by_source = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    terms = counted.filter("term is not null").groupBy("lang", "term").agg(by_source, F.sum("n").alias("all"), F.sum("docs").alias("docs"))
    terms = stored(terms.filter(F.col("docs") >= least_documents).drop("docs"), "divergence-terms")

    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    groups = counted.filter("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "divergence-groups")

    parts = [
        _between_sources(terms, groups).withColumn("part", F.lit("pair")),
        _typical_terms(terms, groups, reported).withColumn("part", F.lit("term")),
    ]
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(place)) for part in parts]
    return ranked[0].select(*RESULT).unionByName(ranked[1].filter(F.col("rank") <= reported).select(*RESULT))


def source_divergence_job(spark, root: str) -> DataFrame:
    """Differences between the sources of every language, and each source's 200 most typical terms."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
