"""Benchmark passages in training documents, found from their rarest terms.

A window is ``WINDOW`` consecutive words of a benchmark item (a shorter item is
one window). The documents' occurrences of the benchmark's terms are counted, and
every window is looked up from its rarest term: each occurrence of that term is
compared with the window, together with the words around it, as the texts are
read. No index is stored. A window occurs where all of its words follow in order
for a phrase match, or all of them lie within ``slack`` extra words on either side
for a proximity match.

Everything is DataFrame work. The texts stay where they are; a frequent passage
adds one posting per occurrence, and equal windows of many items are one window.

Defined results: NULL texts have no words and are never hit. Benchmark rows that
repeat count once. Hits of repeated rows of one ``doc_id`` are the same hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.tables import small_side, stored

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: str = "text") -> Column:
    """Words of letters, digits and anything beyond ASCII, with A-Z lower-cased; none for NULL."""
    parts = F.split(F.translate(text, UPPER, LOWER), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(item_id, words)``: the distinct windows of each item."""
    items = benchmark.select("item_id", terms().alias("all")).filter("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - WINDOW + 1))
    return (
        items.select("item_id", "all", F.explode(starts).alias("start"))
        .select("item_id", F.slice("all", F.col("start"), F.lit(WINDOW)).alias("words"))
        .distinct()
    )


def _rarest_terms(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(words, term, offset)``: each distinct window with its rarest term in the documents."""
    distinct = windows.select("words").distinct()
    placed = distinct.select("words", F.posexplode("words").alias("offset", "term"))
    vocabulary = placed.select("term").distinct()
    lengths = (
        documents.select(F.explode(terms()).alias("term")).join(small_side(vocabulary), "term").groupBy("term").agg(F.count("*").alias("postings"))
    )
    rarest = F.min(F.struct("postings", "offset", "term"))
    return (
        placed.join(lengths, "term")  # a window with a term that no document has is found by another term, or not at all
        .groupBy("words")
        .agg(rarest.alias("r"))
        .select("words", "r.term", "r.offset")
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, slack: int = 0) -> DataFrame:
    """``(doc_id, start, length, words, phrase)``: every window occurrence in ``documents``.

    ``start`` counts words from 0. With ``slack`` above 0, places that hold all
    words of a window within ``slack`` more words on either side are found too,
    with ``phrase`` false.
    """
    anchors = stored(_rarest_terms(documents, benchmark_windows(benchmark)), "window-anchors")
    wanted = anchors.select("term").distinct()
    reach = WINDOW - 1 + slack
    before = F.least(F.col("at"), F.lit(reach))
    postings = (
        documents.select("doc_id", terms().alias("all"))
        .select("doc_id", "all", F.posexplode("all").alias("at", "term"))
        .join(small_side(wanted), "term", "left_semi")
        .select("term", "doc_id", "at", before.alias("before"), F.slice("all", F.col("at") - before + 1, F.lit(2 * reach + 1)).alias("around"))
    )
    first = F.col("before") - F.col("offset")
    length = F.size("words")
    phrase = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, length) == F.col("words"))
    found = phrase
    if slack:
        low = F.greatest(first - slack, F.lit(0))
        near = F.slice("around", low + 1, first + length + slack - low)
        found = phrase | (F.size(F.array_except("words", near)) == 0)
    return postings.join(anchors, (postings["term"] == anchors["term"]) & found).select(
        "doc_id", (F.col("at") - F.col("offset")).alias("start"), length.alias("length"), "words", phrase.alias("phrase")
    )


def _covered(spans: Column) -> Column:
    """Words covered by an array of ``(start, end)`` spans, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["upto"], s["end"]).alias("upto"),
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["upto"], s["start"]))).alias("n"),
    )
    return F.aggregate(F.array_sort(spans), zero, step, lambda acc: acc["n"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they come from."""
    hits = stored(find_passages(documents, benchmark), "benchmark-hits")
    spans = F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    hit = hits.groupBy("doc_id").agg(_covered(spans).alias("n_hit"))
    items = (
        hits.select("doc_id", "words").distinct()
        .join(benchmark_windows(benchmark), "words")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        documents.select("doc_id", F.size(terms()).cast("long").alias("n_words"))
        .join(hit.join(items, "doc_id"), "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
    )


def contamination_job(spark, root: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """``documents`` without those that hold a window of any benchmark item of at least ``least_words`` words."""
    items = benchmark.filter(F.size(terms()) >= least_words)
    hit = stored(find_passages(documents, items).select("doc_id").distinct(), "contaminated")
    return documents.join(small_side(hit), "doc_id", "left_anti").select(*documents.columns)
