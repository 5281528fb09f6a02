"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a line of slots, each filled with one block of ``total / SLOTS``
words. Golden-ratio points, mapped through the sources' cumulative targets,
name the source of each slot, so that every stretch of the mix has close to the
target shares. The slots of a source, ranked, take consecutive blocks of that
source's words: its documents in a shuffled but repeatable order, started over
when they run out. The last slot of a source ends where its target does, so a
source is taken to the word, and a document at most ``MOST_REPEATS`` times.

Everything is DataFrame work. The running word count of a source is computed
over slices of its hash order, so one huge source is spread over many tasks.

Defined results: a NULL source is a source of its own, sorted last; a document
without words has nothing to take; equal rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.tables import small_side, stored

SLOTS = 65_536
MOST_REPEATS = 3
SLICE_ROWS = 2_000
GOLDEN = 0.6180339887498949


def word_count() -> Column:
    """Words of ``text``: runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sizes: DataFrame) -> DataFrame:
    """Add ``weight``: 1, 2, 3, 1, ... over the sources in code-point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: shares of all words by weight.

    A source stops at ``MOST_REPEATS`` times its size and the others share the
    excess by weight. With sources sorted by limit over weight, those at their
    limit come first, and the common level is the highest of what each prefix
    of full sources leaves for the rest.
    """
    limit = MOST_REPEATS * F.col("source_size").cast("double")
    ratio = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = F.max("level").over(Window.partitionBy())
    return (
        sizes.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("target", F.least(limit, F.col("weight") * level))
        .drop("level")
    )


def _schedule(targets: DataFrame) -> DataFrame:
    """``(source_id, rank, position)`` of every slot: its source, the how-manieth of that source, its place in the mix."""
    spark = targets.sparkSession
    upto = F.sum("target").over(Window.orderBy("source_id")) - F.col("target")
    edges = targets.filter("target > 0").select((upto / F.col("total")).alias("at"), "source_id", F.lit(-1).alias("i"))
    points = spark.range(SLOTS).select(
        ((F.col("id") + 0.5) * GOLDEN % 1).alias("at"), F.lit(None).cast("int").alias("source_id"), F.col("id").alias("i")
    )
    found = F.last("source_id", ignorenulls=True).over(Window.orderBy("at", "i"))
    drawn = edges.unionByName(points).withColumn("source_id", found).filter("i >= 0 and source_id is not null")
    ranked = drawn.select(
        "source_id", (F.row_number().over(Window.partitionBy("source_id").orderBy("i")) - 1).alias("rank"), "i"
    )
    needed = targets.filter("taken > 0").select(
        "source_id", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("block")))).alias("rank")
    )
    # Points fall within a few slots of a source's share; slots it still lacks close the mix.
    position = F.coalesce("i", F.lit(SLOTS) + F.col("rank"))
    return needed.join(ranked, ["source_id", "rank"], "left").select("source_id", "rank", position.alias("position"))


def _in_shuffled_order(documents: DataFrame) -> DataFrame:
    """Add ``start``: the words before a document in its source's shuffled order."""
    slices = max(1, documents.count() // SLICE_ROWS)
    hashed = documents.withColumn("_h", F.xxhash64("doc_id", F.lit("mix")))
    hashed = hashed.withColumn("_slice", F.floor((F.col("_h") / 2.0**64 + 0.5) * slices))
    key = ["source_id", "_slice"]
    totals = hashed.groupBy(*key).agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*key, F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*key).orderBy("_h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    return running.join(starts, key).withColumn("start", F.col("start") + F.col("_before")).drop("_h", "_slice", "_before")


def mix_sources(documents: DataFrame, weigh=cycling_weights) -> tuple[DataFrame, DataFrame]:
    """The mixed documents and the pieces that make up the mix.

    ``documents`` has ``doc_id``, ``text`` and ``source``. ``weigh`` adds
    ``weight`` to the table of sources and their sizes. The first result has
    ``doc_id, source, size, source_size, target, source_id, start`` per
    document, the second ``position, source_id, start, doc_id, first_word,
    words``: which words of which document fill each slot of the mix.
    """
    sized = stored(documents.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    targets = source_targets(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = F.sum("source_size").over(Window.partitionBy())
    targets = stored(
        targets.withColumn("total", total)
        .withColumn("source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("total") / SLOTS)))
        .withColumn("taken", F.round("target").cast("long")),
        "mix-targets",
    )
    known = targets.withColumnRenamed("source", "_source")
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "weight", "total")
    placed = stored(_in_shuffled_order(placed), "mix-order")

    # A source's words run on in rounds; each document meets the slots that its words fall into.
    rounds = placed.filter("size > 0 and start < taken").withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1 - F.col("start")) / F.col("source_size"))))
    )
    begin = F.col("round") * F.col("source_size") + F.col("start")
    spans = rounds.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), F.col("taken")))
    cut = spans.withColumn(
        "rank", F.explode(F.sequence(F.floor(F.col("begin") / F.col("block")), F.floor((F.col("end") - 1) / F.col("block"))))
    )
    low = F.greatest("begin", F.col("rank") * F.col("block"))
    high = F.least("end", (F.col("rank") + 1) * F.col("block"))
    pieces = cut.join(_schedule(targets), ["source_id", "rank"]).select(
        "position", "source_id", "start", "doc_id", (low - F.col("begin")).alias("first_word"), (high - low).alias("words")
    )
    return placed, pieces


def mix_shares_job(spark, root: str) -> DataFrame:
    """How many words the mix takes from every document and in which slot it first does, with its source's size and target."""
    placed, pieces = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    key = ["source_id", "start"]  # no two documents with words start at the same place
    sums = pieces.groupBy(*key).agg(F.sum("words").alias("words"), F.min("position").alias("position"))
    taken = F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long")
    return placed.drop("taken").join(sums, key, "left").select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), F.when(F.col("size") > 0, F.col("position")).alias("position")
    )


def mixed_documents(documents: DataFrame, weigh=cycling_weights) -> DataFrame:
    """The rows of ``documents`` as often as the mix starts them: not at all, once, or repeated."""
    _, pieces = mix_sources(documents, weigh)
    copies = stored(
        pieces.filter("first_word = 0").groupBy("doc_id", "start").agg(F.count("*").alias("n")).groupBy("doc_id").agg(F.max("n").alias("_copies")),
        "mix-copies",
    )
    copies = small_side(copies.withColumnRenamed("doc_id", "_doc_id"))
    repeated = documents.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
