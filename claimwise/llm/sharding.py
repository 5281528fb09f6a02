"""Contiguous shards of nearly equal bytes, cut from global prefix sums.

Rows are range-partitioned by a total order and stored once. Each partition's
total gives the offset at which it starts, a running sum inside the partition
gives every row its global offset, and the shards are the equal parts of that
line. Nothing but one total per partition and one cut per shard leaves the
executors, and a group of equal rows of any size is spread over partitions.

Rows of one group (say, copies of one text) are neighbours in the order. A cut
that falls inside a group moves to the group's nearer edge when the group is
smaller than ``SLACK`` of a shard; a larger group is divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.tables import stored

SLACK = 0.01


def _with_offsets(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_at`` (bytes before the row) and ``_nth`` (rows before it) over the whole table."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        rows.repartitionByRange(partitions, *[F.col(c) for c in order]).withColumn("_part", F.spark_partition_id()),
        "shard-order",
    )
    totals = placed.groupBy("_part").agg(F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    return (
        placed.withColumn("_at", F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
        .withColumn("_nth", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "_part")  # one row per partition
        .withColumn("_at", F.col("_at") + F.col("_bytes_before"))
        .withColumn("_nth", F.col("_nth") + F.col("_rows_before"))
        .drop("_part", "_bytes_before", "_rows_before")
    )


def _cuts(placed: DataFrame, shards: int) -> list[float]:
    """The ``shards - 1`` offsets at which a new shard starts."""
    total = placed.agg(F.sum("_size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    if not total or not targets:
        return targets
    end = F.col("_at") + F.col("_size")
    step = total / shards
    crossed = F.floor((end - 1) / step) > F.floor((F.col("_at") - 1) / step)
    groups = placed.filter(crossed).select("_group").distinct()
    spans = placed.join(F.broadcast(groups), "_group").groupBy("_group").agg(F.min("_at"), F.max(end))  # one per cut at most
    edges = [(low, high) for _, low, high in spans.collect()]
    moved = []
    for cut in targets:
        low, high = next(((a, b) for a, b in edges if a < cut < b), (cut, cut))
        moved.append(min((low, high), key=lambda x: abs(x - cut)) if high - low <= SLACK * step else cut)
    return moved


def contiguous_shards(rows: DataFrame, size: Column, group: Column, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a row's positive weight, ``group`` a hash that equal content
    shares, and ``order`` names columns that order the rows of a group. Equal
    rows are kept, each with a slot of its own. An empty table gives no rows, and
    columns named ``shard`` or ``slot``, in any case, are replaced.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    packed = rows.select(
        F.struct("*").alias("_row"), size.cast("long").alias("_size"), group.alias("_group"), *[F.col(c).alias(k) for c, k in zip(order, keys)]
    )
    placed = stored(_with_offsets(packed, ["_group", *keys]), "shard-offsets")
    shard = F.lit(0)
    for cut in _cuts(placed, shards):
        shard = shard + (F.col("_at") + F.col("_size") / 2 > cut).cast("int")
    dealt = placed.withColumn("shard", shard)
    firsts = dealt.groupBy("shard").agg(F.min("_nth").alias("_first"))
    return (
        dealt.join(F.broadcast(firsts), "shard")  # one row per shard
        .withColumn("slot", F.col("_nth") - F.col("_first"))
        .select(*[F.col("_row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")], "shard", "slot")
    )


def text_bytes() -> Column:
    """UTF-8 bytes of ``text`` plus 1, so that every row weighs something; NULL counts as empty."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_assignment_job(spark, root: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; the texts themselves are not moved."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return contiguous_shards(documents, F.col("size"), F.col("text_hash"), ["doc_id"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``documents`` with all their columns, and the ``shard`` and ``slot`` of each row."""
    return contiguous_shards(documents, text_bytes(), F.xxhash64("text"), ["doc_id"], shards)
