"""Ordered scans within groups that may be arbitrarily large.

A window partitioned by a group key sends every row of a group to one task;
a fleet policy or customer holding a third of all rows would then become a
single task. These operators instead range-partition the rows by
``(group, order)``, so a large group is cut into consecutive slices that land
in different tasks. Each slice is scanned locally with an ordinary window, and
what crosses a slice boundary (a running total carried in, the first row of
the next slice) comes from a per-slice summary: only groups at a slice's
lower or upper edge can span slices, so that summary has at most a few rows
per partition and is broadcast with a size bound fixed by the partition
count, not by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.session import shared_root

PART = "_slice"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slice(df: DataFrame, groups: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Range-partition rows into slices and record each row's slice id.

    The slices are checkpointed to the shared checkpoint folder: the scan and
    its per-slice summaries read one materialized copy, so every branch sees
    the same slice boundaries (two separately planned range shuffles would
    sample their own), and a lost executor cannot re-slice differently.
    """
    shared_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in groups + order]
    sliced = df.repartitionByRange(_partitions(df, partitions), *keys).withColumn(
        PART, F.spark_partition_id()
    )
    return sliced.checkpoint(eager=True)


def _keys_match(groups: list[str], prefix: str, part: str | None = None) -> Column:
    """Slice id (if given) and group columns equal their ``prefix``-renamed copies, NULLs equal."""
    conds = [F.col(g).eqNullSafe(F.col(f"{prefix}{g}")) for g in groups]
    if part:
        conds.append(F.col(PART) == F.col(part))
    return reduce(lambda a, b: a & b, conds)


def _edge_groups(sliced: DataFrame, groups: list[str]) -> DataFrame:
    """Groups at the lower or upper edge of some slice: the only ones that can span slices."""
    g = F.struct(*[F.col(c) for c in groups])
    edges = sliced.groupBy(PART).agg(F.min(g).alias("lo"), F.max(g).alias("hi"))
    return (
        edges.select(F.explode(F.array("lo", "hi")).alias("g"))
        .select(*[F.col(f"g.{c}").alias(c) for c in groups])
        .distinct()
    )


def _edge_rows(sliced: DataFrame, groups: list[str]) -> DataFrame:
    edge = _edge_groups(sliced, groups).select(*[F.col(g).alias(f"_e_{g}") for g in groups])
    # At most two edge groups per slice, so this side is bounded by 2 x partitions.
    return sliced.join(F.broadcast(edge), _keys_match(groups, "_e_"), "left_semi")


def _running(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    value: str,
    out: str,
    how: str,
    partitions: int | None,
) -> DataFrame:
    agg = {"sum": F.sum, "max": F.max}[how]
    sliced = _slice(df, groups, order, partitions)
    seg = _edge_rows(sliced, groups).groupBy(PART, *groups).agg(agg(value).alias("_seg"))
    before = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg.select(
        F.col(PART).alias("_c_part"),
        *[F.col(g).alias(f"_c_{g}") for g in groups],
        agg("_seg").over(before).alias("_carry"),
    )
    # Join on uniquely named columns: carry derives from sliced, so columns
    # taken from the two frames by name could denote the same attribute.
    cond = _keys_match(groups, "_c_", "_c_part")
    # Bounded by the number of slices (at most three rows per slice).
    with_carry = sliced.join(F.broadcast(carry), cond, "left").drop("_c_part")
    local = Window.partitionBy(PART, *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    here = agg(value).over(local)
    if how == "sum":
        # As in SQL, the total is NULL only while every value so far is NULL;
        # a slice that starts with NULL values still carries the earlier total.
        total = F.when(here.isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(here, F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
        )
    else:
        total = F.greatest(here, F.col("_carry"))
    result = with_carry.withColumn(out, total)
    return result.drop("_carry", PART, *[f"_c_{g}" for g in groups])


def running_sum(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the row and all earlier rows of its group.

    ``order`` should be unique within a group; rows tied on it are summed in
    an arbitrary but consistent order.
    """
    return _running(df, groups, order, value, out, "sum", partitions)


def running_max(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` of the row and all earlier rows of its group.

    With a struct value this carries the latest row of some kind forward, e.g.
    the most recent event of a type before each row.
    """
    return _running(df, groups, order, value, out, "max", partitions)


def next_in_group(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    carried: list[str],
    prefix: str = "next_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carried``: that column of the next row
    of the same group in ``order`` (NULL for a group's last row)."""
    sliced = _slice(df, groups, order, partitions)
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carried])
    local = Window.partitionBy(PART, *groups).orderBy(*order)
    with_local = sliced.withColumn("_next", F.lead(payload).over(local))
    firsts = _edge_rows(sliced, groups).groupBy(PART, *groups).agg(F.min(payload).alias("_first"))
    following = Window.partitionBy(*groups).orderBy(PART)
    bridge = firsts.select(
        F.col(PART).alias("_b_part"),
        *[F.col(g).alias(f"_b_{g}") for g in groups],
        F.lead("_first").over(following).alias("_bridge"),
    )
    cond = _keys_match(groups, "_b_", "_b_part")
    # Bounded by the number of slices, as in running_sum.
    joined = with_local.join(F.broadcast(bridge), cond, "left")
    nxt = F.coalesce(F.col("_next"), F.col("_bridge"))
    out = joined
    for c in carried:
        out = out.withColumn(f"{prefix}{c}", nxt[f"_v_{c}"])
    return out.drop("_next", "_bridge", "_b_part", PART, *[f"_b_{g}" for g in groups])
