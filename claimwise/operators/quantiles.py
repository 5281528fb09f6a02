"""Exact percentiles per group without gathering a group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, and a policy type holds a third of all claims. Instead the
values are first counted per ``(group, value)`` (a partial aggregation that
collapses repeats before the shuffle), then a cumulative count in value order
is computed with the sliced ``running_sum``. The value at 0-based position
``k`` is the one whose cumulative range ``[cum - count, cum)`` contains ``k``;
the two neighbours of ``p * (n - 1)`` are looked up that way and interpolated
linearly, which is the usual continuous percentile definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators.ordered import running_sum


def exact_percentiles(
    df: DataFrame,
    groups: list[str],
    value: str,
    probs: dict[str, float],
    count_col: str | None = None,
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per group: ``count_col`` (if given) and one column per name in ``probs``.

    NULL values are ignored; NULL group values form their own group. With
    ``weight``, each row stands for that many occurrences of its value, so
    callers can pass already counted rows.
    """
    vals = df.filter(F.col(value).isNotNull())
    w = F.sum(weight) if weight else F.count(F.lit(1))
    counts = vals.groupBy(*groups, value).agg(w.alias("_w"))
    cum = running_sum(counts, groups, [value], "_w", "_cum", partitions)
    sizes = counts.groupBy(*groups).agg(F.sum("_w").alias("_n"))
    wanted = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in probs.items()
    ])
    targets = (
        sizes.select(*groups, "_n", F.explode(wanted).alias("t"))
        .select(*groups, "_n", F.col("t.name").alias("_name"), (F.col("t.p") * (F.col("_n") - 1)).alias("_pos"))
        .select(
            *[F.col(g).alias(f"_t_{g}") for g in groups], "_n", "_name", "_pos",
            F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi"),
        )
    )
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in groups]) if groups else F.lit(True)
    start = F.col("_cum") - F.col("_w")
    hits_lo = (start <= F.col("_lo")) & (F.col("_lo") < F.col("_cum"))
    hits_hi = (start <= F.col("_hi")) & (F.col("_hi") < F.col("_cum"))
    # Each row of ``cum`` is probed against its own group's few targets only.
    matched = cum.join(targets, same & (hits_lo | hits_hi), "inner").select(
        *[F.col(f"_t_{g}").alias(g) for g in groups], "_n", "_name", "_pos", "_lo",
        F.when(hits_lo, F.col(value)).alias("_vlo"),
        F.when(hits_hi, F.col(value)).alias("_vhi"),
    )
    picked = matched.groupBy(*groups, "_n", "_name", "_pos", "_lo").agg(
        F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi")
    )
    interpolated = picked.select(
        *groups, "_n", "_name",
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("_q"),
    )
    wide = interpolated.groupBy(*groups, "_n").pivot("_name", list(probs)).agg(F.first("_q"))
    cols = [*groups]
    if count_col:
        cols.append(F.col("_n").cast("bigint").alias(count_col))
    return wide.select(*cols, *[F.col(name).cast("double") for name in probs])
