"""Bounded-memory summaries: heavy hitters and reproducible sampling.

``heavy_hitters`` finds the most frequent keys in one pass with a mergeable
Misra-Gries summary of ``k`` counters per partition (Agarwal et al.,
"Mergeable Summaries", 2012). Each task folds its Arrow batches into at most
``k`` counters; whenever more than ``k`` keys are held, the (k+1)-th largest
count is subtracted from all and non-positive counters are dropped, and the
subtracted amount is remembered. The partition summaries (at most ``k`` rows
each) are then summed per key by an ordinary aggregation. For every key,

    summed counter <= true count <= summed counter + total subtracted,

and the total subtracted is at most ``n / (k + 1)`` for ``n`` counted rows.
Reporting ``summed counter + total subtracted`` therefore never underestimates
and overestimates by at most ``n / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "key string, counted long, subtracted long"


def _summarize(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        subtracted = 0
        for batch in batches:
            counts = batch[key].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters - cut
                counters = counters[counters > 0]
                subtracted += cut
        out = pd.DataFrame({"key": counters.index.astype(str), "counted": counters.values.astype("int64")})
        out["subtracted"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"key": [None], "counted": [0], "subtracted": [subtracted]})],
            ignore_index=True,
        )

    return summarize


def heavy_hitters(df: DataFrame, key: str, top: int, k: int = 1000) -> DataFrame:
    """The ``top`` keys by estimated frequency: ``(key, estimated_rows)``.

    NULL keys are not counted. ``estimated_rows`` is never below the true
    count and exceeds it by at most ``n / (k + 1)``, so any key whose true
    count beats the ``top``-th largest by more than that bound is returned.
    """
    summaries = df.select(key).mapInPandas(_summarize(key, k), SUMMARY_SCHEMA)
    merged = summaries.groupBy("key").agg(F.sum("counted").alias("counted"), F.sum("subtracted").alias("sub"))
    slack = merged.filter(F.col("key").isNull()).agg(F.coalesce(F.sum("sub"), F.lit(0))).first()[0]
    estimates = merged.filter(F.col("key").isNotNull()).select(
        F.col("key"), (F.col("counted") + F.lit(int(slack))).alias("estimated_rows")
    )
    return estimates.orderBy(F.desc("estimated_rows"), F.asc("key")).limit(top)


def _unit_hash(key: Column, seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) per key and seed."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def seeded_sample(
    df: DataFrame, key: str, fraction: float, seed: int, strata: str | None = None,
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """Keep each row with probability ``fraction`` (or its stratum's), independently.

    The draw is a hash of the row's key and the seed, not a random stream,
    so it does not depend on partitioning or row order: the same seed gives
    the same sample on any cluster, and a retried task draws the same rows.
    """
    p: Column = F.lit(fraction)
    if strata and fractions:
        for value, f in fractions.items():
            p = F.when(F.col(strata) == F.lit(value), F.lit(f)).otherwise(p)
    return df.filter(_unit_hash(F.col(key), seed) < p)
