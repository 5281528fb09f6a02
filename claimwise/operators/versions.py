"""Record versions: the latest row per key, exact de-duplication.

Each change to a record arrives as a new full row with a later ``loaded_at``.
The current row of a key is its row with the latest ``loaded_at``; rows that
share key and ``loaded_at`` are copies of one another.

``latest_per_key`` keeps the first row per record id in descending version
order. Spark trims each task's rows to one per key before the single
shuffle on the id, so a key with many versions is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMN = "loaded_at"
# Types whose equal values always have equal hashes, unlike 0.0 and -0.0.
DEALT_BY = ("string", "bigint", "int", "date", "timestamp")


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order_col: str = VERSION_COLUMN,
    versions_col: str | None = None,
) -> DataFrame:
    """One row per distinct ``key``: its row with the greatest ``order_col``.

    Rows tied on ``(key, order_col)`` are copies, so any of them is the
    current row. Without ``versions_col`` this is a ``row_number() = 1``
    filter, which Spark runs with a partial group limit before the shuffle:
    every task forwards at most one row per key, so the shuffle carries at
    most (keys x tasks) rows however many versions a key has, and columns the
    caller never uses are pruned from the scan.

    With ``versions_col`` the number of distinct versions (distinct
    ``order_col`` values) is added. It is counted from the key and version
    columns alone, with hash aggregations, and joined back on the key; both
    sides come out partitioned by the key.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    ranked = df.withColumn("_version_rank", F.row_number().over(latest_first))
    latest = ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")
    if not versions_col:
        return latest
    versions = (
        df.select(key, order_col).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(versions_col))
    )
    return latest.join(versions, key).select(*df.columns, versions_col)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column, NULLs included, kept once.

    Rows are dealt out by their columns before equal ones are looked for. As few rows
    are repeats, a task that looked among its input first would hold most of it in memory.
    """
    dealt_by = [name for name, kind in df.dtypes if kind in DEALT_BY]
    return (df.repartition(*dealt_by) if dealt_by else df).dropDuplicates()


def current_claims(claims: DataFrame) -> DataFrame:
    return latest_per_key(claims, "claim_id")


def current_policies(policies: DataFrame) -> DataFrame:
    return latest_per_key(policies, "policy_id")


def current_customers(customers: DataFrame) -> DataFrame:
    return latest_per_key(customers, "customer_id")
