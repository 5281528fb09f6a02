"""Upserting record versions into a current-state table.

The table holds one row per key, in a store of its own (``sources.store``) that is
divided by a hash of the key. Merging a batch keeps, per key, the row with the latest
version from the batch and the stored buckets that it touches, writes those buckets
to new folders and then switches readers to them in one step.

A batch row replaces a stored row only when its version is later, nothing is
deleted, and applying the same batch again changes nothing. A merge that stops at
any point leaves the table as it was, and is repaired by running it again.
Untouched buckets are never rewritten, so the cost follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.sources.store import Store

TABLE = "current"


def write_current_table(df: DataFrame, path: str, key: str, buckets: int | None = None) -> str:
    """Write the latest row per key of ``df`` as a new current-state table.

    ``buckets`` fixes how finely the table is divided at first; by default that follows its rows.
    """
    store = Store(df.sparkSession, path)
    store.commit({TABLE: store.write(df, key, buckets, latest=True)})
    return path


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(TABLE)


def merge_versions(spark: SparkSession, path: str, batch: DataFrame, key: str, buckets: int | None = None) -> str:
    """Merge ``batch`` into the current-state table at ``path``; a missing table is created from the batch."""
    store = Store(spark, path)
    table = store.tables().get(TABLE)
    if table is None:
        return write_current_table(batch, path, key, buckets)
    store.commit({TABLE: store.merge(table, batch)})
    return path
