"""Profiles of extracts as they land: rows, NULLs and new values of every column.

Each extract is read once. What is stored of it is one narrow row per column, with
a sketch of the column's distinct values. Sketches of different extracts merge, so
the number of distinct values up to any extract follows from the stored rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from claimwise.schemas import ENTITY_TABLES
from claimwise.session import run_folder
from claimwise.sources.store import Store, StoredTable
from claimwise.sources.tables import RawZone

PROFILES = "extract_profiles"
SKETCH_BITS = 14  # a standard error of 0.8%


def _comparable(field: StructField) -> Column:
    """The column as a type that sketches take, equal for equal values only."""
    kind = field.dataType.simpleString()
    value = F.unix_micros(field.name) if kind == "timestamp" else F.col(field.name)
    return value if kind in ("int", "bigint", "string", "timestamp") else value.cast("string")


def profile_extracts(rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """``(extract_id, column_name, position, row_count, null_count, sketch)`` of one table's rows for the given extracts."""
    wanted = rows.join(extracts.select("extract_id"), "extract_id", "left_semi").select(*rows.columns)
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(f.name).isNull()).alias("null_count"), F.hll_sketch_agg(_comparable(f), F.lit(SKETCH_BITS)).alias("sketch"),
        )
        for i, f in enumerate(rows.schema.fields)
    ]
    found = wanted.groupBy("extract_id").agg(F.array(*columns).alias("c")).select("extract_id", F.inline("c"))
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position")) for i, c in enumerate(rows.columns)]))
    every = extracts.select("extract_id", names.alias("c")).select("extract_id", "c.*")
    none = F.lit(0).cast("long")
    return every.join(found.drop("position"), ["extract_id", "column_name"], "left").select(
        "extract_id", "column_name", "position", F.coalesce("row_count", none).alias("row_count"), F.coalesce("null_count", none).alias("null_count"), "sketch"
    )


def profile_new_extracts(raw: RawZone, manifest: DataFrame, root: str) -> Store:
    """Profile the extracts of ``manifest`` that the store at ``root`` lacks and add them, all in one step."""
    store = Store(raw.spark, root)
    done = store.tables().get(PROFILES)
    new = manifest if done is None else manifest.join(store.frame(done).select("extract_id").distinct(), "extract_id", "left_anti")
    new = new.select("extract_id", "entity", "landed_at")
    parts = [
        profile_extracts(raw.table(table), new.filter(F.col("entity") == entity)).withColumn("entity", F.lit(entity))
        for entity, table in ENTITY_TABLES.items()
    ]
    added = store.write(reduce(DataFrame.unionByName, parts).join(new.select("extract_id", "landed_at"), "extract_id"))
    if done is None or added.rows:
        store.commit({PROFILES: StoredTable(added.schema, (done.folders if done else {}) | added.folders)})
    return store


def profile_history(profiles: DataFrame) -> DataFrame:
    """``(extract_id, column_name, row_count, null_count, distinct_so_far)``, distinct values counted in landing order."""
    landed = Window.partitionBy("entity", "column_name").orderBy("landed_at", "extract_id")  # a row per extract
    so_far = F.hll_union_agg("sketch").over(landed.rowsBetween(Window.unboundedPreceding, 0))
    return profiles.withColumn("distinct_so_far", F.coalesce(F.hll_sketch_estimate(so_far), F.lit(0))).select(
        "extract_id", "column_name", "row_count", "null_count", "distinct_so_far"
    )


def column_profile_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return profile_history(profile_new_extracts(raw, raw.extracts, run_folder(spark, "profiles")).read(PROFILES))
