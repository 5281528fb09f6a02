"""Landing CSV extracts as the typed raw zone.

Each entity's extract folder is read with the table's declared schema (the
header must match it) and written as ``<raw_root>/<table>.parquet``, replacing
the previous load. The output paths are checked against every input folder
before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.schemas import ENTITY_TABLES, RAW_SCHEMAS
from claimwise.sources.csv import csv_scan
from claimwise.sources.sinks import check_output_path, overwrite_parquet


def raw_path(raw_root: str, table: str) -> str:
    return f"{raw_root.rstrip('/')}/{table}.parquet"


def land_raw(spark: SparkSession, sources: dict[str, str], raw_root: str, multi_line: bool = True) -> dict[str, str]:
    """Land ``{entity: csv_folder}`` into the raw zone; returns ``{entity: parquet path}``.

    ``multi_line=False`` splits large files over tasks, if no field holds line breaks.
    """
    targets = {entity: raw_path(raw_root, ENTITY_TABLES[entity]) for entity in sources}
    for target in targets.values():
        check_output_path(target, sources.values())
    for entity, folder in sources.items():
        table = ENTITY_TABLES[entity]
        overwrite_parquet(csv_scan(spark, folder, RAW_SCHEMAS[table], multi_line=multi_line), targets[entity], sources.values())
    return targets


def landed_counts(spark: SparkSession, landed: dict[str, str]) -> DataFrame:
    """Rows readable now from each landed table: ``(entity, row_count)``."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(entity).alias("entity"), "row_count"
        )
        for entity, path in landed.items()
    ]
    return reduce(DataFrame.unionByName, parts)
