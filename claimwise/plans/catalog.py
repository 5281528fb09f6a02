"""Serving the processed zone by name: registration, previews, SQL export,
declared shapes and schema drift.

Tables are registered as external Parquet tables (``USING parquet
LOCATION``), only when absent, and refreshed so that files republished under
the same location are visible to the next query. No step changes the
session's current database, except ``sql_export`` which switches for its
statement and always switches back.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimwise.functions.dates import AS_OF
from claimwise.plans import duckdb_sql as q
from claimwise.schemas import DECLARED, schema_of
from claimwise.session import run_folder
from claimwise.sources.csv import csv_scan, write_csv
from claimwise.sources.sinks import check_output_path, paths_read
from claimwise.sources.tables import RawZone, raw_table

# The catalog's declared columns of claim_data, as its DDL spells them.
CLAIM_DATA_DDL = "ClaimID string, PolicyID string, CustomerID string, ClaimAmount double, ClaimDate string"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> None:
    """Create ``database`` and one external Parquet table per ``{name: path}``, if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for name, path in paths.items():
        qualified = f"{_quote(database)}.{_quote(name)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION {_literal(path)}")
        spark.sql(f"REFRESH TABLE {qualified}")


def register_declared_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> None:
    """Make the processed tables at ``{name: path}`` queryable by name under exactly their declared columns.

    Each becomes a persistent view over its folder, created only when absent. The
    stored files keep all their columns, and what is published there later is what
    the next query sees. Declared columns that are not stored are NULL.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for name, path in paths.items():
        stored = {c.lower() for c in spark.read.parquet(path).columns}
        columns = ", ".join(
            f"CAST({_quote(f.name) if f.name.lower() in stored else 'NULL'} AS {f.dataType.simpleString()}) AS {_quote(f.name)}"
            for f in schema_of(DECLARED[name]).fields
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {_quote(database)}.{_quote(name)} AS SELECT {columns} FROM parquet.{_quote(path)}")


def column_fill(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """``(table_name, position, column_name, data_type, row_count, filled_count)`` of tables as queries by name see them."""
    parts = []
    for name in names:
        table = spark.table(f"{_quote(database)}.{_quote(name)}")
        entries = [
            F.struct(
                F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("row_count"), F.count(_quote(f.name)).alias("filled_count"),
            )
            for i, f in enumerate(table.schema.fields, 1)
        ]
        parts.append(table.agg(F.array(*entries).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return reduce(DataFrame.unionByName, parts)


def registered_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    parts = [
        spark.table(f"{_quote(database)}.{_quote(n)}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def table_preview(spark: SparkSession, table: str, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Every column of ``n`` rows of a registered table.

    Without ``order_by`` any ``n`` rows are correct (Spark stops reading once it
    has them); with it, the first ``n`` in that order, found by a distributed
    top-n that keeps ``n`` rows per task.
    """
    df = spark.table(table)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def table_locations(spark: SparkSession, database: str) -> list[str]:
    """Storage locations of the tables registered in ``database``; temporary views have none."""
    locations = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(t.name)}").collect()
        locations += [r["data_type"] for r in rows if r["col_name"] == "Location"]
    return locations


def sql_export(spark: SparkSession, sql: str, out: str, database: str | None = None) -> DataFrame:
    """Run ``sql`` (in ``database`` if given), store the result as CSV at ``out``
    and return it read back with the result's column names and types.

    An ``out`` equal to, inside or containing a table that the statement names,
    or the location of any table of the database, is refused before anything is
    written. As a line that is empty would be skipped, the NULLs of a one-column
    result are stored as ``\\N``.
    """
    previous = spark.catalog.currentDatabase()
    try:
        if database:
            check_output_path(out, table_locations(spark, database))
            spark.catalog.setCurrentDatabase(database)
        result = spark.sql(sql)
        schema = result.schema
        check_output_path(out, paths_read(result))
        null = "\\N" if len(schema) == 1 else ""
        write_csv(result, out, null)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return csv_scan(spark, out, schema, null)


def conform_schema(df: DataFrame, declared: str | StructType) -> DataFrame:
    """Present ``df`` under a declared column list: by name in any case, in declared order,
    cast to the declared types, with declared-but-missing columns as NULL."""
    schema = schema_of(declared) if isinstance(declared, str) else declared
    present = {c.lower() for c in df.columns}
    return df.select(*[
        (F.col(f.name) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _fold(name: str) -> str:
    return name.replace("_", "").lower()


def schema_drift(stored: StructType, declared: StructType) -> list[tuple]:
    """Differences between stored and declared columns, matched ignoring case and underscores."""
    by_fold = {_fold(f.name): f for f in declared.fields}
    seen = set()
    rows = []
    for f in stored.fields:
        d = by_fold.get(_fold(f.name))
        stored_type = f.dataType.simpleString()
        if d is None:
            rows.append((f.name, None, stored_type, "file_only"))
            continue
        seen.add(_fold(f.name))
        declared_type = d.dataType.simpleString()
        rows.append((f.name, declared_type, stored_type, "match" if declared_type == stored_type else "type_differs"))
    for f in declared.fields:
        if _fold(f.name) not in seen:
            rows.append((f.name, f.dataType.simpleString(), None, "declared_only"))
    return rows


DRIFT_SCHEMA = "column_name string, declared_type string, file_type string, finding string"


# ---------------------------------------------------------------- jobs

def _refreshed(spark: SparkSession, root: str) -> tuple[str, dict[str, str]]:
    from claimwise.plans.pipeline import refresh_processed_zone

    folder = run_folder(spark, "catalog")
    paths = refresh_processed_zone(spark, root, f"{folder}/processed", AS_OF)
    database = f"claims_{uuid.uuid4().hex[:10]}"
    register_tables(spark, database, paths)
    return database, paths


def register_processed_tables_job(spark: SparkSession, root: str) -> DataFrame:
    database, paths = _refreshed(spark, root)
    return registered_counts(spark, database, list(paths))


def declared_catalog_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """How many rows and values users find in every declared column of the refreshed tables."""
    from claimwise.plans.pipeline import refresh_processed_zone

    paths = refresh_processed_zone(spark, root, f"{run_folder(spark, 'declared')}/processed", AS_OF)
    database = f"declared_{uuid.uuid4().hex[:10]}"
    register_declared_tables(spark, database, paths)
    return column_fill(spark, database, list(paths))


def preview_processed_tables_job(spark: SparkSession, root: str) -> DataFrame:
    database, paths = _refreshed(spark, root)
    previews = {n: table_preview(spark, f"{_quote(database)}.{_quote(n)}") for n in paths}
    for name, df in previews.items():
        if name != "claims_with_details":
            df.collect()
    return previews["claims_with_details"]


def _claim_data_database(spark: SparkSession, root: str) -> str:
    database = f"claims_{uuid.uuid4().hex[:10]}"
    register_tables(spark, database, {"claim_data": f"{root.rstrip('/')}/claim_records.parquet"})
    return database


def table_preview_ordered_job(spark: SparkSession, root: str) -> DataFrame:
    database = _claim_data_database(spark, root)
    return table_preview(spark, f"{_quote(database)}.claim_data", 5, ["claim_id", "loaded_at"])


EXPORT_STATEMENT = (
    "select claim_id, policy_id, claim_date, claim_amount, status, description from claim_data"
)


def export_sql_result_job(spark: SparkSession, root: str) -> DataFrame:
    database = _claim_data_database(spark, root)
    return sql_export(spark, EXPORT_STATEMENT, f"{run_folder(spark, 'export')}/result", database)


def conform_declared_schema_job(spark: SparkSession, root: str) -> DataFrame:
    from claimwise.plans.processed import wide_table

    raw = RawZone(spark, root)
    return conform_schema(wide_table(raw.claims, raw.policies, raw.customers, AS_OF), DECLARED["claims_with_details"])


def schema_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    from claimwise.plans.pipeline import publish_processed

    claims = RawZone(spark, root).claims
    inputs = (f"{root.rstrip('/')}/claim_records.parquet",)
    path = publish_processed({"claim_data": claims}, run_folder(spark, "drift"), inputs)["claim_data"]
    stored = spark.read.parquet(path).schema
    return spark.createDataFrame(schema_drift(stored, schema_of(CLAIM_DATA_DDL)), DRIFT_SCHEMA)


def parquet_scan_raw_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "customer_records")


TABLE_PREVIEW_ORDERED_SQL = "SELECT * FROM claim_records ORDER BY claim_id, loaded_at LIMIT 5"

EXPORT_SQL_RESULT_SQL = (
    "SELECT claim_id, policy_id, claim_date, claim_amount, status, description FROM claim_records"
)

CONFORM_DECLARED_SCHEMA_SQL = f"""
SELECT c.claim_id, c.policy_id, p.customer_id, c.claim_amount, c.claim_date,
       CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name, u.dob,
       {q.age_of(q.date_of('u.dob'))} AS age, p.start_date, p.end_date,
       {q.duration_of(q.date_of('p.start_date'), q.date_of('p.end_date'))} AS duration_months
FROM claim_records c JOIN policy_records p ON c.policy_id = p.policy_id
JOIN customer_records u ON p.customer_id = u.customer_id
"""

PARQUET_SCAN_RAW_SQL = "SELECT * FROM customer_records"

REGISTER_PROCESSED_TABLES_SQL = """
SELECT 'claim_data' AS table_name, count(*) AS row_count FROM claim_records
UNION ALL SELECT 'customer_data', count(*) FROM customer_records
UNION ALL SELECT 'policies_data', count(*) FROM policy_records
UNION ALL SELECT 'claims_with_details', count(*) FROM claim_records c
  JOIN policy_records p ON c.policy_id = p.policy_id JOIN customer_records u ON p.customer_id = u.customer_id
"""


def _fill_sql(table: str, source: str, computed: dict[str, str]) -> str:
    """Counts per declared column of ``table``; columns that ``computed`` does not name are read from ``source`` as they are."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {i} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) AS row_count, count({computed.get(f.name, f.name)}) AS filled_count FROM {source}"
        for i, f in enumerate(schema_of(DECLARED[table]).fields, 1)
    )


_MISSING = {"first_name": "NULL", "last_name": "NULL"}
_AGE = {"age": q.date_of("dob")}
_DURATION = {"duration_months": f"{q.date_of('start_date')} - {q.date_of('end_date')}"}
_JOINED = (
    "(SELECT c.*, p.customer_id, p.start_date, p.end_date, u.dob FROM claim_records c "
    "JOIN policy_records p ON c.policy_id = p.policy_id JOIN customer_records u ON p.customer_id = u.customer_id)"
)
DECLARED_CATALOG_TABLES_SQL = " UNION ALL ".join([
    _fill_sql("claim_data", "claim_records", {"customer_id": "NULL"}),
    _fill_sql("customer_data", "customer_records", _MISSING | _AGE),
    _fill_sql("policies_data", "policy_records", _DURATION),
    _fill_sql("claims_with_details", _JOINED, _MISSING | _AGE | _DURATION),
])
