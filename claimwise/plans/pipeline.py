"""The processed zone and the nightly chain.

``refresh_processed_zone`` reads the raw zone, derives age and duration with
one ``as_of`` for the whole run, and overwrites four Parquet tables. The
chain ``nightly_full_refresh`` lands CSV extracts, refreshes, registers the
tables in a database and previews each one. Every step replaces its output,
so a rerun after a stop at any step with the same ``as_of`` ends with the
same tables and no extra rows; any failing step raises.

Publishing four plain Parquet folders cannot be atomic as a set. A failure
raises and the remedy is a rerun with the same ``as_of``. ``publish_version``
publishes the same tables to a versioned store instead, which switches all of
them at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.plans.processed import claims_with_details, customer_age, policy_duration
from claimwise.session import run_folder
from claimwise.sources.landing import land_raw, raw_path
from claimwise.sources.sinks import check_output_path, overwrite_parquet, paths_read
from claimwise.sources.store import Store
from claimwise.sources.tables import RawZone

PROCESSED_TABLES = ("claim_data", "customer_data", "policies_data", "claims_with_details")


def processed_tables(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, as_of: dt.date
) -> dict[str, DataFrame]:
    customers_aged = customer_age(customers, as_of)
    policies_timed = policy_duration(policies)
    return {
        "claim_data": claims,
        "customer_data": customers_aged,
        "policies_data": policies_timed,
        "claims_with_details": claims_with_details(claims, policies_timed, customers_aged),
    }


def publish_processed(
    tables: dict[str, DataFrame], processed_root: str, inputs: tuple[str, ...]
) -> dict[str, str]:
    """Overwrite ``<processed_root>/<name>`` for every table; returns the paths.

    Every path is checked against ``inputs`` and what any of the tables reads
    before the first one is written.
    """
    root = processed_root.rstrip("/")
    paths = {name: f"{root}/{name}" for name in tables}
    read = [*inputs, *(path for df in tables.values() for path in paths_read(df))]
    for path in paths.values():
        check_output_path(path, read)
    for name, df in tables.items():
        overwrite_parquet(df, paths[name], inputs)
    return paths


def refresh_processed_zone(
    spark: SparkSession, raw_root: str, processed_root: str, as_of: dt.date | None = None
) -> dict[str, str]:
    """Full refresh from raw to processed; ``as_of`` defaults to today, fixed once."""
    as_of = as_of or dt.date.today()
    raw = RawZone(spark, raw_root)
    inputs = tuple(raw_path(raw_root, t) for t in ("claim_records", "policy_records", "customer_records"))
    tables = processed_tables(raw.claims, raw.policies, raw.customers, as_of)
    return publish_processed(tables, processed_root, inputs)


def publish_version(
    spark: SparkSession, claims: DataFrame, policies: DataFrame, customers: DataFrame, root: str, as_of: dt.date | None = None
) -> Store:
    """Refresh the processed tables as one new version of the store at ``root``.

    Readers of the store see all four tables of one run: those of the last run
    until this one is complete, then its own. Earlier versions stay readable.
    """
    store = Store(spark, root)
    store.publish(processed_tables(claims, policies, customers, as_of or dt.date.today()))
    return store


def published_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows read back from each published table: ``(table_name, row_count)``."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_processed_zone_job(spark: SparkSession, root: str) -> DataFrame:
    from claimwise.functions.dates import AS_OF

    paths = refresh_processed_zone(spark, root, run_folder(spark, "processed"), AS_OF)
    return spark.read.parquet(paths["claims_with_details"])


def nightly_full_refresh(
    spark: SparkSession,
    extracts: dict[str, str],
    zone_root: str,
    database: str,
    as_of: dt.date | None = None,
) -> dict[str, str]:
    """Land, refresh, register and preview; returns the published paths.

    ``extracts`` maps entity (claims, policies, customers) to its CSV folder.
    The raw zone goes to ``<zone_root>/raw`` and the processed zone to
    ``<zone_root>/processed``.
    """
    from claimwise.plans.catalog import register_tables, table_preview

    as_of = as_of or dt.date.today()
    root = zone_root.rstrip("/")
    land_raw(spark, extracts, f"{root}/raw")
    paths = refresh_processed_zone(spark, f"{root}/raw", f"{root}/processed", as_of)
    register_tables(spark, database, paths)
    for name in paths:
        table_preview(spark, f"`{database}`.`{name}`").collect()
    return paths


def run_pipeline(spark: SparkSession, root: str, as_of: dt.date | None = None) -> dict[str, str]:
    """Full refresh of a zone laid out as ``<root>/raw`` and ``<root>/processed``."""
    base = root.rstrip("/")
    return refresh_processed_zone(spark, f"{base}/raw", f"{base}/processed", as_of)
