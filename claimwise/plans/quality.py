"""Extract quality: orphans, near-miss keys, row validation and column profiles.

Validation never drops a row: each landed row gets the sorted list of the
checks it fails, valid rows go on typed to a clean table and invalid rows go
with their reasons to a quarantine table, so every row lands in exactly one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import AS_OF, parse_date_text, utc_date
from claimwise.functions.labels import (
    canonical_policy_type,
    canonical_region,
    canonical_status,
    normalized_key,
)
from claimwise.plans import duckdb_sql as q
from claimwise.session import run_folder
from claimwise.sources.tables import RawZone


def _known_ids(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ids, with a marker column for outer joins."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))


def _orphans(rows: DataFrame, row_key: str, ref_col: str, refs: DataFrame, label: str) -> DataFrame:
    versions = rows.select(row_key, "loaded_at", ref_col).dropDuplicates([row_key, "loaded_at"])
    joined = versions.join(_known_ids(refs, ref_col), ref_col, "left")
    reason = F.when(F.col(ref_col).isNull(), F.lit(f"null_{label}")).when(
        F.col("_known").isNull(), F.lit(f"unknown_{label}")
    )
    return joined.select(row_key, "loaded_at", ref_col, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claim versions whose policy is NULL or matches no policy row exactly."""
    return _orphans(claims, "claim_id", "policy_id", policies, "policy")


def orphan_policies(policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Policy versions whose holder is NULL or matches no customer row exactly."""
    return _orphans(policies, "policy_id", "customer_id", customers, "customer")


def orphan_claims_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return orphan_claims(raw.claims, raw.policies)


def orphan_policies_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return orphan_policies(raw.policies, raw.customers)


ORPHAN_CLAIMS_SQL = """
WITH v AS (SELECT DISTINCT ON (claim_id, loaded_at) claim_id, loaded_at, policy_id FROM claim_records)
SELECT claim_id, loaded_at, policy_id,
       CASE WHEN policy_id IS NULL THEN 'null_policy' ELSE 'unknown_policy' END AS reason
FROM v WHERE policy_id IS NULL OR policy_id NOT IN (SELECT policy_id FROM policy_records WHERE policy_id IS NOT NULL)
"""

ORPHAN_POLICIES_SQL = """
WITH v AS (SELECT DISTINCT ON (policy_id, loaded_at) policy_id, loaded_at, customer_id FROM policy_records)
SELECT policy_id, loaded_at, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM v WHERE customer_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM customer_records WHERE customer_id IS NOT NULL)
"""


# ---------------------------------------------------------------- key_case_mismatches

def key_case_mismatches(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claim versions whose policy id matches only after trimming and case folding."""
    versions = claims.select("claim_id", "loaded_at", "policy_id").dropDuplicates(["claim_id", "loaded_at"])
    unmatched = versions.filter(F.col("policy_id").isNotNull()).join(
        _known_ids(policies, "policy_id").drop("_known"), "policy_id", "left_anti"
    )
    folded = (
        policies.select("policy_id")
        .filter(F.col("policy_id").isNotNull())
        .groupBy(normalized_key("policy_id").alias("_folded"))
        .agg(F.min("policy_id").alias("matched_policy_id"))
    )
    return unmatched.join(folded, normalized_key("policy_id") == F.col("_folded")).select(
        "claim_id", "loaded_at", "policy_id", "matched_policy_id"
    )


def key_case_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return key_case_mismatches(raw.claims, raw.policies)


KEY_CASE_MISMATCHES_SQL = """
WITH v AS (SELECT DISTINCT ON (claim_id, loaded_at) claim_id, loaded_at, policy_id FROM claim_records),
f AS (SELECT lower(trim(policy_id)) AS k, min(policy_id) AS matched_policy_id FROM policy_records
      WHERE policy_id IS NOT NULL GROUP BY 1)
SELECT v.claim_id, v.loaded_at, v.policy_id, f.matched_policy_id
FROM v JOIN f ON lower(trim(v.policy_id)) = f.k
WHERE v.policy_id NOT IN (SELECT policy_id FROM policy_records WHERE policy_id IS NOT NULL)
"""


# ---------------------------------------------------------------- validation

def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the failed checks; a NULL check counts as passed."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def check_claims(claims: DataFrame) -> DataFrame:
    day = parse_date_text("claim_date")
    status = canonical_status("status")
    checks = [
        ("policy_id_missing", _blank("policy_id")),
        ("claim_date_invalid", day.isNull()),
        ("amount_missing", F.col("claim_amount").isNull()),
        ("amount_negative", F.col("claim_amount") < 0),
        ("status_invalid", status.isNull()),
    ]
    return claims.withColumn("reasons", _reasons(checks)).withColumn(
        "valid", F.size("reasons") == 0
    ).withColumn("claim_date_value", day).withColumn("status_value", status)


def check_policies(policies: DataFrame) -> DataFrame:
    start, end = parse_date_text("start_date"), parse_date_text("end_date")
    checks = [
        ("customer_id_missing", _blank("customer_id")),
        ("policy_type_invalid", canonical_policy_type("policy_type").isNull()),
        ("start_date_invalid", start.isNull()),
        ("end_date_invalid", F.col("end_date").isNotNull() & end.isNull()),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("premium_missing", F.col("premium").isNull()),
        ("premium_negative", F.col("premium") < 0),
    ]
    return (
        policies.withColumn("reasons", _reasons(checks))
        .withColumn("valid", F.size("reasons") == 0)
        .withColumn("start_value", start)
        .withColumn("end_value", end)
    )


def check_customers(customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    dob = parse_date_text("dob")
    checks = [
        ("name_missing", _blank("name")),
        ("dob_invalid", dob.isNull()),
        ("dob_in_future", dob > F.lit(as_of)),
        ("region_invalid", canonical_region("region").isNull()),
    ]
    return customers.withColumn("reasons", _reasons(checks)).withColumn(
        "valid", F.size("reasons") == 0
    ).withColumn("dob_value", dob)


def split_clean_and_quarantine(checked: DataFrame, folder: str) -> tuple[str, str]:
    """Write valid rows to ``<folder>/clean`` and the rest to ``<folder>/quarantine``.

    Every row lands in exactly one of them. Each table is written from a scan of its
    own: to write both from one, every task would first have to sort all its rows.
    """
    paths = f"{folder}/checked/valid=true", f"{folder}/checked/valid=false"
    for path, rows in zip(paths, (checked.filter("valid"), checked.filter("not valid"))):
        rows.drop("valid").write.mode("overwrite").parquet(path)
    return paths


def _validated(spark: SparkSession, checked: DataFrame, name: str, columns: list[str]) -> DataFrame:
    folder = run_folder(spark, name)
    split_clean_and_quarantine(checked, folder)
    landed = spark.read.parquet(f"{folder}/checked")
    # Partition discovery types the folder names; restore the boolean.
    landed = landed.withColumn("valid", F.col("valid").cast("boolean"))
    return landed.select(*columns)


def validate_claims_job(spark: SparkSession, root: str) -> DataFrame:
    checked = check_claims(RawZone(spark, root).claims)
    cols = ["claim_id", "loaded_at", "valid", "reasons", "claim_date_value", "status_value"]
    return _validated(spark, checked, "validate_claims", cols)


def validate_policies_job(spark: SparkSession, root: str) -> DataFrame:
    checked = check_policies(RawZone(spark, root).policies)
    cols = ["policy_id", "loaded_at", "valid", "reasons", "start_value", "end_value"]
    return _validated(spark, checked, "validate_policies", cols)


def validate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    checked = check_customers(RawZone(spark, root).customers)
    cols = ["customer_id", "loaded_at", "valid", "reasons", "dob_value"]
    return _validated(spark, checked, "validate_customers", cols)


def _reasons_sql(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_CLAIM_REASONS = _reasons_sql([
    ("policy_id_missing", "policy_id IS NULL OR trim(policy_id) = ''"),
    ("claim_date_invalid", f"{q.date_of('claim_date')} IS NULL"),
    ("amount_missing", "claim_amount IS NULL"),
    ("amount_negative", "claim_amount < 0"),
    ("status_invalid", f"{q.status_of('status')} IS NULL"),
])
VALIDATE_CLAIMS_SQL = f"""
SELECT claim_id, loaded_at, len({_CLAIM_REASONS}) = 0 AS valid, {_CLAIM_REASONS} AS reasons,
       {q.date_of('claim_date')} AS claim_date_value, {q.status_of('status')} AS status_value
FROM claim_records
"""

_POLICY_REASONS = _reasons_sql([
    ("customer_id_missing", "customer_id IS NULL OR trim(customer_id) = ''"),
    ("policy_type_invalid", f"{q.policy_type_of('policy_type')} IS NULL"),
    ("start_date_invalid", f"{q.date_of('start_date')} IS NULL"),
    ("end_date_invalid", f"end_date IS NOT NULL AND {q.date_of('end_date')} IS NULL"),
    ("end_before_start", f"{q.date_of('end_date')} < {q.date_of('start_date')}"),
    ("premium_missing", "premium IS NULL"),
    ("premium_negative", "premium < 0"),
])
VALIDATE_POLICIES_SQL = f"""
SELECT policy_id, loaded_at, len({_POLICY_REASONS}) = 0 AS valid, {_POLICY_REASONS} AS reasons,
       {q.date_of('start_date')} AS start_value, {q.date_of('end_date')} AS end_value
FROM policy_records
"""

_CUSTOMER_REASONS = _reasons_sql([
    ("name_missing", "name IS NULL OR trim(name) = ''"),
    ("dob_invalid", f"{q.date_of('dob')} IS NULL"),
    ("dob_in_future", f"{q.date_of('dob')} > {q.AS_OF_SQL}"),
    ("region_invalid", f"{q.region_of('region')} IS NULL"),
])
VALIDATE_CUSTOMERS_SQL = f"""
SELECT customer_id, loaded_at, len({_CUSTOMER_REASONS}) = 0 AS valid, {_CUSTOMER_REASONS} AS reasons,
       {q.date_of('dob')} AS dob_value
FROM customer_records
"""


# ---------------------------------------------------------------- column_profile

PROFILED_TABLES = ("claim_records", "policy_records", "customer_records")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
            F.col(f"_d{i}").alias("distinct_count"),
        )
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.col("_rows").alias("row_count"), F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "row_count",
        "e.null_count", "e.distinct_count",
    )


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    profiles = [column_profile(raw.table(t), t) for t in PROFILED_TABLES]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("claim_records", ["claim_id", "policy_id", "claim_date", "claim_amount", "status",
                                   "description", "loaded_at", "extract_id"]),
    _profile_sql("policy_records", ["policy_id", "customer_id", "policy_type", "start_date", "end_date",
                                    "premium", "loaded_at", "extract_id"]),
    _profile_sql("customer_records", ["customer_id", "name", "dob", "gender", "region", "loaded_at",
                                      "extract_id"]),
])


# ---------------------------------------------------------------- late_arriving_claims

LATE_ARRIVAL_DAYS = 60


def late_arriving_claims(claims: DataFrame, min_delay_days: int = LATE_ARRIVAL_DAYS) -> DataFrame:
    """Claims first reported more than ``min_delay_days`` after the date of loss.

    The delay runs from the loss date of the claim's current version to the
    arrival of its first version, so later corrections do not hide lag.
    """
    per_claim = claims.groupBy("claim_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max_by("policy_id", "loaded_at").alias("policy_id"),
        F.max_by("claim_date", "loaded_at").alias("claim_date"),
    )
    day = parse_date_text("claim_date")
    delay = F.datediff(utc_date("first_loaded_at"), day)
    return per_claim.select(
        "claim_id", "policy_id", day.alias("claim_date"), "first_loaded_at", delay.alias("delay_days")
    ).filter(F.col("delay_days") > min_delay_days)


def late_arriving_claims_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arriving_claims(RawZone(spark, root).claims)


LATE_ARRIVING_CLAIMS_SQL = f"""
WITH f AS (SELECT claim_id, min(loaded_at) AS first_loaded_at FROM claim_records GROUP BY 1),
c AS {q.CURRENT_CLAIMS}
SELECT c.claim_id, c.policy_id, {q.date_of('c.claim_date')} AS claim_date, f.first_loaded_at,
       CAST(date_diff('day', {q.date_of('c.claim_date')}, CAST(timezone('UTC', f.first_loaded_at) AS DATE)) AS INT) AS delay_days
FROM c JOIN f USING (claim_id)
WHERE date_diff('day', {q.date_of('c.claim_date')}, CAST(timezone('UTC', f.first_loaded_at) AS DATE)) > 60
"""


# ---------------------------------------------------------------- extract_load_reconciliation

ENTITY_OF_TABLE = {"claim_records": "claims", "policy_records": "policies", "customer_records": "customers"}


def extract_load_reconciliation(raw: RawZone) -> DataFrame:
    """Rows per extract in the raw tables against the manifest.

    ``finding`` is ``ok``, ``no_rows`` (listed, nothing loaded),
    ``not_in_manifest`` (rows carry an unlisted extract id) or
    ``entity_mismatch`` (rows sit in another entity's table).
    """
    counted = None
    for table, entity in ENTITY_OF_TABLE.items():
        part = raw.table(table).groupBy("extract_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "table_entity", F.lit(entity)
        )
        counted = part if counted is None else counted.unionByName(part)
    manifest = raw.extracts.select("extract_id", F.col("entity").alias("manifest_entity"))
    joined = manifest.join(counted, "extract_id", "full")
    finding = (
        F.when(F.col("manifest_entity").isNull(), F.lit("not_in_manifest"))
        .when(F.col("table_entity").isNull(), F.lit("no_rows"))
        .when(F.col("manifest_entity") != F.col("table_entity"), F.lit("entity_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "extract_id", "manifest_entity", "table_entity",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_loaded"), finding.alias("finding"),
    )


def extract_load_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_load_reconciliation(RawZone(spark, root))


EXTRACT_LOAD_RECONCILIATION_SQL = """
WITH t AS (SELECT extract_id, 'claims' AS table_entity, count(*) AS n FROM claim_records GROUP BY 1
           UNION ALL SELECT extract_id, 'policies', count(*) FROM policy_records GROUP BY 1
           UNION ALL SELECT extract_id, 'customers', count(*) FROM customer_records GROUP BY 1)
SELECT coalesce(m.extract_id, t.extract_id) AS extract_id, m.entity AS manifest_entity, t.table_entity,
       coalesce(t.n, 0) AS rows_loaded,
       CASE WHEN m.entity IS NULL THEN 'not_in_manifest' WHEN t.table_entity IS NULL THEN 'no_rows'
            WHEN m.entity <> t.table_entity THEN 'entity_mismatch' ELSE 'ok' END AS finding
FROM extract_files m FULL JOIN t ON m.extract_id = t.extract_id
"""
