"""Record state and history: current versions, exact de-duplication, the
current wide table, status transitions, decision times and the customer
type-2 history.

Pairing a version with the next one of the same record uses the sliced
``next_in_group`` operator, so even a record with an extreme number of
versions is spread over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import AS_OF
from claimwise.functions.labels import canonical_policy_type, canonical_status
from claimwise.operators.ordered import next_in_group
from claimwise.operators.versions import (
    current_claims,
    current_customers,
    current_policies,
    distinct_rows,
    latest_per_key,
)
from claimwise.plans import duckdb_sql as q
from claimwise.plans.processed import wide_table
from claimwise.session import run_folder
from claimwise.sources.tables import RawZone, stored_copy


def claims_current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(RawZone(spark, root).claims, "claim_id", versions_col="versions")


def policies_current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(RawZone(spark, root).policies, "policy_id", versions_col="versions")


def customers_current_state_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(RawZone(spark, root).customers, "customer_id", versions_col="versions")


def _current_state_sql(table: str, key: str) -> str:
    return f"""
SELECT t.*, v.versions FROM {q.current(table, key)} t
JOIN (SELECT {key}, count(DISTINCT loaded_at) AS versions FROM {table} GROUP BY 1) v USING ({key})
"""


CLAIMS_CURRENT_STATE_SQL = _current_state_sql("claim_records", "claim_id")
POLICIES_CURRENT_STATE_SQL = _current_state_sql("policy_records", "policy_id")
CUSTOMERS_CURRENT_STATE_SQL = _current_state_sql("customer_records", "customer_id")


def dedupe_exact_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(RawZone(spark, root).claims)


DEDUPE_EXACT_REPEATS_SQL = "SELECT DISTINCT * FROM claim_records"


def current_claims_with_details(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """The wide table built from current versions only: each claim at most once."""
    # Stored first, so that adaptive execution can split a hot policy in the join with claims.
    policies = stored_copy(current_policies(policies), "policies")
    customers = stored_copy(current_customers(customers), "customers")
    return wide_table(current_claims(claims), policies, customers, as_of)


def current_claims_with_details_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return current_claims_with_details(raw.claims, raw.policies, raw.customers, AS_OF)


CURRENT_CLAIMS_WITH_DETAILS_SQL = f"""
SELECT p.customer_id, c.policy_id, c.claim_id, c.claim_date, c.claim_amount, c.status,
       p.policy_type, p.start_date, p.end_date, p.premium,
       {q.duration_of(q.date_of('p.start_date'), q.date_of('p.end_date'))} AS duration_months,
       u.name, u.dob, u.gender, u.region, {q.age_of(q.date_of('u.dob'))} AS age
FROM {q.CURRENT_CLAIMS} c
JOIN {q.CURRENT_POLICIES} p ON c.policy_id = p.policy_id
JOIN {q.CURRENT_CUSTOMERS} u ON p.customer_id = u.customer_id
"""


# ---------------------------------------------------------------- claim_status_transitions

def claim_status_transitions(claims: DataFrame) -> DataFrame:
    """Counts of (status, next status) over consecutive distinct versions of each claim.

    Pairing each version with the next uses the sliced ``next_in_group``, so
    a claim with any number of versions never has to fit in one task.
    """
    versions = claims.select(
        "claim_id", "loaded_at", canonical_status("status").alias("status_value")
    ).dropDuplicates(["claim_id", "loaded_at"])
    paired = next_in_group(versions, ["claim_id"], ["loaded_at"], ["loaded_at", "status_value"])
    return (
        paired.filter(F.col("next_loaded_at").isNotNull())
        .groupBy(F.col("status_value").alias("from_status"), F.col("next_status_value").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def claim_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_status_transitions(RawZone(spark, root).claims)


CLAIM_STATUS_TRANSITIONS_SQL = f"""
WITH v AS (SELECT DISTINCT claim_id, loaded_at, {q.status_of('status')} AS s FROM claim_records),
t AS (SELECT lag(s) OVER w AS from_status, s AS to_status, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY claim_id ORDER BY loaded_at))
SELECT from_status, to_status, count(*) AS transitions FROM t WHERE rn > 1 GROUP BY 1, 2
"""


# ---------------------------------------------------------------- time_to_decision

MICROS_PER_DAY = 86_400_000_000


def time_to_decision(claims: DataFrame) -> DataFrame:
    status = canonical_status("status")
    decided = status.isin("Approved", "Rejected")
    per_claim = claims.groupBy("claim_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min(F.when(decided, F.struct(F.col("loaded_at"), status.alias("s")))).alias("first_decision"),
    )
    return per_claim.filter(F.col("first_decision").isNotNull()).select(
        "claim_id",
        "first_loaded_at",
        F.col("first_decision.loaded_at").alias("decided_at"),
        F.col("first_decision.s").alias("decision"),
        (
            (F.unix_micros("first_decision.loaded_at") - F.unix_micros("first_loaded_at"))
            / F.lit(MICROS_PER_DAY)
        ).alias("days_to_decision"),
    )


def time_to_decision_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_decision(RawZone(spark, root).claims)


TIME_TO_DECISION_SQL = f"""
WITH v AS (SELECT claim_id, loaded_at, {q.status_of('status')} AS s FROM claim_records),
f AS (SELECT claim_id, min(loaded_at) AS first_loaded_at FROM v GROUP BY 1),
d AS (SELECT claim_id, loaded_at AS decided_at, s AS decision,
             row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at, s) AS rn
      FROM v WHERE s IN ('Approved', 'Rejected'))
SELECT f.claim_id, f.first_loaded_at, d.decided_at, d.decision,
       (epoch_us(d.decided_at) - epoch_us(f.first_loaded_at)) / 86400000000.0 AS days_to_decision
FROM f JOIN d ON d.claim_id = f.claim_id AND d.rn = 1
"""


# ---------------------------------------------------------------- customer_history_intervals

def decision_time_survival(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """``(policy_type, days, at_risk, decided, undecided_share)``: the share of claims still undecided after each number of days.

    The product-limit estimate: claims without a decision are followed until the
    latest row and then leave, undecided. Claims are counted per policy and number of
    days before the join, so a policy with very many is a few rows by then.
    """
    end = claims.agg(F.max("loaded_at")).first()[0]
    decision = F.when(canonical_status("status").isin("Approved", "Rejected"), F.col("loaded_at"))
    followed = claims.groupBy("claim_id").agg(
        F.min("loaded_at").alias("start"), F.min(decision).alias("decided_at"), F.max_by("policy_id", "loaded_at").alias("policy_id")
    )
    length = F.unix_micros(F.coalesce("decided_at", F.lit(end))) - F.unix_micros("start")
    counted = followed.groupBy("policy_id", F.floor(length / MICROS_PER_DAY).cast("int").alias("days")).agg(
        F.count("*").alias("ended"), F.count("decided_at").alias("decided")
    )
    types = current_policies(policies).select("policy_id", canonical_policy_type("policy_type").alias("policy_type"))
    by_day = counted.join(types, "policy_id", "left").groupBy("policy_type", "days").agg(F.sum("ended").alias("ended"), F.sum("decided").alias("decided"))
    order = Window.partitionBy("policy_type").orderBy("days")  # a row per number of days
    at_risk = F.sum("ended").over(order.rowsBetween(0, Window.unboundedFollowing))
    shares = by_day.withColumn("at_risk", at_risk).filter("decided > 0")
    share = F.product(1 - F.col("decided") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return shares.select("policy_type", "days", "at_risk", "decided", share.alias("undecided_share"))


def decision_time_survival_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return decision_time_survival(raw.claims, raw.policies)


DECISION_TIME_SURVIVAL_SQL = f"""
WITH e AS (SELECT max(loaded_at) AS latest FROM claim_records),
c AS (SELECT claim_id, min(loaded_at) AS start, min(loaded_at) FILTER (lower(trim(status)) IN ('approved', 'rejected')) AS decided_at
      FROM claim_records GROUP BY claim_id),
d AS (SELECT {q.policy_type_of('p.policy_type')} AS t, c.decided_at IS NOT NULL AS decided,
             CAST(floor((epoch_us(coalesce(c.decided_at, e.latest)) - epoch_us(c.start)) / 86400000000) AS INT) AS days
      FROM c CROSS JOIN e JOIN {q.CURRENT_CLAIMS} k ON k.claim_id = c.claim_id LEFT JOIN {q.CURRENT_POLICIES} p ON p.policy_id = k.policy_id),
g AS (SELECT t, days, count(*) FILTER (decided) AS decided, (SELECT count(*) FROM d o WHERE o.t IS NOT DISTINCT FROM d.t AND o.days >= d.days) AS at_risk
      FROM d GROUP BY t, days)
SELECT t AS policy_type, days, at_risk, decided, product(1 - decided / at_risk) OVER (PARTITION BY t ORDER BY days) AS undecided_share
FROM g WHERE decided > 0
"""


def customer_history_intervals(customers: DataFrame) -> DataFrame:
    """Type-2 history: every distinct customer version with its validity interval.

    A version is valid until the next version of the same customer arrives;
    the next version is found with the sliced ``next_in_group``.
    """
    versions = customers.dropDuplicates(["customer_id", "loaded_at"])
    paired = next_in_group(versions, ["customer_id"], ["loaded_at"], ["loaded_at"])
    return paired.select(
        "customer_id", "name", "dob", "gender", "region",
        F.col("loaded_at").alias("valid_from"),
        F.col("next_loaded_at").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def write_customer_history(customers: DataFrame, path: str) -> DataFrame:
    """Write the history table to ``path`` and return it as read back."""
    customer_history_intervals(customers).write.mode("overwrite").parquet(path)
    return customers.sparkSession.read.parquet(path)


def customer_history_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "customer_history")
    return write_customer_history(RawZone(spark, root).customers, out)


CUSTOMER_HISTORY_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT ON (customer_id, loaded_at) * FROM customer_records)
SELECT customer_id, name, dob, gender, region, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS NULL AS is_current
FROM v
"""
