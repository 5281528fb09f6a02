"""The processed zone: customer age, policy duration and the wide claims table.

``claim_data`` is the claims extract unchanged, ``customer_data`` adds
``age``, ``policies_data`` adds ``duration_months``, and
``claims_with_details`` joins every claim row to every policy row with the same
``policy_id`` and every customer row with that policy's ``customer_id``. Ids
match exactly (case and spaces count) and NULL never matches, so orphans drop
out of the wide table while the three entity tables keep every row.

Both joins are plain shuffled equi-joins. The policy and customer sides grow
with the data, so no side is forced to broadcast; Spark broadcasts on its own
only below its size threshold. One fleet policy carries a large share of all
claims, so its shuffle partition is skewed; adaptive execution detects the
oversized partition from the shuffle statistics and splits it across tasks
(``spark.sql.adaptive.skewJoin.enabled``, on in ``build_session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimwise.functions.dates import AS_OF, age_in_years, duration_months, parse_date_text
from claimwise.plans import duckdb_sql as q
from claimwise.schemas import WIDE_COLUMNS
from claimwise.sources.tables import RawZone

CLAIM_JOIN_COLUMNS = ("claim_id", "policy_id", "claim_date", "claim_amount", "status")
POLICY_JOIN_COLUMNS = (
    "policy_id", "customer_id", "policy_type", "start_date", "end_date", "premium",
    "duration_months",
)
CUSTOMER_JOIN_COLUMNS = ("customer_id", "name", "dob", "gender", "region", "age")


def customer_age(customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Append ``age``: whole 365-day periods from ``dob`` to ``as_of``.

    ``as_of`` defaults to today's date, taken once when the plan is built, so
    every row of a run is aged against the same day.
    """
    return customers.withColumn("age", age_in_years(parse_date_text("dob"), as_of or dt.date.today()))


def policy_duration(policies: DataFrame) -> DataFrame:
    """Append ``duration_months`` from ``start_date`` to ``end_date``."""
    return policies.withColumn(
        "duration_months",
        duration_months(parse_date_text("start_date"), parse_date_text("end_date")),
    )


def claims_join_policies(claims: DataFrame, policies_with_duration: DataFrame, *more: str) -> DataFrame:
    """Inner equi-join of claims to policies on ``policy_id``; 11 columns, and ``more`` of the policies."""
    c = claims.select(*CLAIM_JOIN_COLUMNS)
    p = policies_with_duration.select(*POLICY_JOIN_COLUMNS, *more)
    joined = c.join(p, "policy_id", "inner")
    return joined.select(
        "policy_id", "claim_id", "claim_date", "claim_amount", "status", "customer_id",
        "policy_type", "start_date", "end_date", "premium", "duration_months", *more,
    )


def policies_with_holders(policies_with_duration: DataFrame, customers_with_age: DataFrame) -> DataFrame:
    """Every policy row joined to the rows of its customer: what the wide table says besides the claim."""
    cu = customers_with_age.select(*CUSTOMER_JOIN_COLUMNS)
    return policies_with_duration.select(*POLICY_JOIN_COLUMNS).join(cu, "customer_id", "inner")


def claims_with_holders(claims: DataFrame, held: DataFrame) -> DataFrame:
    """The wide claims table from claims and ``policies_with_holders``."""
    about_holder = [c for c in CUSTOMER_JOIN_COLUMNS if c != "customer_id"]
    return claims_join_policies(claims, held, *about_holder).select(*WIDE_COLUMNS)


def claims_with_details(
    claims: DataFrame,
    policies_with_duration: DataFrame,
    customers_with_age: DataFrame,
) -> DataFrame:
    """The wide claims table: claims joined to policies with their customers.

    Policies meet their customers first. So claims, by far the most rows, are
    shuffled and sorted once and while they are narrow.
    """
    return claims_with_holders(claims, policies_with_holders(policies_with_duration, customers_with_age))


def wide_table(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Derive age and duration from raw tables and build the wide table."""
    return claims_with_details(claims, policy_duration(policies), customer_age(customers, as_of))


def customer_age_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_age(RawZone(spark, root).customers, AS_OF)


def policy_duration_job(spark: SparkSession, root: str) -> DataFrame:
    return policy_duration(RawZone(spark, root).policies)


def claims_join_policies_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return claims_join_policies(raw.claims, policy_duration(raw.policies))


def claims_with_details_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return wide_table(raw.claims, raw.policies, raw.customers, AS_OF)


CUSTOMER_AGE_SQL = f"""
SELECT *, {q.age_of(q.date_of('dob'))} AS age FROM customer_records
"""

POLICY_DURATION_SQL = f"""
SELECT *, {q.duration_of(q.date_of('start_date'), q.date_of('end_date'))} AS duration_months
FROM policy_records
"""

CLAIMS_JOIN_POLICIES_SQL = f"""
SELECT c.policy_id, c.claim_id, c.claim_date, c.claim_amount, c.status, p.customer_id,
       p.policy_type, p.start_date, p.end_date, p.premium,
       {q.duration_of(q.date_of('p.start_date'), q.date_of('p.end_date'))} AS duration_months
FROM claim_records c JOIN policy_records p ON c.policy_id = p.policy_id
"""

CLAIMS_WITH_DETAILS_SQL = f"""
SELECT p.customer_id, c.policy_id, c.claim_id, c.claim_date, c.claim_amount, c.status,
       p.policy_type, p.start_date, p.end_date, p.premium,
       {q.duration_of(q.date_of('p.start_date'), q.date_of('p.end_date'))} AS duration_months,
       u.name, u.dob, u.gender, u.region, {q.age_of(q.date_of('u.dob'))} AS age
FROM claim_records c
JOIN policy_records p ON c.policy_id = p.policy_id
JOIN customer_records u ON p.customer_id = u.customer_id
"""
