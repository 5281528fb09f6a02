"""Reporting over current claims, policies and customers.

Every report reads the current zone. Reports that group claims by policy or
customer attributes aggregate the claims per policy first and join the
per-policy results: the join then carries one row per policy, however many
claims a fleet policy holds. Rollups and cubes run over pre-aggregated
groups, so their row expansion touches only the small grouped result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import AS_OF, age_in_years
from claimwise.functions.labels import POLICY_TYPES, STATUSES
from claimwise.plans import duckdb_sql as q
from claimwise.plans.current import CurrentZone, claims_per_policy

IN_FORCE_DATE = dt.date(2024, 6, 30)
FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)


def _attach_policy_and_customer(per_policy: DataFrame, cz: CurrentZone, how: str = "inner") -> DataFrame:
    pol = cz.policies.select("policy_id", "customer_id", "type_value")
    cus = cz.customers.select("customer_id", "region_value", "gender_value", "dob_day")
    return per_policy.join(pol, "policy_id", "inner").join(cus, "customer_id", how)


# ---------------------------------------------------------------- claims_by_status

def claims_by_status(cz: CurrentZone) -> DataFrame:
    return (
        cz.claims.groupBy(F.col("status_value").alias("status"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.sum("claim_amount").alias("total_amount"),
            F.count("claim_amount").alias("_amounts"),
        )
        .select(
            "status", "claim_count", "total_amount",
            (F.col("total_amount") / F.col("_amounts")).alias("avg_amount"),
        )
    )


def claims_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return claims_by_status(CurrentZone.read(spark, root))


CLAIMS_BY_STATUS_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT status_value AS status, count(*) AS claim_count, sum(claim_amount) AS total_amount,
       sum(claim_amount) / count(claim_amount) AS avg_amount
FROM c GROUP BY status_value
"""


# ---------------------------------------------------------------- monthly_claim_totals

def monthly_claim_totals(cz: CurrentZone) -> DataFrame:
    return (
        cz.claims.filter(F.col("claim_day").isNotNull())
        .groupBy(F.trunc("claim_day", "month").alias("claim_month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.sum("claim_amount").alias("total_amount"),
            F.count_if(F.col("status_value") == "Approved").alias("approved_count"),
        )
    )


def monthly_claim_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_claim_totals(CurrentZone.read(spark, root))


MONTHLY_CLAIM_TOTALS_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT CAST(date_trunc('month', claim_day) AS DATE) AS claim_month, count(*) AS claim_count,
       sum(claim_amount) AS total_amount, count(*) FILTER (WHERE status_value = 'Approved') AS approved_count
FROM c WHERE claim_day IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- policy_claim_counts

def policy_claim_counts(cz: CurrentZone) -> DataFrame:
    per_policy = claims_per_policy(cz.claims)
    return cz.policies.join(per_policy, "policy_id", "left").select(
        "policy_id", "customer_id", "policy_type",
        F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("total_amount"),
    )


def policy_claim_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return policy_claim_counts(CurrentZone.read(spark, root))


POLICY_CLAIM_COUNTS_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT p.policy_id, p.customer_id, p.policy_type, count(c.claim_id) AS claim_count,
       coalesce(sum(c.claim_amount), 0.0) AS total_amount
FROM p LEFT JOIN c ON c.policy_id = p.policy_id
GROUP BY p.policy_id, p.customer_id, p.policy_type
"""


# ---------------------------------------------------------------- customers_without_policies

def customers_without_policies(cz: CurrentZone) -> DataFrame:
    holders = cz.policies.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return cz.customers.join(holders, "customer_id", "left_anti").select("customer_id", "name", "region")


def customers_without_policies_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_policies(CurrentZone.read(spark, root))


CUSTOMERS_WITHOUT_POLICIES_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT customer_id, name, region FROM u
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.customer_id = u.customer_id)
"""


# ---------------------------------------------------------------- policies_without_claims

def policies_without_claims(cz: CurrentZone, claim_rows: DataFrame) -> DataFrame:
    """Current policies that no claim row (any version) names."""
    claimed = claim_rows.select("policy_id").filter(F.col("policy_id").isNotNull()).distinct()
    return cz.policies.join(claimed, "policy_id", "left_anti").select(
        "policy_id", "customer_id", "policy_type", "start_date"
    )


def policies_without_claims_job(spark: SparkSession, root: str) -> DataFrame:
    from claimwise.sources.tables import RawZone

    raw = RawZone(spark, root)
    return policies_without_claims(CurrentZone.from_raw(raw), raw.claims)


POLICIES_WITHOUT_CLAIMS_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT policy_id, customer_id, policy_type, start_date FROM p
WHERE NOT EXISTS (SELECT 1 FROM claim_records r WHERE r.policy_id = p.policy_id)
"""


# ---------------------------------------------------------------- top_customers_by_claim_amount

def top_customers_by_claim_amount(cz: CurrentZone, top: int = 100) -> DataFrame:
    per_policy = claims_per_policy(cz.claims)
    per_customer = (
        _attach_policy_and_customer(per_policy, cz)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum("amount_sum"), F.lit(0.0)).alias("total_amount"),
            F.sum("claim_count").cast("bigint").alias("claim_count"),
        )
    )
    # A distributed top-k: each partition keeps its best rows, then they merge.
    leaders = per_customer.orderBy(F.desc("total_amount"), F.asc("customer_id")).limit(top)
    order = Window.orderBy(F.desc("total_amount"), F.asc("customer_id"))
    return leaders.select(
        F.row_number().over(order).alias("rank"), "customer_id", "total_amount", "claim_count"
    )


def top_customers_by_claim_amount_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_claim_amount(CurrentZone.read(spark, root))


TOP_CUSTOMERS_BY_CLAIM_AMOUNT_SQL = f"""
WITH {q.CURRENT_CTES},
t AS (SELECT u.customer_id, coalesce(sum(c.claim_amount), 0.0) AS total_amount, count(*) AS claim_count
      FROM c JOIN p ON c.policy_id = p.policy_id JOIN u ON p.customer_id = u.customer_id
      GROUP BY u.customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INT) AS rank,
       customer_id, total_amount, claim_count
FROM t ORDER BY total_amount DESC, customer_id LIMIT 100
"""


# ---------------------------------------------------------------- largest_claims_per_region

def largest_claims_per_region(cz: CurrentZone, top: int = 3) -> DataFrame:
    claims = cz.claims.filter(F.col("claim_amount").isNotNull()).select(
        "claim_id", "policy_id", "claim_amount"
    )
    with_region = claims.join(cz.policies.select("policy_id", "customer_id"), "policy_id").join(
        cz.customers.select("customer_id", "region_value"), "customer_id"
    )
    # rank() with a bound on it lets Spark keep only each task's top rows per
    # region before the shuffle (a partial window group limit), so a region
    # holding a third of all claims still moves only a handful of rows.
    order = Window.partitionBy("region_value").orderBy(F.desc("claim_amount"))
    ranked = with_region.withColumn("rank", F.rank().over(order))
    return ranked.filter(F.col("rank") <= top).select(
        F.col("region_value").alias("region"), F.col("rank").cast("int"), "claim_id", "claim_amount"
    )


def largest_claims_per_region_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_claims_per_region(CurrentZone.read(spark, root).for_claim_joins())


LARGEST_CLAIMS_PER_REGION_SQL = f"""
WITH {q.CURRENT_CTES},
r AS (SELECT u.region_value AS region, c.claim_id, c.claim_amount,
             rank() OVER (PARTITION BY u.region_value ORDER BY c.claim_amount DESC) AS rank
      FROM c JOIN p ON c.policy_id = p.policy_id JOIN u ON p.customer_id = u.customer_id
      WHERE c.claim_amount IS NOT NULL)
SELECT region, CAST(rank AS INT) AS rank, claim_id, claim_amount FROM r WHERE rank <= 3
"""


# ---------------------------------------------------------------- approval_rate_by_region_gender

def approval_rate_by_region_gender(cz: CurrentZone) -> DataFrame:
    decided = cz.claims.filter(F.col("status_value").isin("Approved", "Rejected"))
    per_policy = claims_per_policy(
        decided, approved=F.count_if(F.col("status_value") == "Approved")
    )
    return (
        _attach_policy_and_customer(per_policy, cz)
        .groupBy(F.col("region_value").alias("region"), F.col("gender_value").alias("gender"))
        .agg(
            F.sum("claim_count").cast("bigint").alias("decided"),
            F.sum("approved").cast("bigint").alias("approved"),
        )
        .withColumn("approval_rate", F.col("approved") / F.col("decided"))
    )


def approval_rate_by_region_gender_job(spark: SparkSession, root: str) -> DataFrame:
    return approval_rate_by_region_gender(CurrentZone.read(spark, root))


APPROVAL_RATE_BY_REGION_GENDER_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT u.region_value AS region, u.gender_value AS gender, count(*) AS decided,
       count(*) FILTER (WHERE c.status_value = 'Approved') AS approved,
       count(*) FILTER (WHERE c.status_value = 'Approved') / count(*) AS approval_rate
FROM c JOIN p ON c.policy_id = p.policy_id JOIN u ON p.customer_id = u.customer_id
WHERE c.status_value IN ('Approved', 'Rejected')
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- claims_by_region_and_type

def claims_by_region_and_type(cz: CurrentZone) -> DataFrame:
    per_policy = claims_per_policy(cz.claims)
    return (
        _attach_policy_and_customer(per_policy, cz)
        .groupBy(F.col("region_value").alias("region"), F.col("type_value").alias("policy_type"))
        .agg(
            F.sum("claim_count").cast("bigint").alias("claim_count"),
            F.sum("amount_sum").alias("total_amount"),
        )
    )


def claims_by_region_and_type_job(spark: SparkSession, root: str) -> DataFrame:
    return claims_by_region_and_type(CurrentZone.read(spark, root))


CLAIMS_BY_REGION_AND_TYPE_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT u.region_value AS region, p.type_value AS policy_type, count(*) AS claim_count,
       sum(c.claim_amount) AS total_amount
FROM c JOIN p ON c.policy_id = p.policy_id JOIN u ON p.customer_id = u.customer_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- loss_ratio_by_policy_type

def loss_ratio_by_policy_type(cz: CurrentZone) -> DataFrame:
    approved = claims_per_policy(cz.claims.filter(F.col("status_value") == "Approved"))
    return (
        cz.policies.join(approved, "policy_id", "left")
        .groupBy(F.col("type_value").alias("policy_type"))
        .agg(
            F.sum("premium").alias("premium_total"),
            F.coalesce(F.sum("amount_sum"), F.lit(0.0)).alias("approved_amount"),
        )
        .withColumn(
            "loss_ratio",
            F.when(F.col("premium_total") != 0, F.col("approved_amount") / F.col("premium_total")),
        )
    )


def loss_ratio_by_policy_type_job(spark: SparkSession, root: str) -> DataFrame:
    return loss_ratio_by_policy_type(CurrentZone.read(spark, root))


LOSS_RATIO_BY_POLICY_TYPE_SQL = f"""
WITH {q.CURRENT_CTES},
a AS (SELECT policy_id, sum(claim_amount) AS approved FROM c WHERE status_value = 'Approved' GROUP BY 1),
t AS (SELECT p.type_value AS policy_type, sum(p.premium) AS premium_total,
             coalesce(sum(a.approved), 0.0) AS approved_amount
      FROM p LEFT JOIN a ON a.policy_id = p.policy_id GROUP BY 1)
SELECT policy_type, premium_total, approved_amount,
       CASE WHEN premium_total <> 0 THEN approved_amount / premium_total END AS loss_ratio
FROM t
"""


# ---------------------------------------------------------------- claims_by_age_band

def claims_by_age_band(cz: CurrentZone, as_of: dt.date = AS_OF) -> DataFrame:
    per_policy = claims_per_policy(cz.claims)
    age = age_in_years(F.col("dob_day"), as_of)
    return (
        _attach_policy_and_customer(per_policy, cz)
        .groupBy((F.floor(age / 10) * 10).cast("int").alias("age_band"))
        .agg(
            F.sum("claim_count").cast("bigint").alias("claim_count"),
            F.sum("amount_sum").alias("total_amount"),
        )
    )


def claims_by_age_band_job(spark: SparkSession, root: str) -> DataFrame:
    return claims_by_age_band(CurrentZone.read(spark, root))


CLAIMS_BY_AGE_BAND_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT CAST(floor({q.age_of('u.dob_day')} / 10.0) * 10 AS INT) AS age_band, count(*) AS claim_count,
       sum(c.claim_amount) AS total_amount
FROM c JOIN p ON c.policy_id = p.policy_id JOIN u ON p.customer_id = u.customer_id
GROUP BY 1
"""


# ---------------------------------------------------------------- status_pivot_by_policy_type

def status_pivot_by_policy_type(cz: CurrentZone) -> DataFrame:
    per_policy = claims_per_policy(cz.claims, "status_value")
    typed = per_policy.join(cz.policies.select("policy_id", "type_value"), "policy_id")
    pivoted = (
        typed.groupBy(F.col("type_value").alias("policy_type"))
        .pivot("status_value", list(STATUSES))
        .agg(F.sum("claim_count"))
    )
    return pivoted.select(
        "policy_type",
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s.lower()) for s in STATUSES],
    )


def status_pivot_by_policy_type_job(spark: SparkSession, root: str) -> DataFrame:
    return status_pivot_by_policy_type(CurrentZone.read(spark, root))


STATUS_PIVOT_BY_POLICY_TYPE_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT p.type_value AS policy_type,
       count(*) FILTER (WHERE c.status_value = 'Pending') AS pending,
       count(*) FILTER (WHERE c.status_value = 'Approved') AS approved,
       count(*) FILTER (WHERE c.status_value = 'Rejected') AS rejected
FROM c JOIN p ON c.policy_id = p.policy_id
GROUP BY 1
"""


# ---------------------------------------------------------------- premium_rollup_region_type

def premium_rollup_region_type(cz: CurrentZone) -> DataFrame:
    joined = cz.policies.join(cz.customers.select("customer_id", "region_value"), "customer_id")
    base = joined.groupBy("region_value", "type_value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("premium").alias("s")
    )
    rolled = base.rollup("region_value", "type_value").agg(
        F.sum("n").cast("bigint").alias("policies"),
        F.sum("s").alias("premium_total"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        F.col("region_value").alias("region"), F.col("type_value").alias("policy_type"),
        level.cast("int").alias("level"), "policies", "premium_total",
    )


def premium_rollup_region_type_job(spark: SparkSession, root: str) -> DataFrame:
    return premium_rollup_region_type(CurrentZone.read(spark, root))


PREMIUM_ROLLUP_REGION_TYPE_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT u.region_value AS region, p.type_value AS policy_type,
       CAST(CASE grouping(u.region_value, p.type_value) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       count(*) AS policies, sum(p.premium) AS premium_total
FROM p JOIN u ON p.customer_id = u.customer_id
GROUP BY ROLLUP (u.region_value, p.type_value)
"""


# ---------------------------------------------------------------- claims_cube_status_type_region

def claims_cube_status_type_region(cz: CurrentZone) -> DataFrame:
    per_policy = claims_per_policy(cz.claims, "status_value")
    base = (
        _attach_policy_and_customer(per_policy, cz)
        .groupBy("status_value", "type_value", "region_value")
        .agg(F.sum("claim_count").alias("n"), F.sum("amount_sum").alias("s"))
    )
    cubed = base.cube("status_value", "type_value", "region_value").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").cast("bigint").alias("claim_count"),
        F.sum("s").alias("total_amount"),
    )
    return cubed.select(
        F.col("status_value").alias("status"), F.col("type_value").alias("policy_type"),
        F.col("region_value").alias("region"), "grouping_id", "claim_count", "total_amount",
    )


def claims_cube_status_type_region_job(spark: SparkSession, root: str) -> DataFrame:
    return claims_cube_status_type_region(CurrentZone.read(spark, root))


CLAIMS_CUBE_STATUS_TYPE_REGION_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT c.status_value AS status, p.type_value AS policy_type, u.region_value AS region,
       CAST(grouping(c.status_value, p.type_value, u.region_value) AS INT) AS grouping_id,
       count(*) AS claim_count, sum(c.claim_amount) AS total_amount
FROM c JOIN p ON c.policy_id = p.policy_id JOIN u ON p.customer_id = u.customer_id
GROUP BY CUBE (c.status_value, p.type_value, u.region_value)
"""


# ---------------------------------------------------------------- year_over_year_claims_by_type

def year_over_year_claims_by_type(cz: CurrentZone) -> DataFrame:
    dated = cz.claims.filter(F.col("claim_day").isNotNull()).withColumn(
        "claim_year", F.year("claim_day")
    )
    per_policy = claims_per_policy(dated, "claim_year")
    yearly = (
        per_policy.join(cz.policies.select("policy_id", "type_value"), "policy_id")
        .groupBy("claim_year", F.col("type_value").alias("policy_type"))
        .agg(
            F.sum("claim_count").cast("bigint").alias("claim_count"),
            F.coalesce(F.sum("amount_sum"), F.lit(0.0)).alias("total_amount"),
        )
    )
    prior = yearly.select(
        (F.col("claim_year") + 1).alias("claim_year"),
        F.col("policy_type").alias("prior_type"),
        F.col("total_amount").alias("prior_total"),
    )
    joined = yearly.join(
        prior,
        (yearly["claim_year"] == prior["claim_year"])
        & yearly["policy_type"].eqNullSafe(prior["prior_type"]),
        "left",
    )
    return joined.select(
        yearly["claim_year"].cast("int").alias("claim_year"), "policy_type", "claim_count",
        "total_amount", "prior_total",
        F.when(F.col("prior_total") != 0, F.col("total_amount") / F.col("prior_total") - 1).alias(
            "yoy_change"
        ),
    )


def year_over_year_claims_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year_claims_by_type(CurrentZone.read(spark, root))


YEAR_OVER_YEAR_CLAIMS_BY_TYPE_SQL = f"""
WITH {q.CURRENT_CTES},
y AS (SELECT CAST(year(c.claim_day) AS INT) AS claim_year, p.type_value AS policy_type,
             count(*) AS claim_count, coalesce(sum(c.claim_amount), 0.0) AS total_amount
      FROM c JOIN p ON c.policy_id = p.policy_id WHERE c.claim_day IS NOT NULL GROUP BY 1, 2)
SELECT y.claim_year, y.policy_type, y.claim_count, y.total_amount, b.total_amount AS prior_total,
       CASE WHEN b.total_amount <> 0 THEN y.total_amount / b.total_amount - 1 END AS yoy_change
FROM y LEFT JOIN y b ON b.claim_year = y.claim_year - 1 AND b.policy_type IS NOT DISTINCT FROM y.policy_type
"""


# ---------------------------------------------------------------- claim_frequency_per_exposure

def claim_frequency_per_exposure(cz: CurrentZone, as_of: dt.date = AS_OF) -> DataFrame:
    cut = F.lit(as_of)
    stop = F.least(F.coalesce(F.col("end_day"), cut), cut)
    exposed = cz.policies.filter(F.col("start_day").isNotNull()).withColumn(
        "exposure", F.greatest(F.datediff(stop, F.col("start_day")), F.lit(0)) / F.lit(365.25)
    )
    per_policy = claims_per_policy(cz.claims)
    return (
        exposed.join(per_policy, "policy_id", "left")
        .groupBy(F.col("type_value").alias("policy_type"))
        .agg(
            F.sum("exposure").alias("exposure_years"),
            F.coalesce(F.sum("claim_count"), F.lit(0)).cast("bigint").alias("claims"),
        )
        .withColumn(
            "frequency",
            F.when(F.col("exposure_years") != 0, F.col("claims") / F.col("exposure_years")),
        )
    )


def claim_frequency_per_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_frequency_per_exposure(CurrentZone.read(spark, root))


CLAIM_FREQUENCY_PER_EXPOSURE_SQL = f"""
WITH {q.CURRENT_CTES},
e AS (SELECT policy_id, type_value,
             greatest(date_diff('day', start_day, least(coalesce(end_day, {q.AS_OF_SQL}), {q.AS_OF_SQL})), 0) / 365.25 AS exposure
      FROM p WHERE start_day IS NOT NULL),
n AS (SELECT policy_id, count(*) AS n FROM c GROUP BY 1),
t AS (SELECT e.type_value AS policy_type, sum(exposure) AS exposure_years, coalesce(sum(n.n), 0) AS claims
      FROM e LEFT JOIN n ON n.policy_id = e.policy_id GROUP BY 1)
SELECT policy_type, exposure_years, claims,
       CASE WHEN exposure_years <> 0 THEN claims / exposure_years END AS frequency
FROM t
"""


# ---------------------------------------------------------------- customer_policy_summary

def customer_policy_summary(cz: CurrentZone, as_of: dt.date = AS_OF) -> DataFrame:
    cut = F.lit(as_of)
    per_policy = claims_per_policy(cz.claims, last_day=F.max("claim_day"))
    active = (F.col("start_day") <= cut) & (
        F.col("end_date").isNull() | (F.col("end_day") >= cut)
    )
    per_customer = (
        cz.policies.filter(F.col("customer_id").isNotNull())
        .join(per_policy, "policy_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.count_if(F.coalesce(active, F.lit(False))).alias("active_policies"),
            F.sum("premium").alias("total_premium"),
            F.sum("claim_count").alias("claims"),
            F.sum("amount_sum").alias("total_claimed"),
            F.max("last_day").alias("last_claim_date"),
        )
    )
    return cz.customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
        F.coalesce("active_policies", F.lit(0)).cast("bigint").alias("active_policies"),
        F.coalesce("total_premium", F.lit(0.0)).alias("total_premium"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("total_claimed", F.lit(0.0)).alias("total_claimed"),
        "last_claim_date",
    )


def customer_policy_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_policy_summary(CurrentZone.read(spark, root))


CUSTOMER_POLICY_SUMMARY_SQL = f"""
WITH {q.CURRENT_CTES},
n AS (SELECT policy_id, count(*) AS n, sum(claim_amount) AS s, max(claim_day) AS last_day FROM c GROUP BY 1),
pc AS (SELECT p.customer_id, count(*) AS policies,
              count(*) FILTER (WHERE p.start_day <= {q.AS_OF_SQL} AND (p.end_date IS NULL OR p.end_day >= {q.AS_OF_SQL})) AS active_policies,
              sum(p.premium) AS total_premium, sum(n.n) AS claims, sum(n.s) AS total_claimed,
              max(n.last_day) AS last_claim_date
       FROM p LEFT JOIN n ON n.policy_id = p.policy_id GROUP BY 1)
SELECT u.customer_id, coalesce(pc.policies, 0) AS policies, coalesce(pc.active_policies, 0) AS active_policies,
       coalesce(pc.total_premium, 0.0) AS total_premium, coalesce(pc.claims, 0) AS claims,
       coalesce(pc.total_claimed, 0.0) AS total_claimed, pc.last_claim_date
FROM u LEFT JOIN pc ON pc.customer_id = u.customer_id
"""


# ---------------------------------------------------------------- policies_in_force_as_of

def policies_in_force_as_of(cz: CurrentZone, on: dt.date = IN_FORCE_DATE) -> DataFrame:
    d = F.lit(on)
    in_force = cz.policies.filter(
        (F.col("start_day") <= d)
        & (F.col("end_date").isNull() | (F.col("end_day") >= d))
    )
    holders = cz.customers.select("customer_id", age_in_years(F.col("dob_day"), on).alias("age"))
    return in_force.join(holders, "customer_id", "left").select(
        "policy_id", "customer_id", "policy_type",
        F.col("start_day").alias("start_date"), F.col("end_day").alias("end_date"), "age",
    )


def policies_in_force_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return policies_in_force_as_of(CurrentZone.read(spark, root))


POLICIES_IN_FORCE_AS_OF_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT p.policy_id, p.customer_id, p.policy_type, p.start_day AS start_date, p.end_day AS end_date,
       {q.age_of('u.dob_day', "DATE '2024-06-30'")} AS age
FROM p LEFT JOIN u ON u.customer_id = p.customer_id
WHERE p.start_day <= DATE '2024-06-30' AND (p.end_date IS NULL OR p.end_day >= DATE '2024-06-30')
"""


# ---------------------------------------------------------------- active_policies_by_month

def active_policies_by_month(
    cz: CurrentZone, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Policies in force on each month's first day, per type, zeros included.

    Each policy becomes two events: +1 at the first month start on or after
    its start date and -1 at the first month start after its end date. The
    events are summed per (type, month), a tiny table, and a running sum over
    months gives the count in force; no policy is paired with any month.
    """
    lo, hi = F.lit(first), F.lit(last)
    pol = cz.policies.filter(
        F.col("type_value").isNotNull()
        & F.col("start_day").isNotNull()
        # Open-ended, or with an end that does not come before the start.
        & (F.col("end_date").isNull() | (F.col("end_day") >= F.col("start_day")))
    )
    first_on_or_after = F.when(
        F.dayofmonth("start_day") == 1, F.col("start_day")
    ).otherwise(F.add_months(F.trunc("start_day", "month"), 1))
    first_after_end = F.add_months(F.trunc("end_day", "month"), 1)
    events = pol.select(
        "type_value",
        F.array(
            F.struct(F.greatest(first_on_or_after, lo).alias("m"), F.lit(1).alias("d")),
            # greatest() skips NULLs, so an open-ended policy must stay NULL here.
            F.struct(
                F.when(F.col("end_day").isNotNull(), F.greatest(first_after_end, lo)).alias("m"),
                F.lit(-1).alias("d"),
            ),
        ).alias("ev"),
    ).select("type_value", F.explode("ev").alias("e"))
    deltas = (
        events.filter(F.col("e.m").isNotNull() & (F.col("e.m") <= hi))
        .groupBy(F.col("type_value").alias("policy_type"), F.col("e.m").alias("month_start"))
        .agg(F.sum("e.d").alias("delta"))
    )
    months = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    grid = (
        deltas.sparkSession.range(1)
        .select(F.explode(months).alias("month_start"))
        .select("month_start", F.explode(F.array(*[F.lit(t) for t in POLICY_TYPES])).alias("policy_type"))
    )
    counted = grid.join(deltas, ["policy_type", "month_start"], "left")
    running = Window.partitionBy("policy_type").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counted.select(
        "month_start", "policy_type",
        F.coalesce(F.sum("delta").over(running), F.lit(0)).cast("bigint").alias("active_policies"),
    )


def active_policies_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return active_policies_by_month(CurrentZone.read(spark, root))


ACTIVE_POLICIES_BY_MONTH_SQL = f"""
WITH {q.CURRENT_CTES},
m AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
t AS (SELECT unnest(['Life', 'Auto', 'Health']) AS policy_type),
v AS (SELECT * FROM p WHERE type_value IS NOT NULL AND start_day IS NOT NULL
      AND (end_date IS NULL OR end_day IS NOT NULL))
SELECT m.month_start, t.policy_type,
       (SELECT count(*) FROM v WHERE v.type_value = t.policy_type AND v.start_day <= m.month_start
        AND (v.end_day IS NULL OR v.end_day >= m.month_start)) AS active_policies
FROM m, t
"""


# ---------------------------------------------------------------- customer_lifetime_value

def customer_lifetime_value(cz: CurrentZone) -> DataFrame:
    """Premiums minus approved claims of every customer, over all their current policies."""
    approved = cz.claims.filter("status_value = 'Approved'").groupBy("policy_id").agg(F.sum("claim_amount").alias("approved"))
    held = (
        cz.policies.select("policy_id", "customer_id", "premium")
        .join(approved, "policy_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("premium").alias("premiums"), F.sum("approved").alias("approved"))
    )
    premium, claimed = F.coalesce("premiums", F.lit(0.0)), F.coalesce("approved", F.lit(0.0))
    return cz.customers.select("customer_id").join(held, "customer_id", "left").select(
        "customer_id",
        premium.alias("premium_total"),
        claimed.alias("approved_total"),
        (premium - claimed).alias("lifetime_value"),
    )


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime_value(CurrentZone.read(spark, root))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {q.CURRENT_CTES},
a AS (SELECT policy_id, sum(claim_amount) AS approved FROM c WHERE status_value = 'Approved' GROUP BY 1),
h AS (SELECT customer_id, coalesce(sum(premium), 0) AS premiums, coalesce(sum(approved), 0) AS approved
      FROM p LEFT JOIN a ON a.policy_id = p.policy_id GROUP BY 1)
SELECT u.customer_id, CAST(coalesce(premiums, 0) AS DOUBLE), CAST(coalesce(approved, 0) AS DOUBLE),
       CAST(coalesce(premiums, 0) - coalesce(approved, 0) AS DOUBLE)
FROM u LEFT JOIN h ON h.customer_id = u.customer_id
"""


# ---------------------------------------------------------------- premium_by_policy_year

def premium_by_policy_year(cz: CurrentZone) -> DataFrame:
    """Premium earned per calendar year and policy type; each day of a term earns an equal share.

    A policy without a valid term counts whole under a NULL year.
    """
    start, end = F.col("start_day"), F.col("end_day")
    years = F.when(end >= start, F.sequence(F.year(start), F.year(end))).otherwise(F.array(F.lit(None).cast("int")))
    spread = cz.policies.filter("premium is not null").withColumn("calendar_year", F.explode(years))
    year = F.col("calendar_year")
    low = F.greatest(start, F.make_date(year, F.lit(1), F.lit(1)))
    high = F.least(end, F.make_date(year, F.lit(12), F.lit(31)))
    share = F.when(year.isNull(), 1.0).otherwise((F.datediff(high, low) + 1) / (F.datediff(end, start) + 1))
    return spread.groupBy("calendar_year", F.col("type_value").alias("policy_type")).agg(
        F.sum(F.col("premium") * share).alias("earned_premium")
    )


def premium_by_policy_year_job(spark: SparkSession, root: str) -> DataFrame:
    return premium_by_policy_year(CurrentZone.read(spark, root))


PREMIUM_BY_POLICY_YEAR_SQL = f"""
WITH {q.CURRENT_CTES},
y AS (SELECT CAST(range AS INT) AS y FROM range(1900, 2200)),
t AS (SELECT type_value, premium, start_day, end_day, end_day >= start_day AS valid FROM p WHERE premium IS NOT NULL)
SELECT y.y AS calendar_year, type_value AS policy_type,
       sum(premium * (date_diff('day', greatest(start_day, make_date(y.y, 1, 1)), least(end_day, make_date(y.y, 12, 31))) + 1)
           / (date_diff('day', start_day, end_day) + 1)) AS earned_premium
FROM t JOIN y ON valid AND y.y BETWEEN year(start_day) AND year(end_day) GROUP BY 1, 2
UNION ALL
SELECT NULL, type_value, sum(premium) FROM t WHERE valid IS NOT TRUE GROUP BY 2
"""
