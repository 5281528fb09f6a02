"""Estimates that trade exactness for bounded memory at scale: distinct
customers per region, the hottest policies, and a reproducible audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.sketches import heavy_hitters, seeded_sample
from claimwise.plans import duckdb_sql as q
from claimwise.plans.current import CurrentZone
from claimwise.sources.tables import RawZone

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
HOT_POLICIES = 20
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250101


def approx_distinct_customers_by_region(cz: CurrentZone, rsd: float = DISTINCT_RSD) -> DataFrame:
    return cz.customers.groupBy(F.col("region_value").alias("region")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")
    )


def approx_distinct_customers_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_region(CurrentZone.read(spark, root))


APPROX_DISTINCT_CUSTOMERS_BY_REGION_EXACT_SQL = f"""
WITH {q.CURRENT_CTES}
SELECT region_value AS region, count(DISTINCT customer_id) AS customers FROM u GROUP BY 1
"""


def approx_top_policies_by_claim_count(claims: DataFrame, top: int = HOT_POLICIES) -> DataFrame:
    """Policies with the most claim rows (repeats included), in one bounded pass."""
    return heavy_hitters(claims, "policy_id", top).select(
        F.col("key").alias("policy_id"), "estimated_rows"
    )


def approx_top_policies_by_claim_count_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_policies_by_claim_count(RawZone(spark, root).claims)


def stratified_claim_sample(
    cz: CurrentZone, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """About ``fraction`` of the current claims of every status, drawn per claim."""
    sampled = seeded_sample(cz.claims, "claim_id", fraction, seed, strata="status_value")
    return sampled.select(
        "claim_id", "policy_id", "claim_date", "claim_amount", "status", "description", "loaded_at", "extract_id"
    )


def stratified_claim_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_claim_sample(CurrentZone.read(spark, root))


CLAIM_ROWS_PER_POLICY_SQL = """
SELECT policy_id, count(*) AS n FROM claim_records WHERE policy_id IS NOT NULL GROUP BY 1
"""
