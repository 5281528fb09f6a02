"""Claims against money: what was paid on them, and what their cover terms allow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import parse_date_text
from claimwise.functions.labels import canonical_status
from claimwise.operators.versions import current_claims
from claimwise.plans import duckdb_sql as q
from claimwise.sources.tables import RawZone


def paid_against_claimed(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid on each claim against the amount claimed, with the first ``finding`` that makes a payment wrong.

    One row per claim id in either table; payments without a claim id share one.
    Re-sent payments count once. Payments are summed per claim before the join, so
    it has one row per claim on either side, and sums are exact in cents.
    """
    once = payments.select("payment_id", "claim_id", "amount").dropDuplicates(["payment_id"])
    paid = once.groupBy("claim_id").agg(F.sum(F.col("amount").cast("decimal(18, 6)")).alias("paid"))
    known = current_claims(claims).select(F.col("claim_id").alias("known_id"), canonical_status("status").alias("status"), F.col("claim_amount").alias("claimed_amount"))
    both = known.join(paid, F.col("known_id") == F.col("claim_id"), "full").withColumn(
        "paid_amount", F.round(F.coalesce("paid", F.lit(0)), 2).cast("double")
    )
    finding = (
        F.when(F.col("paid_amount") <= 0, None)
        .when(F.col("known_id").isNull(), "unknown_claim")
        .when(F.col("status").isNull() | (F.col("status") != "Approved"), "not_approved")
        .when(F.col("paid_amount") > F.col("claimed_amount"), "overpaid")
    )
    return both.select(F.coalesce("known_id", "claim_id").alias("claim_id"), "status", "claimed_amount", "paid_amount", finding.alias("finding"))


def claims_against_cover_terms(claims: DataFrame, coverages: DataFrame) -> DataFrame:
    """What each current claim can pay under the cover terms that held on its loss date.

    A policy's terms are few, so they travel as one sorted list per policy and each
    claim picks from it the last that began by its loss date. So the join yields one
    row per claim, without a sort of the claims of a policy.
    """
    terms = F.struct("valid_from", "cover_limit", "deductible")
    by_policy = coverages.groupBy("policy_id").agg(F.sort_array(F.collect_set(terms)).alias("terms"))
    # Midnight UTC of the loss date, whatever the session's time zone.
    loss = F.timestamp_seconds(F.unix_date(parse_date_text("claim_date")).cast("long") * 86400)
    current = current_claims(claims).select("claim_id", "policy_id", "claim_amount", loss.alias("loss"))
    begun = F.filter("terms", lambda t: t["valid_from"] <= F.col("loss"))
    held = current.join(by_policy, "policy_id", "left").withColumn("t", F.try_element_at(begun, F.lit(-1)))
    due = F.col("claim_amount") - F.coalesce("deductible", F.lit(0.0))
    known = F.col("t").isNotNull() & F.col("claim_amount").isNotNull()
    return held.select("claim_id", "policy_id", "claim_amount", "t", "t.cover_limit", "t.deductible").select(
        "claim_id", "policy_id", "claim_amount", "cover_limit", "deductible",
        F.when(known, F.greatest(F.lit(0.0), F.least(due, "cover_limit"))).alias("payable_amount"),
        F.when(known, F.coalesce(due > F.col("cover_limit"), F.lit(False))).alias("over_limit"),
    )


def paid_against_claimed_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return paid_against_claimed(raw.claims, raw.table("claim_payments"))


def claims_against_cover_terms_job(spark: SparkSession, root: str) -> DataFrame:
    raw = RawZone(spark, root)
    return claims_against_cover_terms(raw.claims, raw.table("policy_coverages"))


PAID_AGAINST_CLAIMED_SQL = f"""
WITH p AS (SELECT claim_id, coalesce(sum(CAST(amount AS DECIMAL(18, 6))), 0) AS paid
           FROM (SELECT DISTINCT payment_id, claim_id, amount FROM claim_payments) GROUP BY claim_id),
b AS (SELECT c.claim_id AS known, coalesce(c.claim_id, p.claim_id) AS claim_id, {q.status_of('c.status')} AS status,
             c.claim_amount AS claimed_amount, CAST(round(coalesce(p.paid, 0), 2) AS DOUBLE) AS paid_amount
      FROM {q.CURRENT_CLAIMS} c FULL JOIN p ON c.claim_id = p.claim_id)
SELECT claim_id, status, claimed_amount, paid_amount,
       CASE WHEN paid_amount <= 0 THEN NULL WHEN known IS NULL THEN 'unknown_claim' WHEN status IS DISTINCT FROM 'Approved' THEN 'not_approved'
            WHEN paid_amount > claimed_amount THEN 'overpaid' END AS finding
FROM b
"""

CLAIMS_AGAINST_COVER_TERMS_SQL = f"""
WITH c AS (SELECT *, timezone('UTC', CAST({q.date_of('claim_date')} AS TIMESTAMP)) AS loss FROM {q.CURRENT_CLAIMS}),
t AS (SELECT DISTINCT policy_id, valid_from, cover_limit, deductible FROM policy_coverages),
j AS (SELECT c.claim_id, c.policy_id, c.claim_amount, t.valid_from, t.cover_limit, t.deductible,
             c.claim_amount - coalesce(t.deductible, 0) AS due,
             row_number() OVER (PARTITION BY c.claim_id ORDER BY t.valid_from DESC NULLS LAST) AS rn
      FROM c LEFT JOIN t ON c.policy_id = t.policy_id AND t.valid_from <= c.loss)
SELECT claim_id, policy_id, claim_amount, cover_limit, deductible,
       CASE WHEN valid_from IS NOT NULL AND due IS NOT NULL THEN greatest(0, least(due, coalesce(cover_limit, due))) END AS payable_amount,
       CASE WHEN valid_from IS NOT NULL AND due IS NOT NULL THEN coalesce(due > cover_limit, false) END AS over_limit
FROM j WHERE rn = 1
"""
