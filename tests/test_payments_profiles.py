"""Payments, cover terms, decision times and extract profiles on odd and made-up rows."""

import pytest
from pyspark.sql import functions as F

from claimwise.plans import payments, profiles, records
from claimwise.sources.tables import RawZone
from tests.compare import assert_same_rows, duck_connection, normalized


@pytest.mark.parametrize(
    "job,sql",
    [
        (payments.paid_against_claimed_job, payments.PAID_AGAINST_CLAIMED_SQL),
        (payments.claims_against_cover_terms_job, payments.CLAIMS_AGAINST_COVER_TERMS_SQL),
        (records.decision_time_survival_job, records.DECISION_TIME_SURVIVAL_SQL),
    ],
)
def test_job_equals_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/odd"), duck_connection(f"{data_dir}/odd"), sql)


def test_resent_rows_change_nothing_and_payments_add_up(spark, data_dir):
    raw = RawZone(spark, f"{data_dir}/odd")
    paid, covers = raw.table("claim_payments"), raw.table("policy_coverages")
    once = payments.paid_against_claimed(raw.claims, paid)
    assert normalized(once.collect()) == normalized(payments.paid_against_claimed(raw.claims.union(raw.claims), paid.union(paid)).collect())
    total = paid.dropDuplicates(["payment_id"]).agg(F.sum("amount")).first()[0]
    assert once.agg(F.sum("paid_amount")).first()[0] == pytest.approx(total)
    terms = payments.claims_against_cover_terms(raw.claims, covers)
    assert normalized(terms.collect()) == normalized(payments.claims_against_cover_terms(raw.claims, covers.union(covers)).collect())


def test_undecided_share_of_made_up_claims(spark):
    # Made-up claims on one Auto policy: decided after 1, 1 and 3 days, one still open after 2 and one after 10.
    rows = [("a", "Pending", 0), ("a", "Approved", 1), ("b", "Pending", 0), ("b", " rejected", 1), ("c", "Pending", 0), ("c", None, 2), ("c", "Approved", 3),
            ("d", "Pending", 8), ("e", "Pending", 0), ("e", "pending", 10)]
    claims = spark.createDataFrame([(i, s, "p", 86400 * d) for i, s, d in rows], "claim_id string, status string, policy_id string, at long")
    policies = spark.createDataFrame([("p", " AUTO", 0)], "policy_id string, policy_type string, at long")
    timed = [df.withColumn("loaded_at", F.timestamp_seconds("at")) for df in (claims, policies)]
    got = [tuple(r) for r in records.decision_time_survival(*timed).orderBy("days").collect()]
    assert got == [("Auto", 1, 5, 2, pytest.approx(0.6)), ("Auto", 3, 2, 1, pytest.approx(0.3))]


def test_profiles_do_not_depend_on_the_number_of_runs(spark, data_dir, tmp_path):
    raw = RawZone(spark, f"{data_dir}/odd")
    manifest = raw.extracts
    order = [r.extract_id for r in manifest.orderBy("landed_at", "extract_id").collect()]
    whole = profiles.profile_history(profiles.profile_new_extracts(raw, manifest, str(tmp_path / "whole")).read(profiles.PROFILES))
    for upto in (3, len(order) // 2, len(order), len(order)):
        parts = profiles.profile_new_extracts(raw, manifest.filter(F.col("extract_id").isin(order[:upto])), str(tmp_path / "parts"))
    assert parts.versions() == [1, 2, 3]  # the last run finds nothing new
    assert normalized(whole.collect()) == normalized(profiles.profile_history(parts.read(profiles.PROFILES)).collect())

    got = {(r.extract_id, r.column_name): r for r in whole.collect()}
    table = {"claims": "claim_records", "policies": "policy_records", "customers": "customer_records"}
    entity = {r.extract_id: r.entity for r in manifest.collect()}
    seen = {}
    rows = {e: {} for e in table}
    for e, name in table.items():
        for r in raw.table(name).collect():
            rows[e].setdefault(r.extract_id, []).append(r)
    assert len(got) == sum(len(raw.table(table[e]).columns) for e in entity.values())
    for i in order:
        own = rows[entity[i]].get(i, [])
        for column in raw.table(table[entity[i]]).columns:
            values = [r[column] for r in own]
            true = seen.setdefault((entity[i], column), set())
            true |= {v for v in values if v is not None}
            r = got[i, column]
            assert (r.row_count, r.null_count) == (len(own), values.count(None))
            assert abs(r.distinct_so_far - len(true)) <= 0.1 * len(true)
