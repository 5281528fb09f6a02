import pytest
from pyspark.sql import functions as F

from claimwise.operators.versions import distinct_rows
from claimwise.plans import quality as ql
from claimwise.plans import records as rc
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (rc.claims_current_state_job, rc.CLAIMS_CURRENT_STATE_SQL),
    (rc.policies_current_state_job, rc.POLICIES_CURRENT_STATE_SQL),
    (rc.customers_current_state_job, rc.CUSTOMERS_CURRENT_STATE_SQL),
    (rc.dedupe_exact_repeats_job, rc.DEDUPE_EXACT_REPEATS_SQL),
    (rc.current_claims_with_details_job, rc.CURRENT_CLAIMS_WITH_DETAILS_SQL),
    (rc.claim_status_transitions_job, rc.CLAIM_STATUS_TRANSITIONS_SQL),
    (rc.time_to_decision_job, rc.TIME_TO_DECISION_SQL),
    (rc.customer_history_intervals_job, rc.CUSTOMER_HISTORY_INTERVALS_SQL),
    (ql.orphan_claims_job, ql.ORPHAN_CLAIMS_SQL),
    (ql.orphan_policies_job, ql.ORPHAN_POLICIES_SQL),
    (ql.key_case_mismatches_job, ql.KEY_CASE_MISMATCHES_SQL),
    (ql.validate_claims_job, ql.VALIDATE_CLAIMS_SQL),
    (ql.validate_policies_job, ql.VALIDATE_POLICIES_SQL),
    (ql.validate_customers_job, ql.VALIDATE_CUSTOMERS_SQL),
    (ql.column_profile_job, ql.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_validation_reasons_on_made_up_rows(spark):
    # Made-up claim rows, each failing different checks.
    rows = [
        ("k1", " ", "2024/01/02", -5.0, "approved "),
        ("k2", "P1", "2024-01-02", None, "Maybe"),
        ("k3", "P1", " 2024-01-02 ", 10.0, " PENDING"),
    ]
    df = spark.createDataFrame(rows, "claim_id string, policy_id string, claim_date string, "
                                     "claim_amount double, status string")
    got = {r.claim_id: r for r in ql.check_claims(df).collect()}
    assert got["k1"].reasons == ["amount_negative", "claim_date_invalid", "policy_id_missing"]
    assert got["k1"].status_value == "Approved"
    assert got["k2"].reasons == ["amount_missing", "status_invalid"]
    assert got["k3"].valid and got["k3"].reasons == [] and got["k3"].status_value == "Pending"


def test_every_row_lands_once(spark, data_dir, tmp_path):
    claims = spark.read.parquet(f"{data_dir}/odd/claim_records.parquet")
    clean, quarantine = ql.split_clean_and_quarantine(ql.check_claims(claims), str(tmp_path / "v"))
    c, qn = spark.read.parquet(clean), spark.read.parquet(quarantine)
    assert c.count() + qn.count() == claims.count()
    assert c.filter(F.size("reasons") > 0).count() == 0
    assert qn.filter(F.size("reasons") == 0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (ql.late_arriving_claims_job, ql.LATE_ARRIVING_CLAIMS_SQL),
        (ql.extract_load_reconciliation_job, ql.EXTRACT_LOAD_RECONCILIATION_SQL),
    ],
)
def test_added_quality_jobs_match_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_both_validated_tables_exist_when_all_rows_are_valid(spark, tmp_path):
    checked = spark.range(5).withColumn("valid", F.lit(True))
    clean, quarantine = ql.split_clean_and_quarantine(checked, str(tmp_path / "v"))
    assert spark.read.parquet(clean).count() == 5
    assert spark.read.parquet(quarantine).count() == 0


def test_repeats_are_looked_for_once_rows_are_dealt_out(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("b", None), ("b", None), (None, 1.0), (None, 1.0)], "k string, x double")
    kept = distinct_rows(rows)
    assert kept.count() == 3
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rindex("Aggregate") < plan.rindex("Exchange")  # inputs stand below
