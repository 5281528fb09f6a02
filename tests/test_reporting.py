import pytest

from claimwise.plans import reporting as r
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (r.claims_by_status_job, r.CLAIMS_BY_STATUS_SQL),
    (r.monthly_claim_totals_job, r.MONTHLY_CLAIM_TOTALS_SQL),
    (r.policy_claim_counts_job, r.POLICY_CLAIM_COUNTS_SQL),
    (r.customers_without_policies_job, r.CUSTOMERS_WITHOUT_POLICIES_SQL),
    (r.policies_without_claims_job, r.POLICIES_WITHOUT_CLAIMS_SQL),
    (r.top_customers_by_claim_amount_job, r.TOP_CUSTOMERS_BY_CLAIM_AMOUNT_SQL),
    (r.largest_claims_per_region_job, r.LARGEST_CLAIMS_PER_REGION_SQL),
    (r.approval_rate_by_region_gender_job, r.APPROVAL_RATE_BY_REGION_GENDER_SQL),
    (r.claims_by_region_and_type_job, r.CLAIMS_BY_REGION_AND_TYPE_SQL),
    (r.loss_ratio_by_policy_type_job, r.LOSS_RATIO_BY_POLICY_TYPE_SQL),
    (r.claims_by_age_band_job, r.CLAIMS_BY_AGE_BAND_SQL),
    (r.status_pivot_by_policy_type_job, r.STATUS_PIVOT_BY_POLICY_TYPE_SQL),
    (r.premium_rollup_region_type_job, r.PREMIUM_ROLLUP_REGION_TYPE_SQL),
    (r.claims_cube_status_type_region_job, r.CLAIMS_CUBE_STATUS_TYPE_REGION_SQL),
    (r.year_over_year_claims_by_type_job, r.YEAR_OVER_YEAR_CLAIMS_BY_TYPE_SQL),
    (r.claim_frequency_per_exposure_job, r.CLAIM_FREQUENCY_PER_EXPOSURE_SQL),
    (r.customer_policy_summary_job, r.CUSTOMER_POLICY_SUMMARY_SQL),
    (r.policies_in_force_as_of_job, r.POLICIES_IN_FORCE_AS_OF_SQL),
    (r.active_policies_by_month_job, r.ACTIVE_POLICIES_BY_MONTH_SQL),
    (r.customer_lifetime_value_job, r.CUSTOMER_LIFETIME_VALUE_SQL),
    (r.premium_by_policy_year_job, r.PREMIUM_BY_POLICY_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)
