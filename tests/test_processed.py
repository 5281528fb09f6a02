import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimwise.functions.dates import age_in_years, duration_months, parse_date_text
from claimwise.plans import processed, records
from tests.compare import assert_same_rows, duck_connection

SCALES = ["sf0.001", "odd"]


def test_age_edge_cases(spark):
    rows = [
        ("2001-01-01", 24), ("2001-01-07", 24), ("2001-01-08", 23), ("2000-02-29", 24),
        ("2025-01-01", 0), ("2025-06-01", 0), ("2026-06-01", -1), (None, None),
        ("oops", None), (" 2001-01-01 ", 24), ("2001/01/01", None), ("2023-02-30", None),
    ]
    df = spark.createDataFrame(rows, "dob string, expected int")
    got = df.select(age_in_years(parse_date_text("dob"), dt.date(2025, 1, 1)).alias("a"), "expected")
    assert all(r.a == r.expected for r in got.collect())


def test_duration_edge_cases(spark):
    rows = [
        ("2024-01-15", "2024-02-15", 1), ("2024-01-15", "2024-02-14", 0),
        ("2024-01-01", "2024-12-31", 11), ("2024-01-31", "2024-02-29", 1),
        ("2024-01-30", "2024-02-29", 0), ("2024-03-10", "2024-01-20", -1),
        ("2024-01-15", None, None), ("2023-02-30", "2024-01-15", None),
    ]
    df = spark.createDataFrame(rows, "s string, e string, expected int")
    d = duration_months(parse_date_text("s"), parse_date_text("e"))
    got = df.select(d.alias("d"), "expected").collect()
    assert all(r.d == r.expected for r in got), got


def test_duration_matches_months_between(spark):
    days = spark.range(0, 400).select(F.date_add(F.lit(dt.date(2023, 12, 1)), F.col("id").cast("int")).alias("d"))
    pairs = days.alias("a").join(days.alias("b"), F.col("a.d") <= F.col("b.d") + 200)
    diff = pairs.filter(
        duration_months(F.col("a.d"), F.col("b.d"))
        != F.months_between(F.col("b.d"), F.col("a.d")).cast("int")
    )
    assert diff.count() == 0


def test_join_edge_cases(spark):
    # Made-up ids: duplicates, orphans, a NULL key and a wrong-case key.
    claims = spark.createDataFrame(
        [("k1", "pa"), ("k2", "pa"), ("k3", "pb"), ("k4", "px"), ("k5", None), ("k6", "pc"), ("k7", "PA")],
        "claim_id string, policy_id string",
    ).select("claim_id", "policy_id", F.lit("2024-01-01").alias("claim_date"),
             F.lit(1.0).alias("claim_amount"), F.lit("Pending").alias("status"))
    policies = spark.createDataFrame(
        [("pa", "u1"), ("pb", "u2"), ("pb", "u2"), ("pc", "ux"), ("pd", "u1"), (None, "u1")],
        "policy_id string, customer_id string",
    ).select("policy_id", "customer_id", F.lit("Auto").alias("policy_type"),
             F.lit("2024-01-01").alias("start_date"), F.lit(None).cast("string").alias("end_date"),
             F.lit(1.0).alias("premium"))
    customers = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "customer_id string").select(
        "customer_id", F.lit("n").alias("name"), F.lit("2000-01-01").alias("dob"),
        F.lit("Male").alias("gender"), F.lit("East").alias("region"))
    cp = processed.claims_join_policies(claims, processed.policy_duration(policies))
    assert sorted(r.claim_id for r in cp.collect()) == ["k1", "k2", "k3", "k3", "k6"]
    wide = processed.wide_table(claims, policies, customers)
    assert sorted(r.claim_id for r in wide.collect()) == ["k1", "k2", "k3", "k3"]
    assert wide.columns[:3] == ["customer_id", "policy_id", "claim_id"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,sql",
    [
        (processed.customer_age_job, processed.CUSTOMER_AGE_SQL),
        (processed.policy_duration_job, processed.POLICY_DURATION_SQL),
        (processed.claims_join_policies_job, processed.CLAIMS_JOIN_POLICIES_SQL),
        (processed.claims_with_details_job, processed.CLAIMS_WITH_DETAILS_SQL),
    ],
)
def test_processed_matches_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_utc_date_ignores_session_zone(spark):
    from claimwise.functions.dates import utc_date

    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = df.select(F.to_timestamp(F.lit("2024-03-01 23:30:00+00:00")).alias("t"))
        assert shifted.select(utc_date("t").alias("d")).first().d == dt.date(2024, 3, 1)
        late = spark.sql("SELECT to_timestamp('2024-03-02 01:30:00+00:00') AS t")
        assert late.select(utc_date("t").alias("d")).first().d == dt.date(2024, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hot_policy_join_is_split_across_tasks(spark):
    import contextlib
    import io

    # Made-up claims: a third of them on one hot policy.
    claims = spark.range(0, 120000).select(
        F.concat(F.lit("CL"), F.col("id").cast("string")).alias("claim_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("P"), (F.col("id") % 4000).cast("string"))).alias("policy_id"),
        F.lit("2024-01-01").alias("claim_date"), F.lit(10.0).alias("claim_amount"), F.lit("Pending").alias("status"),
    )
    ids = spark.range(0, 4000).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("policy_id"))
    policies = ids.unionByName(spark.createDataFrame([("HOT",)], "policy_id string")).select(
        "policy_id", F.lit("C1").alias("customer_id"), F.lit("Auto").alias("policy_type"),
        F.lit("2023-01-01").alias("start_date"), F.lit("2025-01-01").alias("end_date"), F.lit(1.0).alias("premium"),
    )
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        now = F.timestamp_seconds(F.lit(1_700_000_000))
        customers = spark.createDataFrame([("C1", "x", "1980-01-01", "Male", "East")], "customer_id string, name string, dob string, gender string, region string")
        current = records.current_claims_with_details(*[df.withColumn("loaded_at", now) for df in (claims, policies, customers)], dt.date(2024, 1, 1))
        for joined in (processed.claims_join_policies(claims, processed.policy_duration(policies)), current):
            assert len(joined.collect()) == 120000
            plan = io.StringIO()
            with contextlib.redirect_stdout(plan):
                joined.explain()
            assert "isFinalPlan=true" in plan.getvalue()
            assert "skew=true" in plan.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_claims_are_joined_once_to_policies_with_their_customers(spark, data_dir):
    wide = processed.claims_with_details_job(spark, f"{data_dir}/sf0.001")
    last = next(line for line in wide._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line)
    assert "policy_id" in last and "customer_id" not in last
