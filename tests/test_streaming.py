import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimwise.plans.processed import CLAIMS_WITH_DETAILS_SQL
from claimwise.schemas import CLAIM_RECORDS
from claimwise.sources import upsert
from claimwise.streaming import claims as jobs
from tests.compare import assert_same_rows, duck_connection, normalized

CUT = dt.datetime(2022, 1, 1)


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """claim_records split in two arrivals by load time, written as stream files."""
    folder = f"{data_dir}/sf0.001"
    claims = spark.read.parquet(f"{folder}/claim_records.parquet")
    source = str(tmp_path_factory.mktemp("stream") / "source")
    early = claims.filter(F.col("loaded_at") < F.lit(CUT))
    late = claims.filter(F.col("loaded_at") >= F.lit(CUT))

    def arrive(part: int) -> None:
        (early if part == 0 else late).coalesce(2).write.parquet(f"{source}/{part}")

    return folder, source, arrive


def test_stream_jobs_resume_and_match_sql(spark, arrivals, tmp_path):
    work = str(tmp_path)
    folder, source, arrive = arrivals
    arrive(0)

    def stream():
        return jobs.claim_stream(spark, f"{source}/*", files_per_batch=1)

    policies = spark.read.parquet(f"{folder}/policy_records.parquet")
    customers = spark.read.parquet(f"{folder}/customer_records.parquet")

    def start_all():
        return [
            jobs.enrich_claims(stream(), policies, customers, f"{work}/wide", f"{work}/ck_wide"),
            jobs.dedupe_claims(stream(), f"{work}/dedupe", f"{work}/ck_dedupe"),
            jobs.upsert_current_claims(stream(), f"{work}/current", f"{work}/ck_current", 8),
            jobs.daily_claim_counts(stream(), f"{work}/daily", f"{work}/ck_daily"),
        ]

    for q in start_all():
        jobs.run_to_completion(q)
    arrive(1)
    for q in start_all():
        jobs.run_to_completion(q)
    con = duck_connection(folder)
    assert_same_rows(jobs.read_enriched(spark, f"{work}/wide"), con, CLAIMS_WITH_DETAILS_SQL)
    assert_same_rows(jobs.read_deduped(spark, f"{work}/dedupe"), con, "SELECT DISTINCT * FROM claim_records")
    latest = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY claim_id
                ORDER BY loaded_at DESC) AS rn FROM claim_records) WHERE rn = 1"""
    assert_same_rows(upsert.read_current_table(spark, f"{work}/current"), con, latest)
    daily = spark.read.parquet(f"{work}/daily").agg(F.sum("rows")).first()[0]
    assert daily == con.execute("SELECT count(*) FROM claim_records").fetchone()[0]


def test_enrichment_joins_policies_to_customers_once_a_run(spark, data_dir, tmp_path):
    claims, policies, customers = (spark.read.parquet(f"{data_dir}/sf0.001/{t}_records.parquet") for t in ("claim", "policy", "customer"))
    claims.repartition(3).write.parquet(str(tmp_path / "source"))
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(policy_type):
        seen.add(1)
        return policy_type

    stream = jobs.claim_stream(spark, str(tmp_path / "source"), files_per_batch=1)
    counting = policies.withColumn("policy_type", counted("policy_type"))
    jobs.run_to_completion(jobs.enrich_claims(stream, counting, customers, str(tmp_path / "out"), str(tmp_path / "ck")))
    assert len(list((tmp_path / "out").glob("batch=*"))) == 3
    assert 0 < seen.value <= policies.count()


def test_replaying_a_batch_into_the_upsert_changes_nothing(spark, data_dir, tmp_path):
    claims = spark.read.parquet(f"{data_dir}/sf0.001/claim_records.parquet")
    path = str(tmp_path / "current")
    upsert.merge_versions(spark, path, claims, "claim_id", 4)
    first = normalized(upsert.read_current_table(spark, path).collect())
    upsert.merge_versions(spark, path, claims.filter(F.col("loaded_at") < F.lit(CUT)), "claim_id", 4)
    assert normalized(upsert.read_current_table(spark, path).collect()) == first


def _made_up_claims(spark, rows):
    """Claim rows of ``(claim_id, status, claim_date, day loaded)``; other columns are NULL."""
    df = spark.createDataFrame(rows, "claim_id string, status string, claim_date string, day int")
    df = df.withColumn("loaded_at", F.timestamp_seconds(F.lit(1_600_000_000) + F.col("day") * 86400))
    given = {f.name: (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CLAIM_RECORDS.fields}
    return df.select(*given.values())


def test_each_claim_is_reported_once_with_its_first_decision(spark, tmp_path):
    # "kept" is decided in time, "slow" too late, "open" never, "late" after a stop; copies of old rows arrive again.
    first = [("kept", "Pending", None, 0), ("kept", " approved", None, 5), ("slow", "Pending", None, 1), ("open", "PENDING", None, 2),
             ("late", "Pending", None, 20), ("odd", "Approved", None, 3), ("new", "Pending", None, 60)]
    second = [("kept", "Pending", None, 62), ("kept", "Rejected", None, 62), ("late", "Rejected", None, 110), ("slow", "Approved", None, 95), ("odd", "Approved", None, 111)]
    third = [("slow", "Approved", None, 111), ("late", "Approved", None, 111), ("open", "Approved", None, 112)]
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    known = []
    for i, rows in enumerate((first, second, third)):
        _made_up_claims(spark, rows).coalesce(1).write.parquet(f"{source}/{i}")
        jobs.run_to_completion(jobs.first_decisions(jobs.claim_stream(spark, f"{source}/*"), out, checkpoint))
        known.append({r.claim_id: r.outcome for r in spark.read.parquet(out).collect()})
        assert spark.read.parquet(out).count() == len(known[-1])
    assert known[0] == {"kept": "Approved"}
    assert known[1] == known[2] == {"kept": "Approved", "slow": "Overdue", "late": "Rejected", "open": "Overdue"}


def test_a_claim_that_arrives_out_of_order_is_still_reported(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    for i, rows in enumerate(([("a", "Pending", None, 0), ("b", "Pending", None, 50)], [("c", "Pending", None, 40), ("c", "Approved", None, 45)])):
        _made_up_claims(spark, rows).coalesce(1).write.parquet(f"{source}/{i}")
        jobs.run_to_completion(jobs.first_decisions(jobs.claim_stream(spark, f"{source}/*"), out, checkpoint))
    reports = jobs.read_decisions(spark, out)
    assert reports.columns == ["claim_id", "opened_at", "outcome", "decided_at"]
    assert [(r.claim_id, r.outcome) for r in reports.collect()] == [("c", "Approved")]


def test_deduped_rows_of_a_day_share_a_file(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    rows = [(f"claim {i}", "Pending", None, i % 3) for i in range(300)]
    _made_up_claims(spark, rows).write.parquet(f"{source}/0")
    jobs.run_to_completion(jobs.dedupe_claims(jobs.claim_stream(spark, f"{source}/*"), out, str(tmp_path / "checkpoint")))
    passed = jobs.read_deduped(spark, out)
    assert passed.count() == 300
    assert len(passed.inputFiles()) == 3


def test_a_loss_date_in_the_future_closes_no_day(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    # Loaded from 2020-09-13 on; the year 2994 is a made-up typing error.
    for i, rows in enumerate(([("a", None, "2020-09-01", 0), ("b", None, "2994-01-01", 1)], [("c", None, "2020-09-02", 2), ("d", None, "2020-12-01", 90)])):
        _made_up_claims(spark, rows).coalesce(1).write.parquet(f"{source}/{i}")
        jobs.run_to_completion(jobs.late_claims_by_loss_day(jobs.claim_stream(spark, f"{source}/*"), out, str(tmp_path / "checkpoint")))
    assert {str(r.loss_day): r.claims for r in spark.read.parquet(out).collect()} == {"2020-09-01": 1, "2020-09-02": 1}


def test_counts_between_batches_stay_in_few_files(spark, tmp_path):
    source = str(tmp_path / "source")
    _made_up_claims(spark, [("a", "Pending", "2020-09-01", 0), ("b", "Approved", "2020-12-01", 90)]).coalesce(1).write.parquet(source)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        for name, start in (("daily", jobs.daily_claim_counts), ("late", jobs.late_claims_by_loss_day)):
            jobs.run_to_completion(start(jobs.claim_stream(spark, source), str(tmp_path / name), str(tmp_path / f"{name}_checkpoint")))
            assert spark.read.parquet(str(tmp_path / name)).count() == {"daily": 2, "late": 1}[name]
            assert len(list((tmp_path / f"{name}_checkpoint").rglob("*"))) < 60
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_a_loss_day_takes_late_claims_until_it_is_closed(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    runs = [
        # "b" comes in the batch right after the one that moved the watermark past its day, with a copy of "a".
        [[("a", None, "2020-09-01", 0), ("x", None, "2020-12-01", 90)], [("b", None, "2020-09-01", 91), ("a", None, "2020-09-01", 91)]],
        # The run before closed the day of "c", but not that of "d".
        [[("c", None, "2020-09-01", 92), ("d", None, "2020-11-20", 92)], [("y", None, "2021-02-01", 150)]],
    ]
    seen = []
    for i, batches in enumerate(runs):
        for j, rows in enumerate(batches):
            _made_up_claims(spark, rows).coalesce(1).write.parquet(f"{source}/{i}{j}")
        jobs.run_to_completion(jobs.late_claims_by_loss_day(jobs.claim_stream(spark, f"{source}/*", 1), out, str(tmp_path / "checkpoint")))
        seen.append({str(r.loss_day): r.claims for r in spark.read.parquet(out).collect()})
    assert seen == [{"2020-09-01": 2}, {"2020-09-01": 2, "2020-11-20": 1, "2020-12-01": 1}]
