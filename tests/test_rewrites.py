"""Writes and streams that must not lose, repeat or delete rows. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimwise.plans import catalog, pipeline, reporting
from claimwise.plans.current import CurrentZone, shape_claims, shape_customers, shape_policies
from claimwise.schemas import CLAIM_RECORDS, CUSTOMER_RECORDS, POLICY_RECORDS
from claimwise.sources import partitioned
from claimwise.sources.sinks import check_output_path, overwrite_parquet
from claimwise.streaming import claims as jobs


def _claim(key, day, loaded, status="Pending"):
    return (key, "P1", day, 10.0, status, None, loaded, 1)


def test_relative_and_respelled_paths_are_refused(spark, tmp_path):
    table = str(tmp_path / "raw")
    spark.range(5).write.parquet(table)
    for path in (os.path.relpath(table), f"file://{table}", f"{table}/../raw"):
        with pytest.raises(ValueError):
            overwrite_parquet(spark.read.parquet(table), path)
    with pytest.raises(ValueError):
        pipeline.publish_processed({"raw": spark.read.parquet(table)}, str(tmp_path), ())
    with pytest.raises(ValueError):
        catalog.sql_export(spark, f"SELECT * FROM parquet.`{table}`", table)
    with pytest.raises(ValueError):
        check_output_path("s3://lake/raw", ["s3a://lake/raw/claims"])
    assert spark.read.parquet(table).count() == 5


def test_one_column_nulls_survive_export(spark, tmp_path):
    out = catalog.sql_export(spark, "SELECT * FROM VALUES ('x'), (NULL), (''), ('y') AS t(a)", str(tmp_path / "one"))
    assert sorted(str(r.a) for r in out.collect()) == ["", "None", "x", "y"]


def test_declared_names_match_in_any_case(spark):
    df = spark.createDataFrame([("c1",)], "claim_id string")
    assert catalog.conform_schema(df, catalog.schema_of("Claim_ID string")).first()[0] == "c1"


def test_rewritten_months_hold_a_moved_claim_once(spark, tmp_path):
    path, now = str(tmp_path / "months"), dt.datetime(2024, 3, 1)
    for day in ("2024-01-05", "2024-02-05"):
        partitioned.write_claims_by_month(spark.createDataFrame([_claim("c1", day, now)], CLAIM_RECORDS), path)
    assert spark.read.parquet(path).count() == 1


def test_policy_that_ends_before_it_starts_is_never_active(spark):
    now = dt.datetime(2024, 1, 1)
    rows = [("P1", "C1", "Auto", "2020-06-01", "2020-02-01", 1.0, now, 1), ("P2", "C1", "Auto", "2020-02-01", "2020-05-01", 1.0, now, 1)]
    zone = CurrentZone(
        shape_claims(spark.createDataFrame([], CLAIM_RECORDS)),
        shape_policies(spark.createDataFrame(rows, POLICY_RECORDS)),
        shape_customers(spark.createDataFrame([], CUSTOMER_RECORDS)),
    )
    counts = [r[-1] for r in reporting.active_policies_by_month(zone, dt.date(2020, 1, 1), dt.date(2020, 8, 1)).collect()]
    assert min(counts) >= 0 and sum(counts) == 4


def _arrive(spark, source, name, rows):
    spark.createDataFrame(rows, CLAIM_RECORDS).coalesce(1).write.parquet(f"{source}/{name}")


def test_late_new_rows_pass_and_late_copies_do_not(spark, tmp_path):
    source, out, mark = (str(tmp_path / n) for n in ("in", "out", "mark"))
    old, new = _claim("c1", "2024-01-01", dt.datetime(2024, 1, 2)), _claim("c2", "2024-01-01", dt.datetime(2024, 2, 1))
    late = _claim("c3", "2024-01-01", dt.datetime(2024, 1, 2, 5))
    for name, rows in (("a", [old, new, old]), ("b", [late, old]), ("c", [late, new])):
        _arrive(spark, source, name, rows)
        jobs.run_to_completion(jobs.dedupe_claims(jobs.claim_stream(spark, f"{source}/*"), out, mark))
    assert sorted(r.claim_id for r in jobs.read_deduped(spark, out).collect()) == ["c1", "c2", "c3"]


def test_loss_days_count_claims_not_versions(spark, tmp_path):
    source, out, mark = (str(tmp_path / n) for n in ("in", "out", "mark"))
    first, second = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 9)
    rows = [_claim("c1", "2024-01-01", first), _claim("c1", "2024-01-01", first), _claim("c1", "2024-01-01", second, "Approved")]
    _arrive(spark, source, "a", [*rows, _claim("c2", "2024-01-01", first)])
    _arrive(spark, source, "b", [_claim("c9", "2024-06-01", dt.datetime(2024, 6, 2))])
    stream = jobs.claim_stream(spark, f"{source}/*", files_per_batch=1)
    jobs.run_to_completion(jobs.late_claims_by_loss_day(stream, out, mark))
    assert {r.loss_day: r.claims for r in spark.read.parquet(out).collect()} == {dt.date(2024, 1, 1): 2}
