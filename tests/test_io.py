import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimwise.plans import catalog, pipeline
from claimwise.plans.processed import CLAIMS_WITH_DETAILS_SQL
from claimwise.schemas import CLAIM_RECORDS
from claimwise.sources import partitioned, store, upsert
from claimwise.sources.sinks import check_output_path
from tests.compare import assert_same_rows, duck_connection, normalized

# Made-up rows for the test: commas, quotes, newlines, empty text, NULLs and spaces.
TRICKY = [
    ("a,b", " lead", 1.5, dt.datetime(2020, 1, 1, 1, 2, 3, 456789)),
    ('q"uote', "", 2.0, None),
    ("line\nbreak", None, None, dt.datetime(2021, 5, 5)),
    ("ünï", "trail ", 12345678.25, dt.datetime(2019, 1, 1)),
]
TRICKY_SCHEMA = "a string, b string, c double, t timestamp"


def _rows(df):
    return normalized(df.collect())


def test_output_overlap_is_refused(spark):
    check_output_path("/data/out", ["/data/in"])
    for bad in ["/data/in", "/data/in/sub", "/data", "file:/data/in/"]:
        with pytest.raises(ValueError):
            check_output_path(bad, ["/data/in"])


def test_missing_input_raises(spark, tmp_path):
    from claimwise.sources.tables import parquet_scan

    with pytest.raises(Exception):
        parquet_scan(spark, str(tmp_path / "nope")).collect()


def test_refresh_publish_register_and_republish(spark, data_dir, tmp_path):
    raw = f"{data_dir}/sf0.001"
    out = str(tmp_path / "processed")
    # Stale, larger content already sits in the target folders.
    old = spark.read.parquet(f"{raw}/claim_records.parquet")
    old.unionByName(old).write.parquet(f"{out}/claim_data")
    paths = pipeline.refresh_processed_zone(spark, raw, out, dt.date(2025, 1, 1))
    counts = {r.table_name: r.row_count for r in pipeline.published_counts(spark, paths).collect()}
    assert counts["claim_data"] == old.count()
    assert_same_rows(spark.read.parquet(paths["claims_with_details"]), duck_connection(raw), CLAIMS_WITH_DETAILS_SQL)
    before = spark.catalog.currentDatabase()
    catalog.register_tables(spark, "io_test_db", paths)
    catalog.register_tables(spark, "io_test_db", paths)
    assert spark.catalog.currentDatabase() == before
    assert spark.table("io_test_db.claim_data").count() == old.count()
    # Republish with fewer rows: the catalog name shows the new rows.
    pipeline.publish_processed({"claim_data": old.limit(3)}, out, ())
    catalog.register_tables(spark, "io_test_db", paths)
    assert spark.table("io_test_db.claim_data").count() == 3
    with pytest.raises(ValueError):
        pipeline.refresh_processed_zone(spark, raw, f"{raw}/claim_records.parquet/x", dt.date(2025, 1, 1))


def test_sql_export_keeps_text_and_database(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    df.write.parquet(str(tmp_path / "t"))
    catalog.register_tables(spark, "export_db", {"tricky": str(tmp_path / "t")})
    before = spark.catalog.currentDatabase()
    back = catalog.sql_export(spark, "select a, b, c, t from tricky", str(tmp_path / "out"), "export_db")
    assert spark.catalog.currentDatabase() == before
    assert _rows(back) == _rows(df)
    with pytest.raises(ValueError):
        catalog.sql_export(spark, "select a from tricky", str(tmp_path / "t" / "inside"), "export_db")


@pytest.mark.parametrize(
    "job,sql",
    [
        (catalog.table_preview_ordered_job, catalog.TABLE_PREVIEW_ORDERED_SQL),
        (catalog.export_sql_result_job, catalog.EXPORT_SQL_RESULT_SQL),
        (catalog.conform_declared_schema_job, catalog.CONFORM_DECLARED_SCHEMA_SQL),
        (catalog.parquet_scan_raw_job, catalog.PARQUET_SCAN_RAW_SQL),
        (catalog.register_processed_tables_job, catalog.REGISTER_PROCESSED_TABLES_SQL),
        (partitioned.partitioned_claims_write_job, partitioned.PARTITIONED_CLAIMS_WRITE_SQL),
    ],
)
def test_catalog_jobs_match_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/odd"
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_preview_is_five_rows_of_the_table(spark, data_dir):
    rows = catalog.preview_processed_tables_job(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 5
    wide = {tuple(r) for r in duck_connection(f"{data_dir}/sf0.001").execute(CLAIMS_WITH_DETAILS_SQL).fetchall()}
    assert all(tuple(r) in wide for r in rows)


def test_schema_drift_report(spark, data_dir):
    got = {tuple(r) for r in catalog.schema_drift_report_job(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {
        ("claim_id", "string", "string", "match"),
        ("policy_id", "string", "string", "match"),
        ("claim_date", "string", "string", "match"),
        ("claim_amount", "double", "double", "match"),
        ("status", None, "string", "file_only"),
        ("description", None, "string", "file_only"),
        ("loaded_at", None, "timestamp", "file_only"),
        ("extract_id", None, "bigint", "file_only"),
        ("CustomerID", "string", None, "declared_only"),
    }


def test_partitioned_write_rerun_does_not_duplicate(spark, data_dir, tmp_path):
    claims = spark.read.parquet(f"{data_dir}/odd/claim_records.parquet")
    from claimwise.operators.versions import current_claims

    path = str(tmp_path / "bymonth")
    partitioned.write_claims_by_month(current_claims(claims), path)
    partitioned.write_claims_by_month(current_claims(claims), path)
    assert spark.read.parquet(path).count() == current_claims(claims).count()


def test_merge_in_place_and_idempotent(spark, data_dir, tmp_path):
    claims = spark.read.parquet(f"{data_dir}/odd/claim_records.parquet")
    cut = F.lit(dt.datetime(2024, 1, 1))
    path = str(tmp_path / "current")
    upsert.write_current_table(claims.filter(F.col("loaded_at") < cut), path, "claim_id", buckets=8)
    batch = claims.filter(F.col("loaded_at") >= cut)
    upsert.merge_versions(spark, path, batch, "claim_id", buckets=8)
    first = _rows(upsert.read_current_table(spark, path))
    con = duck_connection(f"{data_dir}/odd")
    from claimwise.plans.records import CLAIMS_CURRENT_STATE_SQL

    expected = normalized(con.execute(CLAIMS_CURRENT_STATE_SQL).fetchall())
    assert first == [r[:-1] for r in expected]
    upsert.merge_versions(spark, path, batch, "claim_id", buckets=8)
    assert _rows(upsert.read_current_table(spark, path)) == first


def test_run_pipeline_over_a_zone(spark, data_dir, tmp_path):
    zone = tmp_path / "zone"
    for table in ("claim_records", "policy_records", "customer_records"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(str(zone / "raw" / f"{table}.parquet"))
    paths = pipeline.run_pipeline(spark, str(zone), dt.date(2025, 1, 1))
    assert set(paths) == set(pipeline.PROCESSED_TABLES)
    assert_same_rows(spark.read.parquet(paths["claims_with_details"]), duck_connection(f"{data_dir}/sf0.001"),
                     CLAIMS_WITH_DETAILS_SQL)


def test_schema_drift_reports_type_differences():
    from claimwise.schemas import schema_of

    stored = schema_of("claim_id string, claim_amount string, extra bigint")
    declared = schema_of("ClaimID string, ClaimAmount double, CustomerID string")
    assert set(catalog.schema_drift(stored, declared)) == {
        ("claim_id", "string", "string", "match"),
        ("claim_amount", "double", "string", "type_differs"),
        ("extra", None, "bigint", "file_only"),
        ("CustomerID", "string", None, "declared_only"),
    }


def test_merge_keeps_the_bucket_count_of_the_table(spark, tmp_path):
    path = str(tmp_path / "current")
    rows = spark.range(50).select(F.col("id").cast("string").alias("claim_id"), F.timestamp_seconds("id").alias("loaded_at"))
    upsert.write_current_table(rows, path, "claim_id", buckets=8)
    upsert.merge_versions(spark, path, rows.withColumn("loaded_at", F.timestamp_seconds(F.lit(1000))), "claim_id", buckets=5)
    merged = upsert.read_current_table(spark, path)
    assert merged.count() == merged.select("claim_id").distinct().count() == 50
    assert merged.select("loaded_at").distinct().count() == 1
    assert {f.name for f in tmp_path.iterdir()} == {"current"}  # no working copy is left beside the table


class _Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["write", "commit", "rename"])
def test_a_merge_stopped_at_any_step_loses_nothing(spark, tmp_path, monkeypatch, step):
    path = str(tmp_path / "current")
    rows = spark.range(100).select(F.col("id").cast("string").alias("claim_id"), F.timestamp_seconds("id").alias("loaded_at"))
    later = rows.filter("claim_id < 5").withColumn("loaded_at", F.timestamp_seconds(F.lit(1000)))
    upsert.write_current_table(rows, path, "claim_id", buckets=4)
    before = _rows(upsert.read_current_table(spark, path))

    def stop(*args, **kwargs):
        raise _Stopped

    with monkeypatch.context() as patch:
        if step == "rename":
            patch.setattr(store.json, "dumps", stop)  # after the commit file's draft was opened
        else:
            patch.setattr(store.Store, step, stop)
        with pytest.raises(_Stopped):
            upsert.merge_versions(spark, path, later, "claim_id")
    assert _rows(upsert.read_current_table(spark, path)) == before
    upsert.merge_versions(spark, path, later, "claim_id")
    merged = upsert.read_current_table(spark, path)
    assert merged.count() == 100 and merged.filter(F.col("loaded_at") == F.timestamp_seconds(F.lit(1000))).count() == later.count()


def test_buckets_follow_the_size_of_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_BUCKET", 10)
    path = str(tmp_path / "current")
    rows = lambda a, b: spark.range(a, b).select(F.col("id").cast("string").alias("claim_id"), F.timestamp_seconds("id").alias("loaded_at"))
    upsert.write_current_table(rows(0, 35), path, "claim_id")
    counts = [store.Store(spark, path).tables()["current"].buckets]
    for a in (35, 100, 200):
        upsert.merge_versions(spark, path, rows(a, 2 * a), "claim_id")
        counts.append(store.Store(spark, path).tables()["current"].buckets)
    assert counts == [4, 4, 4, 37] and upsert.read_current_table(spark, path).count() == 35 + 35 + 100 + 200
    held = store.Store(spark, path)
    assert held.versions() == [1, 2, 3, 4] and held.read("current", 1).count() == 35
    used = {f.split("/")[1] for f in held.tables()["current"].folders}
    assert held.unused_folders(keep=1) and not any(name in folder for name in used for folder in held.unused_folders(keep=1))


def test_sql_export_works_beside_temporary_views(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    catalog.register_tables(spark, "export_views_db", {"numbers": str(tmp_path / "t")})
    spark.range(1).createOrReplaceTempView("beside_the_export")
    try:
        assert catalog.sql_export(spark, "select id from numbers", str(tmp_path / "out"), "export_views_db").count() == 3
    finally:
        spark.catalog.dropTempView("beside_the_export")


def test_latest_claims_are_picked_once_rows_are_dealt_out(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], CLAIM_RECORDS).write.parquet(str(tmp_path / "claim_records.parquet"))
    written = []
    monkeypatch.setattr(partitioned, "write_claims_by_month", lambda claims, path: written.append(claims))
    monkeypatch.setattr(partitioned, "partition_counts", lambda spark, path: None)
    partitioned.partitioned_claims_write_job(spark, str(tmp_path))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rindex("Sort") < plan.rindex("Exchange")  # inputs stand below
