"""Jobs on versioned stores, merged customers, declared tables and loss development, on odd and made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimwise.functions.dates import AS_OF
from claimwise.operators.versions import current_claims, current_customers, current_policies
from claimwise.plans import catalog, entities, pipeline, reserving
from claimwise.plans.changes import DetailsStore
from claimwise.plans.processed import wide_table
from claimwise.sources.sinks import overwrite_parquet
from claimwise.sources.store import Store
from claimwise.sources.tables import RawZone

from tests.compare import assert_same_rows, duck_connection, normalized

CUT = dt.datetime(2025, 1, 1)
BEFORE, LATER = f"loaded_at < '{CUT}'", f"loaded_at >= '{CUT}'"


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return RawZone(spark, f"{data_dir}/odd")


def _batch(raw, condition):
    return [t.filter(condition) for t in (raw.claims, raw.policies, raw.customers)]


def _rows(df):
    return normalized(df.collect())


@pytest.fixture
def details(spark, raw, tmp_path):
    made = DetailsStore(spark, str(tmp_path / "details"), AS_OF)
    made.publish(*_batch(raw, BEFORE))
    return made


def test_changed_details_equal_a_full_rebuild(raw, details):
    before = {r["claim_id"]: r for r in details.details().collect()}
    log = {r["claim_id"]: r["change"] for r in details.apply(*_batch(raw, LATER)).collect()}
    rebuilt = wide_table(current_claims(raw.claims), current_policies(raw.policies), current_customers(raw.customers), AS_OF)
    assert _rows(details.details()) == _rows(rebuilt)
    after = {r["claim_id"]: r for r in rebuilt.collect()}
    assert log == {
        i: "added" if i not in before else "removed" if i not in after else "changed"
        for i in before.keys() | after.keys() if before.get(i) != after.get(i)
    }
    assert details.apply(*_batch(raw, LATER)).count() == 0


def test_a_change_of_customer_or_policy_reaches_their_claims(spark, raw, details):
    held = details.details().filter("policy_id <> 'P0000000001'").first()
    moved = raw.customers.filter(F.col("customer_id") == held["customer_id"]).limit(1).withColumns({"region": F.lit("made up"), "loaded_at": F.lit(CUT)})
    none = [t.limit(0) for t in (raw.claims, raw.policies)]
    want = {r["claim_id"]: "changed" for r in details.details().filter(F.col("customer_id") == held["customer_id"]).collect()}
    assert {r["claim_id"]: r["change"] for r in details.apply(*none, moved).collect()} == want
    ended = raw.policies.filter(F.col("policy_id") == held["policy_id"]).limit(1).withColumns({"customer_id": F.lit(None).cast("string"), "loaded_at": F.lit(CUT)})
    want = {r["claim_id"]: "removed" for r in details.details().filter(F.col("policy_id") == held["policy_id"]).collect()}
    assert {r["claim_id"]: r["change"] for r in details.apply(none[0], ended, raw.customers.limit(0)).collect()} == want


def test_a_stopped_refresh_leaves_readers_on_the_last_version(spark, raw, tmp_path, monkeypatch):
    root = str(tmp_path / "zone")
    pipeline.publish_version(spark, *_batch(raw, BEFORE), root, AS_OF)
    held = Store(spark, root)
    before = {name: held.read(name).count() for name in pipeline.PROCESSED_TABLES}
    write, written = Store.write, []

    def third_write_fails(self, *args, **kwargs):
        written.append(1)
        if len(written) == 3:
            raise OSError("made-up fault")
        return write(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "write", third_write_fails)
        with pytest.raises(OSError):
            pipeline.publish_version(spark, raw.claims, raw.policies, raw.customers, root, AS_OF)
    assert held.versions() == [1] and {name: held.read(name).count() for name in before} == before
    pipeline.publish_version(spark, raw.claims, raw.policies, raw.customers, root, AS_OF)
    assert held.read("claim_data").count() == raw.claims.count() and held.read("claim_data", 1).count() == before["claim_data"]
    assert [(r.version, r.is_current) for r in held.history().select("version", "is_current").distinct().orderBy("version").collect()] == [(1, False), (2, True)]


def test_merged_customers_hold_every_id_once(spark, raw, tmp_path, data_dir):
    held = entities.merge_duplicate_customers(spark, raw, str(tmp_path / "people"))
    customers = held.read("customers")
    assert_same_rows(customers, duck_connection(f"{data_dir}/odd"), entities.MERGE_DUPLICATE_CUSTOMERS_SQL)
    ids = customers.select("customer_id", F.explode("merged_ids").alias("id"))
    assert ids.count() == ids.select("id").distinct().count() == current_customers(raw.customers).count()
    survivor = {r.id: r.customer_id for r in ids.collect()}
    given = {r.policy_id: r.customer_id for r in current_policies(raw.policies).collect()}
    assert {r.policy_id: r.customer_id for r in held.read("policies").collect()} == {p: survivor.get(c, c) for p, c in given.items()}
    assert held.read("policies").columns == raw.policies.columns


def test_declared_tables_by_name(spark, raw, tmp_path, data_dir):
    paths = pipeline.refresh_processed_zone(spark, f"{data_dir}/odd", str(tmp_path / "zone"), AS_OF)
    spark.sql("DROP DATABASE IF EXISTS declared_test CASCADE")
    catalog.register_declared_tables(spark, "declared_test", paths)
    first = _rows(catalog.column_fill(spark, "declared_test", list(paths)))
    assert spark.table("declared_test.customer_data").columns == ["customer_id", "first_name", "last_name", "dob", "age"]
    catalog.register_declared_tables(spark, "declared_test", paths)
    assert _rows(catalog.column_fill(spark, "declared_test", list(paths))) == first
    assert_same_rows(catalog.column_fill(spark, "declared_test", list(paths)), duck_connection(f"{data_dir}/odd"), catalog.DECLARED_CATALOG_TABLES_SQL)
    assert spark.read.parquet(paths["customer_data"]).columns[:2] == ["customer_id", "name"]


def test_loss_development_of_a_hand_worked_triangle(spark):
    # Made-up claims: two from 2020, one revised in 2021 and one rejected in 2022; one each from 2021 and 2022.
    rows = [
        ("a", "2020-05-01", 100.0, "Pending", "2020-06-01"), ("a", "2020-05-01", 150.0, "approved ", "2021-02-01"),
        ("a", "2020-05-01", 150.0, "approved ", "2021-02-01"), ("b", " 2020-07-01", 50.0, None, "2020-12-31"),
        ("b", "2020-07-01", 50.0, " REJECTED", "2022-01-01"), ("c", "2021-01-01", 200.0, "Pending", "2021-03-01"),
        ("c", "2021-01-01", 260.0, "Pending", "2022-03-01"), ("d", "2022-02-02", 80.0, "Pending", "2022-02-03"),
        ("e", "2022-13-01", 999.0, "Pending", "2022-02-03"), ("f", "2022-02-02", None, "Pending", "2022-02-03"),
        ("d", "2022-02-02", 7777.0, "Pending", "2023-01-01"),
    ]
    claims = spark.createDataFrame(rows, "claim_id string, claim_date string, claim_amount double, status string, at string")
    got = reserving.loss_development_triangle(claims.withColumn("loaded_at", F.to_timestamp("at")), 2020, 2022)
    first, second = (200.0 + 260) / (150 + 200), 150 / 200
    want = {
        (2020, 0): (150, False), (2020, 1): (200, False), (2020, 2): (150, False),
        (2021, 0): (200, False), (2021, 1): (260, False), (2021, 2): (260 * second, True),
        (2022, 0): (80, False), (2022, 1): (80 * first, True), (2022, 2): (80 * first * second, True),
    }
    found = {(r.loss_year, r.development_year): (r.total_amount, r.projected) for r in got.collect()}
    assert found.keys() == want.keys() and all(found[k][1] == v[1] and found[k][0] == pytest.approx(v[0]) for k, v in want.items())
    nothing = reserving.loss_development_triangle(claims.limit(0).withColumn("loaded_at", F.to_timestamp("at")), 2020, 2022)
    assert nothing.count() == 9 and nothing.agg(F.sum("total_amount")).first()[0] == 0


@pytest.mark.parametrize("statement", ["SELECT (SELECT count(*) FROM kept) AS n", "SELECT * FROM kept WHERE 1 = 0", "WITH k AS (SELECT * FROM kept) SELECT 1 AS n WHERE EXISTS (SELECT 1 FROM k)"])
def test_export_never_replaces_a_table_that_the_statement_names(spark, tmp_path, statement):
    path = str(tmp_path / "kept")
    spark.range(5).write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("kept")
    for out in (path, f"{path}/inside", str(tmp_path)):
        with pytest.raises(ValueError):
            catalog.sql_export(spark, statement, out)
    assert spark.read.parquet(path).count() == 5


def test_outputs_may_stand_beside_single_file_inputs(spark, data_dir, tmp_path):
    for table in ("claim_records", "policy_records", "customer_records"):
        (tmp_path / f"{table}.parquet").write_bytes(open(f"{data_dir}/sf0.001/{table}.parquet", "rb").read())
    paths = pipeline.refresh_processed_zone(spark, str(tmp_path), str(tmp_path / "processed"), AS_OF)
    assert spark.read.parquet(paths["claim_data"]).count() == spark.read.parquet(str(tmp_path / "claim_records.parquet")).count()
    with pytest.raises(ValueError):
        overwrite_parquet(spark.read.parquet(str(tmp_path / "claim_records.parquet")), str(tmp_path))


def test_latest_versions_reach_their_buckets_in_one_shuffle(spark, tmp_path):
    rows = spark.range(400).select((F.col("id") % 100).cast("string").alias("k"), F.timestamp_seconds("id").alias("loaded_at"), "id")
    store = Store(spark, str(tmp_path / "store"))
    store.commit({"current": store.write(rows, "k", latest=True)})
    table = store.tables()["current"]
    assert (table.rows, table.buckets) == (100, 1)
    assert len(store._names("data")) == 1  # no copy of the whole table was written to count its rows
    newer = spark.createDataFrame([("5", 1000, 7), ("6", 0, 8), ("new", 0, 9)], "k string, s long, id long")
    merged = store.merge(table, newer.select("k", F.timestamp_seconds("s").alias("loaded_at"), "id"))
    got = {r.k: r.id for r in store.frame(merged).collect()}
    assert len(got) == 101 and (got["5"], got["6"], got["new"]) == (7, 306, 9)
