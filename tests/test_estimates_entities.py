import math

import pytest
from pyspark.sql import functions as F

from claimwise.operators.components import connected_components
from claimwise.operators.sketches import heavy_hitters
from claimwise.plans import entities as en
from claimwise.plans import estimates as es
from claimwise.plans.current import CurrentZone
from tests.compare import assert_same_rows, duck_connection


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (en.renewal_chains_job, en.RENEWAL_CHAINS_SQL),
        (en.duplicate_customer_clusters_job, en.DUPLICATE_CUSTOMER_CLUSTERS_SQL),
    ],
)
def test_entities_match_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


def test_components_on_a_long_chain_and_islands(spark):
    # A 300-node path, a star, and an isolated node.
    path = spark.range(0, 299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    star = spark.range(1000, 1050).select(F.lit(1000).cast("long").alias("src"), F.col("id").alias("dst"))
    nodes = spark.createDataFrame([(5000,)], "id long")
    comps = {r.id: r.component for r in connected_components(path.unionByName(star), nodes).collect()}
    assert all(comps[i] == 0 for i in range(300))
    assert all(comps[i] == 1000 for i in range(1000, 1050))
    assert comps[5000] == 5000


@pytest.mark.parametrize("k", [1000, 40])
def test_heavy_hitters_bounds(spark, data_dir, k):
    folder = f"{data_dir}/sf0.01"
    claims = spark.read.parquet(f"{folder}/claim_records.parquet").repartition(7)
    got = {r.key: r.estimated_rows for r in heavy_hitters(claims, "policy_id", 20, k).collect()}
    true = dict(duck_connection(folder).execute(es.CLAIM_ROWS_PER_POLICY_SQL).fetchall())
    n = sum(true.values())
    bound = n / (k + 1)
    assert len(got) == 20
    for key, est in got.items():
        assert true[key] <= est <= true[key] + bound
    twentieth = sorted(true.values(), reverse=True)[19]
    must = {key for key, c in true.items() if c > twentieth + bound}
    assert must <= set(got)


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.region: r.customers for r in es.approx_distinct_customers_by_region_job(spark, folder).collect()}
    exact = dict(duck_connection(folder).execute(es.APPROX_DISTINCT_CUSTOMERS_BY_REGION_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[r] - exact[r]) <= 0.05 * exact[r] for r in exact)


def test_sample_is_reproducible_and_within_bounds(spark, data_dir):
    cz = CurrentZone.read(spark, f"{data_dir}/sf0.1")
    first = es.stratified_claim_sample(cz, 0.01, 7)
    again = {r.claim_id for r in es.stratified_claim_sample(cz, 0.01, 7).collect()}
    rows = first.collect()
    assert {r.claim_id for r in rows} == again
    assert len(rows) == len(again)
    other = {r.claim_id for r in es.stratified_claim_sample(cz, 0.01, 8).collect()}
    assert other != again
    sizes = {r.status_value: r["count"] for r in cz.claims.groupBy("status_value").count().collect()}
    kept = {}
    for r in first.join(cz.claims.select("claim_id", "status_value"), "claim_id").collect():
        kept[r.status_value] = kept.get(r.status_value, 0) + 1
    for status, n in sizes.items():
        assert abs(kept.get(status, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def _brute_force_chains(rows):
    """Union-find over every linked pair: the definition, for small inputs."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[1:3] == b[1:3] and 0 <= (b[3] - a[4]).days <= 31:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {r[0]: find(r[0]) for r in rows}


def test_renewal_links_on_a_crowded_holder(spark):
    import datetime as dt
    import random

    # Made-up policies: one holder with hundreds of overlapping terms packed
    # into a few weeks, plus small holders, so many policies share end and
    # start days and slices cut through the holder.
    rnd = random.Random(7)
    base = dt.date(2020, 1, 1)
    rows = []
    for i in range(400):
        start = base + dt.timedelta(days=rnd.randint(0, 120))
        end = start + dt.timedelta(days=rnd.randint(-5, 90))
        rows.append((f"P{i:05d}", "C1", "Auto", start, end))
    for i in range(400, 520):
        start = base + dt.timedelta(days=rnd.randint(0, 2000))
        rows.append((f"P{i:05d}", f"C{i % 9}", rnd.choice(["Life", "Auto"]), start,
                     start + dt.timedelta(days=rnd.randint(100, 700))))
    df = spark.createDataFrame(rows, "policy_id string, customer_id string, type_value string, "
                                     "start_day date, end_day date")
    from claimwise.operators.components import connected_components

    got = {r.id: r.component for r in connected_components(
        en.renewal_links(df.repartition(5)), df.select(F.col("policy_id").alias("id"))).collect()}
    assert got == _brute_force_chains(rows)


def test_sample_fractions_per_stratum(spark):
    from claimwise.operators.sketches import seeded_sample

    # Made-up rows in two strata, sampled at different rates.
    rows = spark.range(0, 40000).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
        F.when(F.col("id") % 2 == 0, F.lit("a")).otherwise(F.lit("b")).alias("stratum"),
    )
    kept = seeded_sample(rows, "key", 0.01, 3, strata="stratum", fractions={"a": 0.5})
    counts = {r.stratum: r["count"] for r in kept.groupBy("stratum").count().collect()}
    assert abs(counts["a"] - 10000) <= 3 * math.sqrt(10000 * 0.25) + 1
    assert abs(counts["b"] - 200) <= 3 * math.sqrt(200) + 1
