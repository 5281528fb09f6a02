"""Corpus jobs on small made-up texts, odd rows included, against plain Python versions."""

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimwise.llm import archives, decontamination, inner_product, language, mixing, near_duplicates, quality, sharding, toxicity

DOCS = "doc_id long, text string, source string, lang string, n long, shard string"


def _words(seed, n):
    draw = np.random.RandomState(seed)
    return [f"w{x}" for x in draw.randint(0, 5000, n)]


def _edited(words, at):
    return [f"new{at}" if i == at else w for i, w in enumerate(words)]


BASE = _words(1, 120)
TEXTS = [
    None, "", " \n\t", "one", "One", "two words", " ".join(BASE), " ".join(BASE).upper().replace("W", "w"),
    *[" ".join(_edited(BASE, 10 * k)) for k in range(8)],
    *[" ".join(_edited(_edited(_edited(BASE, 5 * k), 40 + k), 80 + k)) for k in range(8)],
    " ".join(_words(2, 30_000)), " ".join(_words(3, 50)), "é\0ü " * 40, " ".join(_words(3, 50)),
]


@pytest.fixture(scope="module")
def documents(spark):
    sources = [None, "b", "a", "é"]
    rows = [(i, t, sources[i % 4], "en" if i % 2 else None, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text, size):
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize("size,per_cent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, empty, size, per_cent):
    sets = [_shingles(t, size) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for i, j in itertools.combinations(group.copy(), 2):
        union = len(sets[i] | sets[j])
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= per_cent * union:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents, size, per_cent).collect()}
    assert [got[i].component_id for i in range(len(TEXTS))] == group
    assert [got[i].n_shingles for i in range(len(TEXTS))] == [len(s) for s in sets]
    left = near_duplicates.without_near_duplicates(documents, size, per_cent)
    assert left.columns == documents.columns and left.count() == len(set(group))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_rows_that_share_an_id_are_dropped_each_for_its_text(spark):
    one, other = " ".join(BASE), " ".join(_words(5, 60))
    df = spark.createDataFrame([(1, one), (1, one), (2, one), (2, other)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(df).collect())) == [(1, one), (2, other)]


def test_links_between_members_that_their_hub_does_not_link(spark):
    # 30 made-up pairs: both members of a pair share three edits of their own, too many to match the base text.
    rows = [(0, " ".join(BASE))]
    for k in range(30):
        near = BASE
        for at in (k, k + 35, k + 70, (k + 100) % 120):
            near = _edited(near, at)
        rows += [(2 * k + 1, " ".join(near)), (2 * k + 2, " ".join([*near, "more"]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df, 3, 85).collect()}
    assert all(got[2 * k + 2] == got[2 * k + 1] for k in range(30))


def test_mix_gives_each_document_its_first_slot(spark, tmp_path):
    # Made-up texts: two sources of equal size take turns in the mix instead of following one another.
    rows = [(i, " ".join(_words(i, 50)), "ab"[i % 2]) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    at = {s: [r.position for r in mixing.mix_shares_job(spark, str(tmp_path)).filter("taken > 0").collect() if r.source == s] for s in "ab"}
    assert len(set(at["a"] + at["b"])) == len(at["a"]) + len(at["b"])
    assert min(at["a"]) < max(at["b"]) and min(at["b"]) < max(at["a"])


def test_shards_are_contiguous_equal_and_whole(documents, empty):
    many = documents.withColumn("text", F.substring("text", 1, 500)).crossJoin(documents.sparkSession.range(40).withColumnRenamed("id", "copy"))
    rows = sharding.sharded_documents(many, 4).collect()
    assert len(rows) == 40 * len(TEXTS) and rows[0].__fields__.count("shard") == 1
    sizes = [sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.06 * sum(sizes) / 4 + 1200
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.sharded_documents(empty).count() == 0


def test_mix_reaches_every_target(documents, empty):
    placed, pieces = mixing.mix_sources(documents)
    taken = {r.source_id: r.n for r in pieces.groupBy("source_id").agg(F.sum("words").alias("n")).collect()}
    sources = placed.select("source", "source_id", "source_size", "target").distinct().orderBy("source_id").collect()
    assert [r.source for r in sources] == ["a", "b", "é", None]
    total = sum(len((t or "").encode().split()) for t in TEXTS)
    assert sum(r.target for r in sources) == pytest.approx(total)
    free = {r.target / w for r, w in zip(sources, (1, 2, 3, 1)) if r.target < 3 * r.source_size - 1e-6}
    assert max(free) == pytest.approx(min(free))
    assert all(abs(taken.get(r.source_id, 0) - r.target) <= 1 for r in sources)
    most = pieces.groupBy("source_id", "start").agg(F.sum("words").alias("n")).join(placed, ["source_id", "start"]).filter("size > 0 and n > 3 * size")
    assert most.count() == 0
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_passages_equal_a_plain_scan(spark, documents, empty):
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(BASE[5:30])), (1, " ".join(BASE[5:30])), (2, "Two, WORDS"), (3, None), (4, "..."), (5, "absent from all"), (6, " ".join(BASE[7:20]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, found = plain.findall((text or "").lower()), set(), set()
        for item, t in items:
            own = plain.findall((t or "").lower())
            for k in range(max(1, len(own) - 9) if own else 0):
                window = own[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
    clean = decontamination.without_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(r.n_hit == 0 for r in got.values())
    near = spark.createDataFrame([(1, "two other words here")], "doc_id long, text string")
    assert decontamination.find_passages(near, benchmark.filter("item_id = 2"), slack=1).first().phrase is False
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_pipeline_keeps_texts_that_hold_a_very_short_item(spark, tmp_path):
    spark.createDataFrame([(1, "Paris"), (2, "five words make an item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, "a trip to Paris in spring"), (2, "here five words make an item too")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()] == [1]


def test_top_inner_products_equal_brute_force(spark):
    draw = np.random.RandomState(4)
    given = [(i, [float(x) for x in draw.randint(-4, 5, 6)]) for i in range(700)] + [(700, []), (701, [1.0, 2.0]), (702, None)]
    df = spark.createDataFrame(given, "vec_id long, vector array<double>")
    got = {}
    for r in inner_product.top_inner_products(df, F.col("vec_id") % 7 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i, q in given[:700:7]:
        best = sorted((-int(np.dot(q, v)), j) for j, v in given[:700] if j != i)[:5]
        assert got[i] == [(j, -s) for s, j in best]
    assert set(got) == set(range(0, 700, 7))


def test_archives_round_trip_and_merge_in_order(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 10
    pages = [(5, "http://b.org/x y", long), (3, None, long), (4, "http://a.org/", "short"), (2, "http://a.org/", "short"), (9, "http://[bad", None), (7, "http://b.org/", long + "!")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives.write_archives(df.withColumn("captured_at", F.timestamp_seconds("page_id")), str(tmp_path / "warc"))
    rows = archives.capture_index(spark, str(tmp_path / "warc")).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == len(pages)
    html = {i: (h or "").encode() for i, _, h in pages}
    assert all((r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest()) for r in rows)
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {5: 3}


def test_pages_without_id_or_time_are_archived(spark, tmp_path):
    pages = [(None, "http://a.org/", "x" * 200, 5), (1, "http://a.org/", "x" * 200, None), (None, None, None, None), (2, "http://a.org/", "y", 7)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, at long")
    archives.write_archives(df.withColumn("captured_at", F.timestamp_seconds("at")), str(tmp_path / "warc"))
    rows = archives.capture_index(spark, str(tmp_path / "warc")).collect()
    assert [(r.page_id, r.captured_at, r.payload_bytes) for r in rows if r.url_key == "org,a)/"] == [
        (1, None, 200), (None, "1970-01-01T00:00:05Z", 200), (2, "1970-01-01T00:00:07Z", 1)
    ]
    assert [(r.page_id, r.payload_bytes) for r in rows if r.url_key != "org,a)/"] == [(None, 0)]


def test_loser_tree_merges_any_number_of_runs():
    entry = lambda n: {"url_key": str(n % 7), "captured_at": str(n % 3), "page_id": n}
    key = lambda e: (e["url_key"], e["captured_at"], e["page_id"])
    for runs in range(6):
        parts = [sorted(map(entry, range(k, 60, 6)), key=key) if k != 2 else [] for k in range(runs)]
        assert list(archives.merge_runs(parts)) == sorted(itertools.chain(*parts), key=key)


@pytest.mark.parametrize(
    "job,label,floor", [(toxicity.toxicity_scores_job, "toxic", 0.95), (quality.quality_scores_job, "quality", 0.97)]
)
def test_classifiers_rank_held_out_documents(spark, data_dir, job, label, floor):
    root = f"{data_dir}/sf0.1"
    rows = job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    rank, good = rows["score"].rank().to_numpy(), rows[label].to_numpy() == 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > floor and rows["score"].between(0, 1).all()
    assert set(rows["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % (4 if label == "toxic" else 5))) == {2 if label == "toxic" else 0}


def test_language_of_held_out_and_odd_documents(spark, data_dir, documents, empty):
    root = f"{data_dir}/sf0.01"
    rows = language.language_job(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").filter("held_out and lang is not null")
    assert rows.filter("lang = lang_pred").count() > 0.95 * rows.count()
    got = {r.doc_id: r.lang_pred for r in language.identify_language(documents, language.language_profiles(documents)).collect()}
    assert got[0] == got[1] == got[2] == "und" and got[6] == "en"
    assert language.identify_language(documents, language.language_profiles(empty)).filter("lang_pred <> 'und'").count() == 0


def test_untrained_classifiers_score_every_row(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, none)).filter("score between 0 and 1").count() == len(TEXTS)
    assert quality.score_quality(documents, quality.train_quality(documents, none)).filter("score between 0 and 1").count() == len(TEXTS)
