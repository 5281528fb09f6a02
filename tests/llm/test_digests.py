"""The columns that corpus jobs derive from their operators, on small made-up tables."""

import hashlib
import zlib
from math import floor

from claimwise.llm import decontamination, inner_product, sharding


def test_nearest_vectors_round_down_and_skip_odd_vectors(spark, tmp_path):
    given = {0: [0.51, -0.01], 1: [0.5, 0.3], 2: [-0.2, 0.9], 3: [1.0, float("nan")], 4: [float("inf"), 0.0], 5: [None, 1.0], 6: None, 20: [0.5, 0.3]}
    spark.createDataFrame(list(given.items()), "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [floor(64 * x) for x in given[i]] for i in (0, 1, 2, 20)}
    want = []
    for q in (0, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = inner_product.nearest_vectors_job(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == want


def test_shards_carry_size_and_checksum(spark, tmp_path):
    texts = {1: None, 2: "", 3: "é\U0001f600", 4: "plain", 5: "plain"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.shard_assignment_job(spark, str(tmp_path)).collect()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [(i, len(b) + 1, zlib.crc32(b)) for i, b in raw.items()]
    assert {r.law for r in rows} == {"bytes"} and all(0 <= r.shard < 8 and r.grown_shard is None for r in rows)


def test_shards_replace_their_columns_in_any_case(spark):
    df = spark.createDataFrame([(1, "a", "old", 7), (2, None, None, None)], "doc_id long, text string, Shard string, SLOT long")
    rows = sharding.sharded_documents(df, 2)
    assert rows.columns == ["doc_id", "text", "shard", "slot"] and rows.filter("shard in (0, 1) and slot = 0").count() == 2


def test_contaminated_documents_name_their_items(spark, tmp_path):
    items = [(10, "one two three"), (9, "Two, three"), (8, "absent")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, "zero ONE two three four"), (2, "clean"), (3, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in decontamination.contamination_job(spark, str(tmp_path)).collect()}
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert (got[1].n_words, got[1].n_hit, got[1].n_items, got[1].items_sha256, got[1].contaminated) == (5, 3, 2, digest("10,9"), True)
    assert all((got[i].n_hit, got[i].items_sha256, got[i].contaminated) == (0, digest(""), False) for i in (2, 3))
