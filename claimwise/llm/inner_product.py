"""Exact top-k inner-product search with one ball tree per shard.

Vectors are dealt into shards of about ``SHARD`` by a hash, and each shard builds
a ball tree once. A query can score at most ``q . centre + |q| * radius`` inside
a ball, so balls are visited from the highest bound down and left out when the
bound is below the query's k-th score so far. Queries go in blocks. Each block
first searches one shard; the k-th scores found there are shared with the
searches of all other shards, which mostly prune.

Defined results: vectors that are NULL, empty, or hold NULL or non-finite
components take no part; vectors meet only vectors of equal length. A query
never returns rows with its own id. Scores are exact up to 2**53.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.tables import stored

SHARD, BLOCK, LEAF = 8192, 512, 64

FOUND = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
    ids = table.column("vec_id").to_numpy()[order]
    return ids, table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]


def _ball_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple:
    """``(centre, radius, left, right)`` of a ball, or ``(centre, radius, ids, vectors)`` of a leaf."""
    centre = vectors.mean(0)
    away = ((vectors - centre) ** 2).sum(1)
    ball = (centre, float(np.sqrt(away.max())))
    if len(ids) <= LEAF:
        return *ball, ids, vectors
    far = vectors[away.argmax()]
    other = vectors[((vectors - far) ** 2).sum(1).argmax()]
    order = np.argsort(vectors @ (far - other), kind="stable")
    parts = order[: len(order) // 2], order[len(order) // 2 :]
    return *ball, *(_ball_tree(ids[p], vectors[p]) for p in parts)


class _Search:
    """The best ``k`` candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.least = ids, queries, least.copy()
        self.length = np.sqrt((queries**2).sum(1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bound(self, ball: tuple, rows: np.ndarray) -> np.ndarray:
        most = self.queries[rows] @ ball[0] + self.length[rows] * ball[1]
        return most + 1e-9 * (1 + np.abs(most))

    def visit(self, ball: tuple, rows: np.ndarray) -> None:
        rows = rows[self.bound(ball, rows) >= self.least[rows]]
        if not len(rows):
            return
        if isinstance(ball[2], np.ndarray):
            self.scan(rows, ball[2], ball[3])
            return
        for child in sorted(ball[2:], key=lambda b: -self.bound(b, rows).sum()):
            self.visit(child, rows)

    def scan(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        some = (scores >= self.least[rows][:, None]).any(1)
        rows, k = rows[some], self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores[some]], 1)
        found = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.found[rows] = np.take_along_axis(found, order, 1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])

    def result(self, least: np.ndarray) -> pa.RecordBatch:
        row, at = np.nonzero((self.scores >= least[:, None]) & np.isfinite(self.scores))
        columns = self.ids[row], self.found[row, at], self.scores[row, at].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _grow(table: pa.Table) -> pa.Table:
    key = [table.column(c)[0].as_py() for c in ("length", "shard")]
    return pa.table({"length": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(_ball_tree(*_matrix(table)))]})


def _pack(table: pa.Table) -> pa.Table:
    key = [table.column(c)[0].as_py() for c in ("length", "block")]
    return pa.table({"length": [key[0]], "block": [key[1]], "queries": [pickle.dumps(_matrix(table))]})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = pickle.loads(row["queries"])
                known = dict(zip(row["ids"] or [], row["least"] or []))
                least = np.array([known.get(i, -np.inf) for i in ids.tolist()])
                search = _Search(ids, queries, least, k)
                search.visit(pickle.loads(row["tree"]), np.arange(len(ids)))
                yield search.result(least)

    return run


def _dealt(rows: DataFrame, size: int, name: str) -> DataFrame:
    parts = F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(size)))
    counts = rows.groupBy("length").agg(parts.alias("parts"))
    return rows.join(F.broadcast(counts), "length").withColumn(name, F.pmod(F.xxhash64("vec_id"), "parts"))  # a row per vector length


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of doubles.
    """
    rows = stored(
        vectors.filter("size(vector) > 0").select("vec_id", F.size("vector").cast("long").alias("length"), "vector", is_query.alias("asks")),
        "search-vectors",
    )
    trees = _dealt(rows.drop("asks"), SHARD, "shard").drop("parts")
    trees = stored(trees.groupBy("length", "shard").applyInArrow(_grow, "length long, shard long, tree binary"), "ball-trees")
    asked = _dealt(rows.filter("asks").drop("asks"), BLOCK, "block")
    blocks = asked.groupBy("length", "block").applyInArrow(_pack, "length long, block long, queries binary")
    shards = trees.groupBy("length").agg(F.count("*").alias("shards"))
    blocks = stored(blocks.join(F.broadcast(shards), "length"), "query-blocks")
    none = F.lit(None)
    first = blocks.withColumn("shard", F.pmod("block", "shards"))
    spread = lambda pairs: pairs.repartition("length", "shard", "block").select("queries", "tree", "ids", "least")
    seeded = spread(
        first.join(trees, ["length", "shard"]).withColumns({"ids": none.cast("array<long>"), "least": none.cast("array<double>")})
    ).mapInArrow(_search(k), FOUND)
    full = seeded.groupBy("query_id").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n")).filter(F.col("n") == k)
    known = (
        asked.select("length", "block", F.col("vec_id").alias("query_id"))
        .join(full, "query_id")
        .groupBy("length", "block")
        .agg(F.collect_list(F.struct("query_id", "least")).alias("known"))  # a block's queries at most
        .select("length", "block", F.col("known.query_id").alias("ids"), F.col("known.least").alias("least"))
    )
    every = blocks.join(known, ["length", "block"], "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = spread(every.join(trees, ["length", "shard"])).mapInArrow(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, in 64ths."""
    given = F.col("embedding")
    usable = ~F.exists(given, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    parts = F.transform(given, lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").filter(given.isNotNull()).filter(usable)
    return top_inner_products(vectors.select("vec_id", parts.alias("vector")), F.col("vec_id") % 20 == 0, 20)
