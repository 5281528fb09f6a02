"""Toxic texts by character n-grams, scaled by naive Bayes log-count ratios.

Every text is the set of its hashed character n-grams. Over a bounded labelled
sample, Spark counts in how many toxic and other texts each n-gram occurs. The
log ratio of the two shares scales the n-gram's feature, and n-grams whose
ratio could be chance are left out. A logistic regression over the scaled
features gives the probability. As features say whether an n-gram occurs, not
how often, one insult in a very long text counts as much as in a short one.

Defined results: a NULL or empty text has no n-grams and gets the score of the
model's intercept. Without any labelled rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.characters import code_units
from claimwise.llm.samples import held_out, labelled_texts
from claimwise.llm.tables import stored
from claimwise.llm.words import distinct, pieces

GRAMS = (3, 4, 5, 6, 7)
BITS = 22
TRAINING_ROWS = 12_000
LONGEST_TRAINING_TEXT = 200_000
THRESHOLD = 0.3
STEPS = 120
FIT_BLOCK = 500


@dataclass
class ToxicityModel:
    """Feature weights by hash bucket (0 where a bucket plays no part) and the intercept."""

    weights: np.ndarray
    intercept: float


def _buckets(units: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram at every place."""
    wide = units.astype(np.uint32)
    gram = wide.copy()
    for n in range(2, max(GRAMS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + wide[n - 1 :]
        if n in GRAMS:
            spread = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)
            yield spread >> np.uint32(32 - BITS)


def _features(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, bucket)`` pairs of the texts, over buckets marked in ``wanted``."""
    units, ends = code_units(texts)
    found = []
    for bucket in _buckets(units):
        at = np.flatnonzero(wanted[bucket])
        row = np.searchsorted(ends, at, "right") - 1
        found.append((row.astype(np.int64) << BITS) | bucket[at])
    pairs = distinct(np.concatenate(found))
    return pairs >> BITS, pairs & (2**BITS - 1)


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, 2**BITS), np.int32)
    every = np.ones(2**BITS, bool)
    for batch in batches:
        for piece in pieces(batch, "text", 500_000):
            row, bucket = _features(piece.column("text"), every)
            toxic = piece.column("label").to_numpy()[row] == 1
            seen[1] += np.bincount(bucket[toxic], minlength=2**BITS).astype(np.int32)
            seen[0] += np.bincount(bucket[~toxic], minlength=2**BITS).astype(np.int32)
    # A bucket seen in very few texts of a task still counts: the sums are over all tasks.
    for lo in range(0, 2**BITS, 2**18):
        some = lo + np.flatnonzero(seen[:, lo : lo + 2**18].any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[1][some]), pa.array(seen[0][some])], ["bucket", "toxic", "other"])


def _sparse(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                row, bucket = _features(piece.column("text"), wanted.value)
                cuts = np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(bucket.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([piece.column("label"), lists], ["label", "buckets"])

    return run


def _fit(label: np.ndarray, cuts: np.ndarray, feature: np.ndarray, scale: np.ndarray, penalty: float = 2e-4) -> tuple[np.ndarray, float]:
    """Logistic regression over scaled 0/1 features, by full-batch Adam steps.

    Text ``i`` has the features ``feature[cuts[i]:cuts[i + 1]]``. A step goes
    through the texts in blocks, so it needs little memory besides its input.
    """
    weight, mean, square = (np.zeros(len(scale) + 1) for _ in range(3))
    weight[-1] = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    for step in range(1, STEPS + 1):
        slope = np.append(penalty * weight[:-1], 0.0)
        scaled = scale * weight[:-1]
        for at in range(0, len(label), FIT_BLOCK):
            end = min(at + FIT_BLOCK, len(label))
            own, row = feature[cuts[at] : cuts[end]], np.repeat(np.arange(end - at), np.diff(cuts[at : end + 1]))
            odds = np.bincount(row, scaled[own], end - at) + weight[-1]
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[at:end]) / len(label)
            slope[:-1] += scale * np.bincount(own, error[row], len(scale))
            slope[-1] += error.sum()
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        weight -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weight[:-1] * scale, float(weight[-1])


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, least_z: float = 4.0) -> ToxicityModel:
    """Fit on at most ``rows`` labelled texts of at most ``LONGEST_TRAINING_TEXT`` bytes.

    An n-gram is a feature if its log-count ratio is ``least_z`` standard errors
    from 0. Only those features of the sample reach the Spark driver.
    """
    spark = documents.sparkSession
    sample = stored(labelled_texts(documents, labels, "toxic", rows, LONGEST_TRAINING_TEXT), "labelled-texts")
    counts = sample.mapInArrow(_count_by_label, "bucket long, toxic int, other int").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    weights = np.zeros(2**BITS, np.float32)
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(weights, 30.0 if sizes.get(1) else -30.0)
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("other") + 0.5) / (sizes[0] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    kept = counts.select("bucket", ratio.alias("ratio")).filter(F.abs(ratio / error) >= least_z).toPandas()  # 2**BITS rows at most
    bucket = kept["bucket"].to_numpy()
    wanted = np.zeros(2**BITS, bool)
    wanted[bucket] = True
    shared = spark.sparkContext.broadcast(wanted)
    drawn = sample.mapInArrow(_sparse(shared), "label int, buckets array<int>").toArrow()
    lists = drawn.column("buckets").combine_chunks()
    place = np.zeros(2**BITS, np.int32)
    place[bucket] = np.arange(len(bucket))
    found, intercept = _fit(
        drawn.column("label").to_numpy(), lists.offsets.to_numpy(), place[lists.values.to_numpy()], kept["ratio"].to_numpy()
    )
    weights[bucket] = found
    return ToxicityModel(weights, intercept)


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    row, bucket = _features(texts, model.weights != 0)
    odds = np.bincount(row, model.weights[bucket], len(texts)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: the probability that a whole text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                score = pa.array(_scores(piece.column("text"), shared.value))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), score], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic_texts(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score is below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield piece.filter(pa.array(_scores(piece.column("text"), shared.value) < threshold))

    return documents.mapInArrow(run, documents.schema)


def toxicity_scores_job(spark, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out quarter."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(4, 2))
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
