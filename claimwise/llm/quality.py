"""Text quality by a byte-level convolutional network, in numpy.

A document's UTF-8 bytes are embedded and cut into overlapping chunks of
``CHUNK`` bytes, one every ``STRIDE`` bytes, from its first byte to its last.
Learned filters respond to every chunk, each filter keeps its strongest response
anywhere in the document, and these maxima are combined into one probability.

Defined results: a NULL or empty text is one chunk of padding and gets that
score. Without any labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.samples import held_out, labelled_texts
from claimwise.llm.words import pieces, text_bytes

CHUNK, STRIDE, DIMENSIONS, FILTERS = 16, 4, 8, 32
TRAINING_ROWS = 4_000
LONGEST_TRAINING_TEXT = 50_000
EPOCHS = 8
THRESHOLD = 0.3
PAD = 256

Model = dict[str, np.ndarray]


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes of all texts, each padded to whole strides and one chunk at least, and each text's first chunk."""
    raw, offsets = text_bytes(texts)
    size = np.diff(offsets)
    chunks = np.maximum(1, -(-(size - CHUNK) // STRIDE) + 1)
    room = (chunks - 1) * STRIDE + CHUNK
    # Chunks of one text never reach into the next: each text has a room of its own, a multiple of STRIDE.
    first = np.concatenate(([0], np.cumsum(room // STRIDE)))
    codes = np.full(int(first[-1]) * STRIDE, PAD, np.int16)
    codes[np.arange(len(raw)) + np.repeat(first[:-1] * STRIDE - offsets[:-1], size)] = raw
    return codes, np.stack([first[:-1], first[:-1] + chunks], 1)


def _chunks(model: Model, codes: np.ndarray) -> np.ndarray:
    """The embedded bytes of the chunk at every stride; those across two texts are not used."""
    embedded = model["bytes"][codes].reshape(-1, STRIDE * DIMENSIONS)
    parts = CHUNK // STRIDE
    return np.concatenate([embedded[k : len(embedded) - parts + 1 + k] for k in range(parts)], 1)


def _combine(model: Model, pooled: np.ndarray) -> np.ndarray:
    odds = np.maximum(pooled, 0) @ model["weights"] + model["bias"]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _pool(model: Model, texts: pa.Array) -> np.ndarray:
    """Every filter's strongest response in each text."""
    codes, spans = _padded(texts)
    response = _chunks(model, codes) @ model["filters"] + model["offsets"]
    ends = np.minimum(spans.ravel(), len(response) - 1)
    pooled = np.maximum.reduceat(response, ends, axis=0)[::2]
    last = spans[:, 1] == len(response)
    return np.maximum(pooled, np.where(last[:, None], response[-1], -np.inf)).astype(np.float32)


def _start(seed: int, share: float) -> Model:
    draw = np.random.RandomState(seed)
    make = lambda *shape: draw.randn(*shape).astype(np.float32)
    return {
        "bytes": make(PAD + 1, DIMENSIONS) * 0.5,
        "filters": make(CHUNK * DIMENSIONS, FILTERS) / np.float32(np.sqrt(CHUNK * DIMENSIONS)),
        "offsets": np.zeros(FILTERS, np.float32),
        "weights": make(FILTERS) * 0.1,
        "bias": np.full(1, np.log((share + 0.01) / (1.01 - share)), np.float32),
    }


def _slopes(model: Model, texts: pa.Array, label: np.ndarray) -> Model:
    """Gradient of the log loss; only the chunk that gave a maximum passes it on."""
    codes, spans = _padded(texts)
    chunks = _chunks(model, codes)
    response = chunks @ model["filters"] + model["offsets"]
    top = np.stack([lo + response[lo:hi].argmax(0) for lo, hi in spans])
    pooled = np.take_along_axis(response, top, 0)
    error = ((_combine(model, pooled) - label) / len(label)).astype(np.float32)
    back = error[:, None] * model["weights"] * (pooled > 0)
    picked = chunks[top]
    to_bytes = (back[:, :, None] * model["filters"].T).reshape(-1, DIMENSIONS)
    places = codes[(top * STRIDE)[:, :, None] + np.arange(CHUNK)].ravel()
    return {
        "bytes": np.stack([np.bincount(places, to_bytes[:, d], PAD + 1) for d in range(DIMENSIONS)], 1).astype(np.float32),
        "filters": np.einsum("nf,nfc->cf", back, picked),
        "offsets": back.sum(0),
        "weights": np.maximum(pooled, 0).T @ error + 1e-4 * model["weights"],
        "bias": error.sum(keepdims=True),
    }


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled texts of at most ``LONGEST_TRAINING_TEXT`` bytes, read whole."""
    sample = labelled_texts(documents, labels, "quality", rows, LONGEST_TRAINING_TEXT).toArrow().combine_chunks()
    if not len(sample):
        return _start(1, 0.5) | {"weights": np.zeros(FILTERS, np.float32), "bias": np.zeros(1, np.float32)}
    sample = sample.sort_by("doc_id")
    texts, label = sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(np.float32)
    model = _start(1, float(label.mean()))
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    draw, step = np.random.RandomState(2), 0
    steps = EPOCHS * max(1, len(label) // 32)
    while step < steps:
        order = draw.permutation(len(label))
        for at in range(0, len(order), 32):
            step += 1
            pick = order[at : at + 32]
            slopes = _slopes(model, texts.take(pa.array(pick)), label[pick])
            rate = 0.004 * max(0.02, 1 - step / steps)
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                model[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return model


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: the probability that a whole text is of good quality."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 500_000):
                score = _combine(shared.value, _pool(shared.value, piece.column("text")))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score.astype(np.float64))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def quality_scores_job(spark, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fifth."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(5, 0))
    scored = score_quality(documents, train_quality(documents, labels))
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
