"""Language of a text by rank-order profiles of character n-grams.

A language's profile is its ``PROFILE`` most frequent n-grams of 1 to 4 letters,
counted over all texts known to be in it. A document's most frequent n-grams are
ranked the same way, and each language's distance is the sum of how far they are
out of place in its profile. The nearest language wins; ties go to the first by
name. Texts are lower-cased, and anything but letters counts as one space.

Defined results: a NULL text or one without letters is ``und`` with score 0, and
so is every text if no language was learned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.characters import code_units
from claimwise.llm.samples import held_out
from claimwise.llm.words import pieces

PROFILE = 400
DOCUMENT_GRAMS = 300
LONGEST = 4
SPACE = 32


def _letter_table() -> np.ndarray:
    """Code units that stand for themselves (letters, marks, surrogate halves, the end of a text); others are spaces."""
    word = [0xD800 <= c < 0xE000 or unicodedata.category(chr(c))[0] in "LM" for c in range(65536)]
    return np.where(np.array(word), np.arange(65536), SPACE * (np.arange(65536) > 0)).astype(np.uint64)


_LETTERS = _letter_table()


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts and the row of each, both ordered by row."""
    units, ends = code_units(texts)
    codes = _LETTERS[units]
    single = np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[single]
    codes = codes[single]
    found, rows, gram, inside = [], [], np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in range(LONGEST):
        gram = (gram[: len(codes) - n] << np.uint64(16)) | codes[n:]
        inside = inside[: len(codes) - n] & (codes[n:] != 0)
        use = inside & (gram != SPACE)
        found.append(gram[use])
        rows.append(row[: len(gram)][use])
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(found)[order], np.concatenate(rows)[order]


def _tally(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        grams = np.sort(grams)
    else:
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
    sums = np.diff(np.append(first, len(grams))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return grams[first], sums


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece in pieces(batch, "text"):
            grams, rows = _grams(piece.column("text"))
            names = piece.column("lang").to_pandas().to_numpy()
            for name in pd.unique(names):
                new = _tally(grams[(names == name)[rows]])
                old = seen.get(name, (new[0][:0], new[1][:0]))
                seen[name] = _tally(np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]]))
    for name, (grams, counts) in seen.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def language_profiles(documents: DataFrame) -> pd.DataFrame:
    """``(lang, gram, rank)``: at most ``PROFILE`` rows per language, from every text whose ``lang`` is known."""
    known = documents.filter("lang is not null and text is not null").select("text", "lang")
    counts = known.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= PROFILE).select("lang", "gram", "rank").toPandas()


def _nearest(texts: pa.Array, names: list[str], known: np.ndarray, ranks: np.ndarray) -> tuple[list[str], np.ndarray]:
    grams, rows = _grams(texts)
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    predicted, score = ["und"] * len(texts), np.zeros(len(texts))
    if not names:
        return predicted, score
    halves = texts.to_pylist()
    for i in np.flatnonzero(np.diff(cuts)):
        if not any(map(str.isalpha, halves[i])):
            continue
        own, counts = _tally(grams[cuts[i] : cuts[i + 1]])
        top = own[np.argsort(-counts, kind="stable")[:DOCUMENT_GRAMS]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        place = np.where((known[at] == top)[:, None], ranks[at], 0)
        apart = np.where(place > 0, np.abs(place - np.arange(1, len(top) + 1)[:, None]), PROFILE).sum(0)
        best = int(apart.argmin())
        predicted[i], score[i] = names[best], max(0.0, 1 - apart[best] / (PROFILE * len(top)))
    return predicted, score


def identify_language(documents: DataFrame, profiles: pd.DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score)``; the score is 1 for a text ranked exactly like its language."""
    names = sorted(profiles["lang"].unique())
    known = np.sort(profiles["gram"].unique().astype(np.int64).view(np.uint64))
    ranks = np.zeros((len(known), len(names)), np.int64)
    at = np.searchsorted(known, profiles["gram"].to_numpy(np.int64).view(np.uint64))
    ranks[at, np.searchsorted(names, profiles["lang"])] = profiles["rank"]
    shared = documents.sparkSession.sparkContext.broadcast((names, known, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                predicted, score = _nearest(piece.column("text"), *shared.value)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(predicted, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_job(spark, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_language(documents, language_profiles(documents.filter(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
