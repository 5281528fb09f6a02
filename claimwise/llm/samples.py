"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for documents whose checksum of ``doc_id`` as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, longest: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents, the same ones in every run.

    Rows are drawn by a hash of ``doc_id``. Only the ids are broadcast, at most
    ``rows`` of them, so no text moves to find them. Texts of more than
    ``longest`` bytes are left out of the sample, not cut.
    """
    drawn = (
        labels.filter(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return documents.select("doc_id", "text").filter(F.octet_length("text") <= longest).join(F.broadcast(drawn), "doc_id")
