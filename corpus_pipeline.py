"""From raw documents to a sharded training corpus, one stored stage after another.

Toxic documents go first, then all but one of each group of near duplicates, then
documents that hold benchmark passages. What remains is mixed by source weight
and cut into shards of equal size. Every stage reads what the one before stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.llm.decontamination import without_benchmark_passages
from claimwise.llm.mixing import mixed_documents
from claimwise.llm.near_duplicates import without_near_duplicates
from claimwise.llm.samples import held_out
from claimwise.llm.sharding import sharded_documents
from claimwise.llm.tables import stored
from claimwise.llm.toxicity import train_toxicity, without_toxic_texts

LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out toxic texts; the classifier learns from the labelled rows of the raw documents."""
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out(4, 2))
    return without_toxic_texts(docs, train_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item, or a whole short item.

    Items of fewer than ``LEAST_ITEM_WORDS`` words, such as "yes" or a city's name,
    are common in clean texts and say nothing about where a text comes from.
    """
    return without_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"), LEAST_ITEM_WORDS)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the documents of each source as often as its target share of the words asks for."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return sharded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_by_source),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
