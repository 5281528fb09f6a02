"""Raw-zone tables by name.

A raw zone is a folder holding one Parquet table per extract entity:
``<root>/claim_records.parquet`` and so on. The root may be any Hadoop URI.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimwise.session import run_folder


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table from a file-system or object-store location.

    A missing location raises to the caller; it is never an empty result.
    """
    return spark.read.parquet(path)


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return parquet_scan(spark, f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawZone:
    """The three record tables and the extract manifest under one root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return raw_table(self.spark, self.root, name)

    @property
    def claims(self) -> DataFrame:
        return self.table("claim_records")

    @property
    def policies(self) -> DataFrame:
        return self.table("policy_records")

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_records")

    @property
    def extracts(self) -> DataFrame:
        return self.table("extract_files")


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the run's shared root, and read back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
