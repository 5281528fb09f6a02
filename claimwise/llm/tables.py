"""Small helpers that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.session import run_folder

BROADCAST_ROWS = 2_000_000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back.

    Its shuffle files go as soon as it is written. Otherwise they stay until the
    driver happens to collect garbage, and a job of many steps fills the disks.
    """
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the run's shared folder and read back: lineage ends there."""
    return _written(df, run_folder(df.sparkSession, name))


class Steps:
    """Tables that are only needed on the way to another one, in a new folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
        self._files = self._path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        return _written(df, f"{self._path.toString()}/{name}")

    def remove(self) -> None:
        """Delete the tables stored here; what was read from them can't be read again."""
        self._files.delete(self._path, True)


def small_side(ids: DataFrame) -> DataFrame:
    """Hint a broadcast for a table of narrow rows, cheap to read twice, if it has at most ``BROADCAST_ROWS``; else leave it to a shuffle."""
    return F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids
