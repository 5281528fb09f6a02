"""Current claims laid out by year and month of loss.

The table is partitioned by ``claim_year`` and ``claim_month`` of the parsed
``claim_date`` (claims without a date go to the partition where both are
NULL), so date-bounded queries read only their folders. Rows are rebalanced
on the partition columns before writing; adaptive execution splits a month
that is much larger than the others into several tasks, so one heavy month
does not become one huge task. A rerun replaces the whole table, so a claim
whose loss date moved to another month is not left behind in the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import parse_date_text
from claimwise.operators.versions import current_claims
from claimwise.session import run_folder
from claimwise.sources.tables import RawZone

PARTITION_COLUMNS = ("claim_year", "claim_month")


def write_claims_by_month(claims: DataFrame, path: str) -> str:
    day = parse_date_text("claim_date")
    laid_out = claims.withColumn("claim_year", F.year(day)).withColumn("claim_month", F.month(day))
    (
        laid_out.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return path


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    return table.groupBy(
        F.col("claim_year").cast("int").alias("claim_year"),
        F.col("claim_month").cast("int").alias("claim_month"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def partitioned_claims_write_job(spark: SparkSession, root: str) -> DataFrame:
    # Dealt out by claim first: otherwise every task would sort all that it reads to find its latest versions.
    claims = RawZone(spark, root).claims.repartition("claim_id")
    path = write_claims_by_month(current_claims(claims), run_folder(spark, "claims_by_month"))
    return partition_counts(spark, path)


PARTITIONED_CLAIMS_WRITE_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY loaded_at DESC) AS rn
                          FROM claim_records) WHERE rn = 1),
d AS (SELECT CASE WHEN regexp_full_match(trim(claim_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(trim(claim_date), '%Y-%m-%d') AS DATE) END AS day FROM c)
SELECT CAST(year(day) AS INT) AS claim_year, CAST(month(day) AS INT) AS claim_month, count(*) AS row_count
FROM d GROUP BY 1, 2
"""
