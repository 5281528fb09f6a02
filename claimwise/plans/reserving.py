"""Loss development: how a loss year's claims grow until all of them are known.

The claims table is read as it stood at the end of every year, in one pass: each
claim's latest version of a year holds until the claim's next version in a later
year, so a version is counted at every year end in between. Nothing is joined and
no snapshot of the table is built.

The later development of recent years is projected by the chain-ladder method:
a loss year's total grows from one development year to the next by the factor at
which the earlier loss years grew together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import parse_date_text, utc_date
from claimwise.functions.labels import canonical_status
from claimwise.operators.versions import VERSION_COLUMN
from claimwise.plans import duckdb_sql as q
from claimwise.sources.tables import RawZone, stored_copy

FIRST_LOSS_YEAR, LAST_YEAR = 2019, 2024


def known_totals(claims: DataFrame, first: int = FIRST_LOSS_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """``(loss_year, development_year, total_amount)`` as known at each year end up to ``last``; 0 if nothing was."""
    versions = claims.select(
        "claim_id", VERSION_COLUMN, "claim_amount",
        F.year(parse_date_text("claim_date")).alias("loss_year"),
        F.coalesce(canonical_status("status") == "Rejected", F.lit(False)).alias("rejected"),
        F.year(utc_date(VERSION_COLUMN)).alias("known_from"),
    ).filter(F.col("known_from") <= last)
    # The latest version within a year is all that its end sees; Spark trims to it before the shuffle.
    in_year = Window.partitionBy("claim_id", "known_from").orderBy(F.desc(VERSION_COLUMN))
    latest = versions.withColumn("nth", F.row_number().over(in_year)).filter("nth = 1")
    next_year = F.lead("known_from").over(Window.partitionBy("claim_id").orderBy("known_from"))  # a row a year at most
    spans = latest.withColumn("known_to", F.coalesce(next_year - 1, F.lit(last))).filter(
        F.col("loss_year").between(first, last) & ~F.col("rejected") & F.col("claim_amount").isNotNull()
    )
    begin = F.greatest("known_from", "loss_year")
    sums = (
        spans.filter(begin <= F.col("known_to"))
        .select("loss_year", "claim_amount", F.explode(F.sequence(begin, F.col("known_to"))).alias("year_end"))
        .groupBy("loss_year", (F.col("year_end") - F.col("loss_year")).alias("development_year"))
        .agg(F.sum("claim_amount").alias("total"))
    )
    years = claims.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("loss_year"))
    cells = years.select("loss_year", F.explode(F.sequence(F.lit(0), last - F.col("loss_year"))).alias("development_year"))
    return cells.join(sums, ["loss_year", "development_year"], "left").select(
        "loss_year", "development_year", F.coalesce("total", F.lit(0.0)).alias("total_amount")
    )


def development_factors(known: DataFrame) -> DataFrame:
    """``(development_year, factor)``: growth into a development year over the loss years known in it; 1 from nothing."""
    earlier = known.select("loss_year", (F.col("development_year") + 1).alias("development_year"), F.col("total_amount").alias("before"))
    sums = known.join(earlier, ["loss_year", "development_year"]).groupBy("development_year").agg(
        F.sum("total_amount").alias("after"), F.sum("before").alias("before")
    )
    return sums.select("development_year", F.when(F.col("before") == 0, 1.0).otherwise(F.try_divide("after", "before")).alias("factor"))


def projected_totals(known: DataFrame) -> DataFrame:
    """The cells that ``known`` lacks: each loss year's last known total times the factors since."""
    latest = known.groupBy("loss_year").agg(F.max(F.struct("development_year", "total_amount")).alias("last"))
    latest = latest.select("loss_year", F.col("last.development_year").alias("reached"), F.col("last.total_amount").alias("total"))
    end = F.max("reached").over(Window.partitionBy())  # one row per loss year
    open_years = latest.withColumn("end", end).filter("reached < end")
    ahead = open_years.withColumn("upto", F.explode(F.sequence(F.col("reached") + 1, "end")))
    steps = ahead.withColumn("development_year", F.explode(F.sequence(F.col("reached") + 1, "upto")))
    grown = steps.join(development_factors(known), "development_year").groupBy("loss_year", "upto", "total").agg(F.product("factor").alias("growth"))
    return grown.select("loss_year", F.col("upto").alias("development_year"), (F.col("total") * F.col("growth")).alias("total_amount"))


def loss_development_triangle(claims: DataFrame, first: int = FIRST_LOSS_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """``(loss_year, development_year, total_amount, projected)``: every loss year's total at every development year."""
    known = stored_copy(known_totals(claims, first, last), "known-losses")  # a few dozen rows, read several times
    return known.withColumn("projected", F.lit(False)).unionByName(projected_totals(known).withColumn("projected", F.lit(True)))


def loss_development_triangle_job(spark: SparkSession, root: str) -> DataFrame:
    return loss_development_triangle(RawZone(spark, root).claims)


LOSS_DEVELOPMENT_TRIANGLE_SQL = f"""
WITH RECURSIVE
years AS (SELECT CAST(y AS INT) AS y FROM range(2019, 2025) r(y)),
seen AS (SELECT * FROM (SELECT years.y AS year_end, c.*, row_number() OVER (PARTITION BY years.y, claim_id ORDER BY loaded_at DESC) AS rn
                        FROM years JOIN claim_records c ON year(timezone('UTC', loaded_at)) <= years.y) WHERE rn = 1),
known AS (SELECT l.y AS loss_year, e.y - l.y AS d,
                 coalesce((SELECT sum(claim_amount) FROM seen WHERE year_end = e.y AND year({q.date_of('claim_date')}) = l.y
                           AND coalesce(lower(trim(status)), '') <> 'rejected'), 0) AS total
          FROM years l JOIN years e ON e.y >= l.y),
factors AS (SELECT b.d, CASE WHEN sum(a.total) = 0 THEN 1 ELSE sum(b.total) / sum(a.total) END AS f
            FROM known a JOIN known b ON a.loss_year = b.loss_year AND b.d = a.d + 1 GROUP BY b.d),
cells(loss_year, d, total, projected) AS (
  SELECT loss_year, d, total, false FROM known WHERE loss_year + d = 2024
  UNION ALL SELECT loss_year, cells.d + 1, total * f, true FROM cells JOIN factors ON factors.d = cells.d + 1)
SELECT loss_year, CAST(d AS INT) AS development_year, total AS total_amount, false AS projected FROM known
UNION ALL SELECT loss_year, CAST(d AS INT), total, true FROM cells WHERE projected
"""
