import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimwise.operators.ordered import next_in_group, running_sum


@pytest.fixture(scope="module")
def skewed(spark):
    # One hot group holding half the rows, many small groups, a NULL group
    # and NULL values, so slices cut through groups.
    base = spark.range(0, 6000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 50).cast("string"))).alias("grp"),
        F.col("id").alias("pos"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise((F.col("id") % 7).cast("double")).alias("v"),
    )
    return base


@pytest.mark.parametrize("parts", [1, 3, 16, 29, 64])
def test_running_sum_matches_window(skewed, parts):
    got = running_sum(skewed, ["grp"], ["pos"], "v", "acc", partitions=parts)
    w = Window.partitionBy("grp").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = skewed.withColumn("want", F.sum("v").over(w))
    joined = got.join(want.drop("grp"), ["pos"], "full")
    assert joined.count() == skewed.count()
    assert joined.filter(~F.col("acc").eqNullSafe(F.col("want"))).count() == 0


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_next_in_group_matches_lead(skewed, parts):
    got = next_in_group(skewed, ["grp"], ["pos"], ["pos", "v"], partitions=parts)
    w = Window.partitionBy("grp").orderBy("pos")
    want = skewed.select("pos", F.lead("pos").over(w).alias("wp"), F.lead("v").over(w).alias("wv"))
    joined = got.join(want, ["pos"], "full")
    assert joined.count() == skewed.count()
    bad = joined.filter(~F.col("next_pos").eqNullSafe(F.col("wp")) | ~F.col("next_v").eqNullSafe(F.col("wv")))
    assert bad.count() == 0


@pytest.mark.parametrize("parts", [2, 5, 11, 23])
def test_running_sum_with_leading_nulls_in_a_slice(spark, parts):
    # Long runs of NULL values inside one big group, so slices start with NULLs.
    rows = spark.range(0, 3000).select(
        F.lit("one").alias("grp"), F.col("id").alias("pos"),
        F.when((F.col("id") % 100) < 60, F.lit(None)).otherwise(F.lit(1.0)).alias("v"),
    )
    got = running_sum(rows, ["grp"], ["pos"], "v", "acc", partitions=parts)
    w = Window.partitionBy("grp").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("pos", F.sum("v").over(w).alias("want"))
    joined = got.join(want, ["pos"])
    assert joined.count() == 3000
    assert joined.filter(~F.col("acc").eqNullSafe(F.col("want"))).count() == 0


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_running_max_matches_window(skewed, parts):
    from claimwise.operators.ordered import running_max

    got = running_max(skewed, ["grp"], ["pos"], "v", "top", partitions=parts)
    w = Window.partitionBy("grp").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = skewed.select("pos", F.max("v").over(w).alias("want"))
    joined = got.join(want, ["pos"])
    assert joined.count() == skewed.count()
    assert joined.filter(~F.col("top").eqNullSafe(F.col("want"))).count() == 0
