"""Structured Streaming jobs over arriving claim rows.

Every job reads claim rows as a stream (``claim_stream``), keeps its progress
and state in a checkpoint folder, and can be stopped and started again with
the same checkpoint: the source offsets and the sink's commit log make sure
no input row is lost and no output row is written twice.

``run_to_completion`` drives a job over everything available and returns,
which is how a scheduled incremental run uses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from claimwise.functions.dates import AS_OF, parse_date_text, utc_date
from claimwise.functions.labels import canonical_status
from claimwise.plans.processed import claims_with_holders, customer_age, policies_with_holders, policy_duration
from claimwise.schemas import CLAIM_RECORDS
from claimwise.sources import upsert
from claimwise.sources.tables import stored_copy

# How long a loss day stays open for late claims before its count is final.
LATE_CLAIMS_DELAY = "30 days"
# The watermark before any claim has arrived.
FIRST_WATERMARK = dt.date(1970, 1, 1)
# What is kept between batches: the claims of open loss days, and the counts of closed ones.
OPEN_CLAIMS = "claim_id string, loss_day date"
LOSS_DAYS = "loss_day date, claims bigint"

DAILY_COUNTS = "load_day date, status string, rows bigint"

# A pending claim without a decision after this time is overdue.
DECISION_TIME = dt.timedelta(days=90)
DECISIONS = ("Approved", "Rejected")
OVERDUE = "Overdue"
# What is kept of each opened claim between batches; ``latest`` is the latest arrival seen, in microseconds.
KNOWN_CLAIMS = "claim_id string, opened_at timestamp, outcome string, decided_at timestamp, reported_in int, latest bigint"


def claim_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Claim rows arriving as Parquet files under ``source``, oldest files first.

    ``files_per_batch`` caps the files in one micro-batch; without it each
    batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(CLAIM_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def enrich_claims(
    stream: DataFrame,
    policies: DataFrame,
    customers: DataFrame,
    out: str,
    checkpoint: str,
    as_of: dt.date = AS_OF,
) -> StreamingQuery:
    """Append each arriving claim joined to its policies and customers to the wide table.

    Each micro-batch is joined as an ordinary batch job, where adaptive
    execution can split the shuffle partition of a hot policy (it does not
    re-plan inside a streaming plan). A batch writes its own folder
    ``<out>/batch=<id>`` in overwrite mode, so a batch replayed after a stop
    replaces its earlier output instead of adding to it.

    Policies are joined to their customers once per run, with its first batch.
    """
    held = policies_with_holders(policy_duration(policies), customer_age(customers, as_of))
    stored: list[DataFrame] = []

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not stored:
            stored.append(stored_copy(held, "policies_with_holders"))
        wide = claims_with_holders(batch, stored[0])
        wide.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """The wide table written by ``enrich_claims``, without the batch folder column."""
    return spark.read.parquet(out).drop("batch")


def upsert_current_claims(
    stream: DataFrame, target: str, checkpoint: str, buckets: int | None = None
) -> StreamingQuery:
    """Keep a current-claims table: each batch is merged in by claim id, and a
    stored row is replaced only by a later version. Merging is idempotent, so a
    batch replayed after a stop leaves the table as it was."""
    spark = stream.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_versions(spark, target, batch, "claim_id", buckets)

    return (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _passed_before(spark: SparkSession, out: str, batch_id: int, days: list[dt.date]) -> DataFrame | None:
    """Keys of the rows that other batches wrote for the given load days."""
    try:
        written = spark.read.parquet(out)
    except AnalysisException:
        return None  # nothing has been written yet
    return written.filter((F.col("batch") != batch_id) & F.col("load_day").isin(days)).select("claim_id", "loaded_at")


def dedupe_claims(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Pass each distinct claim row once, however late it or its copies arrive.

    Copies agree on ``(claim_id, loaded_at)``. A batch is compared with what
    earlier batches wrote for the same load days, so the output itself is the
    memory and nothing expires. A batch replayed after a stop replaces its own
    folder.
    """
    spark = stream.sparkSession
    out = out.rstrip("/")

    def pass_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["claim_id", "loaded_at"]).withColumn("load_day", utc_date("loaded_at"))
        days = [r["load_day"] for r in batch.select(utc_date("loaded_at").alias("load_day")).distinct().collect()]
        before = _passed_before(spark, out, batch_id, days)
        if before is not None:
            rows = rows.join(before, ["claim_id", "loaded_at"], "left_anti").select(*rows.columns)
        # Rows of a day are brought together first, or every task would write a file for every day.
        rows.hint("rebalance", "load_day").write.mode("overwrite").partitionBy("load_day").parquet(f"{out}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(pass_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    """The rows that ``dedupe_claims`` passed, without the folder columns."""
    return spark.read.parquet(out).drop("batch", "load_day")


def _in_turn(checkpoint: str, name: str, batch_id: int) -> tuple[str, str]:
    """The folders of what was known before a batch and of what is known after it.

    They take turns, so a batch replayed after a stop starts from the same knowledge.
    """
    before, after = (f"{checkpoint.rstrip('/')}/{name}/{i % 2}" for i in (batch_id - 1, batch_id))
    return before, after


def daily_claim_counts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Rows per UTC load day and canonical status, updated every batch.

    What is kept between batches is one count per (day, status), a few thousand rows
    for decades of data, in a small table beside the checkpoint's own files. Each
    batch adds its counts to it and rewrites the result table whole.
    """
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        before, after = _in_turn(checkpoint, "counts", batch_id)
        reader = spark.read.schema(DAILY_COUNTS)
        counts = batch.groupBy(
            utc_date("loaded_at").alias("load_day"), canonical_status("status").alias("status")
        ).agg(F.count(F.lit(1)).alias("rows"))
        if batch_id:
            counts = counts.unionByName(reader.parquet(before)).groupBy("load_day", "status").agg(F.sum("rows").alias("rows"))
        counts.coalesce(1).write.mode("overwrite").parquet(after)
        reader.parquet(after).write.mode("overwrite").parquet(out)

    return (
        stream.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _with_decisions(known: DataFrame, rows: DataFrame, batch_id: int, within: dt.timedelta) -> DataFrame:
    """One row per opened claim after a batch: what was known before, brought up to date with the batch's ``rows``."""
    events = known.unionByName(
        rows.select("claim_id", canonical_status("status").alias("status_value"), "loaded_at", F.unix_micros("loaded_at").alias("latest")),
        allowMissingColumns=True,
    )
    latest = F.lit(events.agg(F.max("latest")).first()[0])
    opening = F.coalesce("opened_at", F.when(F.col("status_value") == "Pending", F.col("loaded_at")))
    decides = F.col("status_value").isin(*DECISIONS) & (F.col("loaded_at") > F.col("first_opened"))
    claims = (
        events.withColumn("first_opened", F.min(opening).over(Window.partitionBy("claim_id")))
        .groupBy("claim_id")
        .agg(
            # A reported claim stays as it was reported.
            F.coalesce(F.max(F.when(F.col("reported_in").isNotNull(), F.col("opened_at"))), F.min("first_opened")).alias("opened_at"),
            F.max("reported_in").alias("reported_before"),
            F.max("outcome").alias("outcome_before"),
            F.max("decided_at").alias("decided_before"),
            F.min(F.when(decides, F.struct("loaded_at", "status_value"))).alias("decision"),
        )
        .filter(F.col("opened_at").isNotNull())
    )
    limit = F.unix_micros("opened_at") + F.lit(within // dt.timedelta(microseconds=1))
    in_time = F.unix_micros("decision.loaded_at") <= limit
    outcome = F.when(in_time, F.col("decision.status_value")).when(latest > limit, F.lit(OVERDUE))
    reported = F.col("reported_before").isNotNull()
    return claims.select(
        "claim_id",
        "opened_at",
        F.when(reported, F.col("outcome_before")).otherwise(outcome).alias("outcome"),
        F.when(reported, F.col("decided_before")).when(in_time, F.col("decision.loaded_at")).alias("decided_at"),
        F.when(reported, F.col("reported_before")).when(outcome.isNotNull(), F.lit(batch_id)).alias("reported_in"),
        latest.alias("latest"),
    )


def first_decisions(stream: DataFrame, out: str, checkpoint: str, within: dt.timedelta = DECISION_TIME) -> StreamingQuery:
    """Report each pending claim once: with its first decision, or as overdue when there is none ``within`` the time.

    Appends ``(claim_id, opened_at, outcome, decided_at)`` to ``out``, one folder per
    batch. A claim opens with its first pending row. One narrow row per opened claim is
    kept beside the checkpoint's own files, which also keeps re-sent rows and later
    versions from reporting a claim again. Time is that of the rows: a claim is overdue
    as soon as a later row shows that the time has passed.

    Batches write what they know to two folders in turn, so a batch replayed after a
    stop starts from the same knowledge and replaces its own reports.
    """
    spark = stream.sparkSession
    out = out.rstrip("/")

    def report(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{checkpoint.rstrip('/')}/claims/{i % 2}" for i in (batch_id - 1, batch_id))
        reader = spark.read.schema(KNOWN_CLAIMS)
        known = reader.parquet(before) if batch_id else spark.createDataFrame([], KNOWN_CLAIMS)
        _with_decisions(known, batch, batch_id, within).write.mode("overwrite").parquet(after)
        reports = reader.parquet(after).filter(F.col("reported_in") == batch_id)
        reports.select("claim_id", "opened_at", "outcome", "decided_at").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(report)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The reports of ``first_decisions``, without the batch folder column."""
    return spark.read.parquet(out).drop("batch")


def _watermark(days: DataFrame, delay: str) -> dt.date:
    """The day reached by the latest of the loss ``days`` less ``delay``; days before it are over."""
    reached = days.agg(F.expr(f"to_date(CAST(max(loss_day) AS TIMESTAMP_NTZ) - INTERVAL '{delay}')")).first()[0]
    return max(reached or FIRST_WATERMARK, FIRST_WATERMARK)


def late_claims_by_loss_day(
    stream: DataFrame, out: str, checkpoint: str, delay: str = LATE_CLAIMS_DELAY
) -> StreamingQuery:
    """Claims per loss day, each day closed once the watermark passes it.

    The event time is the loss date, and the watermark is the latest loss date seen
    minus ``delay``. ``out`` holds the counts of all days that it has passed. Claims
    that arrive for a day already closed are dropped; a day stays open for one more
    batch of the same run after the batch that moved the watermark past it.

    Between batches the claims of open days are kept as narrow rows beside the
    checkpoint's own files, and closed days as one count each. So what a batch costs
    follows its rows and the open days, not the number of state partitions.
    """
    spark = stream.sparkSession
    watermarks: list[dt.date] = []  # those that the batches of this run started with

    def count(batch: DataFrame, batch_id: int) -> None:
        before, after = _in_turn(checkpoint, "loss_days", batch_id)
        claims, days = spark.read.schema(OPEN_CLAIMS), spark.read.schema(LOSS_DAYS)
        known = claims.parquet(f"{before}/claims") if batch_id else spark.createDataFrame([], OPEN_CLAIMS)
        closed = days.parquet(f"{before}/days") if batch_id else spark.createDataFrame([], LOSS_DAYS)
        if not watermarks:
            watermarks.append(_watermark(known.select("loss_day").union(closed.select("loss_day")), delay))
        late = F.col("loss_day") <= F.lit(watermarks[-2:][0])

        loss_day = parse_date_text("claim_date")
        midnight = F.timestamp_seconds(F.unix_date(loss_day).cast("long") * 86400)  # in UTC
        arrived = batch.filter(midnight <= F.col("loaded_at")).select("claim_id", loss_day.alias("loss_day"))
        # Later versions and copies are the same claim.
        arrived.union(known).filter(~late).distinct().write.mode("overwrite").parquet(f"{after}/claims")
        per_day = F.count(F.lit(1)).alias("claims")
        closed.union(known.filter(late).groupBy("loss_day").agg(per_day)).coalesce(1).write.mode("overwrite").parquet(f"{after}/days")

        counts = days.parquet(f"{after}/days").union(claims.parquet(f"{after}/claims").groupBy("loss_day").agg(per_day))
        counts = counts.persist()
        watermarks.append(_watermark(counts, delay))
        counts.filter(F.col("loss_day") < F.lit(watermarks[-1])).coalesce(1).write.mode("overwrite").parquet(out)
        counts.unpersist()

    return (
        stream.writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
