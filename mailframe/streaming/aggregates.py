"""Running answers over email rows that arrive as a stream.

Totals live in Structured Streaming state (checkpointed, so they survive
restarts and every row counts once). Each micro-batch appends a versioned
snapshot of the current answer; `latest_versions` reads the newest one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailframe.functions import recipient_score, word_count
from mailframe.schema import EMAIL_SCHEMA
from mailframe.streaming.ingest import CHECKPOINTS, LATE_FILE_AGE, _trigger


def email_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Email-table Parquet files arriving at `path` (a folder or a pattern), as a stream."""
    reader = spark.readStream.schema(EMAIL_SCHEMA).option("maxFileAge", LATE_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _start(stream: DataFrame, location: str, name: str, write, available_now: bool, interval: str | None):
    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{location}/{CHECKPOINTS}/{name}")
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, interval).start()


def start_top_recipients(
    emails: DataFrame, location: str, n: int = 100, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep per-recipient totals in state; after each micro-batch append the
    current top n to `<location>/top_recipients`.

    The query runs in update mode, so a micro-batch sees only the recipients
    whose totals changed. Scores are never negative, so totals only grow: a
    recipient that did not change cannot enter the ranking, and the new top n
    is the top n of the previous snapshot plus the changed recipients. Each
    micro-batch therefore costs the size of its changes, not of the state.
    """
    totals = (
        emails.select(F.inline("recipients"))
        .groupBy(F.col("emailAddress").alias("recipient"))
        .agg(F.sum(recipient_score("recipientType")).alias("totalScore"))
    )
    path = f"{location}/top_recipients"
    order = [F.desc("totalScore"), F.asc_nulls_last("recipient")]

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        candidates = changed.select("recipient", "totalScore")
        previous = _previous_snapshot(spark, path, batch_id)
        if previous is not None:
            # A recipient in both has its new (larger or equal) total in `changed`.
            kept = previous.join(candidates.select("recipient"), previous["recipient"].eqNullSafe(candidates["recipient"]), "left_anti")
            candidates = candidates.unionByName(kept)
        top = candidates.orderBy(*order).limit(n)
        top.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{location}/{CHECKPOINTS}/top_recipients")
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, interval).start()


def _previous_snapshot(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the newest snapshot written by an earlier micro-batch (a replayed
    batch ignores its own earlier attempt)."""
    try:
        snaps = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # no snapshot written yet
    snaps = snaps.where(F.col("batch_id") < batch_id)
    last = snaps.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return snaps.where(F.col("batch_id") == last).select("recipient", "totalScore").distinct()


def start_average_body_length(
    emails: DataFrame, location: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep the running word sum and body count in state; after each
    micro-batch append the current mean to `<location>/average_body_length`."""
    sums = emails.agg(
        F.sum(word_count("body")).cast("long").alias("words"), F.count(word_count("body")).alias("bodies")
    )
    path = f"{location}/average_body_length"

    def write(batch: DataFrame, batch_id: int) -> None:
        avg = F.when(F.col("bodies") > 0, F.col("words") / F.col("bodies")).cast("double")
        batch.select(avg.alias("avg_body_length"), F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
            "append"
        ).parquet(path)

    return _start(sums, location, "average_body_length", write, available_now, interval)
