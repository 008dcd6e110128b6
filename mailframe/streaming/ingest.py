"""Continuous ingest of arriving message files, and running aggregates.

Message files arrive in a folder (or any file-based streaming source with
path, modification_time, length and content columns). One streaming query
decodes them and appends each micro-batch's outcomes to a Parquet file sink
partitioned by status ('email' or 'failed'). The file sink and the query
checkpoint give exactly-once output: after a stop the query resumes from its
checkpoint, files already committed are not read again, and a batch that
was cut short is redone without leaving visible duplicates.

Running aggregates (parse counts, hourly file counts) are separate
streaming queries that read the committed outcomes as a stream, so files are
decoded once. Their state lives in their own checkpoints and survives
restarts; each micro-batch appends a versioned snapshot of the changed rows,
and readers take the newest version of each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mailframe.operators.eml import decode_files
from mailframe.operators.ingest import DEFAULT_FORMAT, select_entries_by_extension
from mailframe.schema import BINARY_FILE_SCHEMA, EMAIL_COLUMNS, EMAIL_SCHEMA
from mailframe.session import arrow_batch_rows
from mailframe.sources.archives import mail_file_entries, read_binary_files, with_empty_files
from mailframe.sources.files import exists

OUTCOMES = "outcomes"
EMPTY_FILES = "empty_files"
CHECKPOINTS = "_checkpoints"

# The file source ignores files older than the newest one seen by more than
# its maximum file age; late arrivals must still be ingested, so the age
# limit is set far beyond any mail archive's lifetime.
LATE_FILE_AGE = "100000000d"


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        *EMAIL_SCHEMA.fields,
        T.StructField("status", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Message files arriving under `folder` as a stream (binaryFile source)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", LATE_FILE_AGE)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def table_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Rows of the Parquet files at `path` (a folder or a pattern), as a stream of
    message files (columns as the binaryFile source)."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFileAge", LATE_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def file_outcome_stream(files: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Decode a stream of files: one outcome row per selected file with its
    modification time, status and email fields."""
    entries = select_entries_by_extension(mail_file_entries(files, "modification_time"), fmt)
    decoded = decode_files(entries)
    return decoded.select(
        "file_name",
        "modification_time",
        "failed",
        "reason",
        *EMAIL_COLUMNS,
        F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("email")).alias("status"),
    )


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_mail_file_ingest(
    files: DataFrame,
    location: str,
    fmt: str = DEFAULT_FORMAT,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the ingest query: decoded outcomes go to `<location>/outcomes`,
    progress to `<location>/_checkpoints/ingest`."""
    writer = (
        file_outcome_stream(files, fmt)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", f"{location}/{CHECKPOINTS}/ingest")
        .option("path", f"{location}/{OUTCOMES}")
        .outputMode("append")
    )
    _prepare_empty_files(files.sparkSession, location)
    # The query runs on a copy of the session taken at start, so the batch
    # bound for whole-file rows applies to every micro-batch.
    with arrow_batch_rows(files.sparkSession):
        return _trigger(writer, available_now, interval).start()


def _prepare_empty_files(spark: SparkSession, location: str) -> None:
    path = f"{location}/{EMPTY_FILES}"
    if not exists(spark, path):
        spark.createDataFrame([], OUTCOME_SCHEMA).write.parquet(path)


def note_empty_files(spark: SparkSession, folder: str, location: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Count the message files of zero bytes under `folder` as failures, each once.

    Spark's file stream passes over them, so call this after a run, or from time
    to time while a query runs; one call at a time.
    """
    _prepare_empty_files(spark, location)
    empty = with_empty_files(read_binary_files(spark, folder, f"*.{fmt}")).where("length = 0")
    known = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{location}/{EMPTY_FILES}").select("file_name")
    found = file_outcome_stream(empty, fmt).join(known, "file_name", "left_anti")
    found.select(*OUTCOME_SCHEMA.names).write.mode("append").parquet(f"{location}/{EMPTY_FILES}")


def outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Committed outcomes (read through the file sink's log, so only files of
    completed micro-batches are seen); none before the first file."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{location}/{OUTCOMES}")


def ingested_emails(spark: SparkSession, location: str) -> DataFrame:
    """The email table built so far."""
    return outcomes(spark, location).where(F.col("status") == "email").select(*EMAIL_COLUMNS)


def ingest_failures(spark: SparkSession, location: str) -> DataFrame:
    """Files that failed so far, noted empty ones included: file_name,
    modification_time (null for empty ones) and reason."""
    empty = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{location}/{EMPTY_FILES}")
    failed = outcomes(spark, location).where(F.col("status") == "failed").unionByName(empty)
    return failed.select("file_name", "modification_time", "reason")


def outcome_stream(spark: SparkSession, location: str) -> DataFrame:
    """The committed outcomes and the noted empty files, read again as a stream."""
    reader = spark.readStream.option("maxFileAge", LATE_FILE_AGE)
    committed = reader.schema(outcomes(spark, location).schema).parquet(f"{location}/{OUTCOMES}")
    return committed.unionByName(reader.schema(OUTCOME_SCHEMA).parquet(f"{location}/{EMPTY_FILES}"))


def _versioned_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest snapshot of each key (all rows of the newest batch when there are
    no keys). A batch redone after a crash may have appended twice; its rows
    are identical, so duplicates are dropped."""
    df = spark.read.parquet(path)
    if keys:
        w = Window.partitionBy(*keys)
        df = df.withColumn("_newest", F.max("batch_id").over(w)).where(F.col("batch_id") == F.col("_newest"))
        df = df.drop("_newest")
    else:
        df = df.where(F.col("batch_id") == df.agg(F.max("batch_id")).first()[0])
    return df.drop("batch_id").distinct()


def start_running_aggregate(
    stream: DataFrame, location: str, name: str, output_mode: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Run a streaming aggregate whose snapshots go to `<location>/<name>`."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/{CHECKPOINTS}/{name}")
        .foreachBatch(_versioned_writer(f"{location}/{name}"))
    )
    return _trigger(writer, available_now, interval).start()


def parse_stats_stream(outcome_rows: DataFrame) -> DataFrame:
    """Running counts of parsed emails and failed files."""
    return outcome_rows.agg(
        F.count_if(F.col("status") == "email").cast("long").alias("success_count"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failure_count"),
    )


def hourly_file_counts_stream(outcome_rows: DataFrame) -> DataFrame:
    """Files, emails and failures per UTC hour of modification time.

    No watermark: a file that arrives late still lands in its hour, so no
    file is ever dropped; the state holds one row per hour seen.
    """
    return (
        outcome_rows.groupBy(F.window("modification_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("status") == "email").cast("long").alias("emails"),
            F.count_if(F.col("status") == "failed").cast("long").alias("failures"),
        )
        .select(F.col("w.start").alias("window_start"), "files", "emails", "failures")
    )
