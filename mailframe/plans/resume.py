"""Archive ingest that can stop and restart any number of times.

The archives are read as a file stream with a bounded number of archives per
micro-batch and an "available now" trigger, so one run works through every
archive present and then stops. Each micro-batch decodes its archives once
and appends all their outcome rows — emails, failed entries, unreadable
archives and per-archive summaries — to one Parquet file sink. The sink's
log commits a batch's rows and failures together, and the query checkpoint
records which archive files are committed; a restart skips them and redoes
only a batch that was cut short, whose partial files the sink never exposes.
After completion the email table equals one uninterrupted ingest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.operators import ingest
from mailframe.schema import BINARY_FILE_SCHEMA, EMAIL_COLUMNS, EMAIL_SCHEMA
from mailframe.session import arrow_batch_rows
from mailframe.streaming.ingest import CHECKPOINTS, LATE_FILE_AGE

OUTCOMES = "outcomes"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        *EMAIL_SCHEMA.fields,
        T.StructField("status", T.StringType()),
    ]
)


def archive_stream(
    spark: SparkSession, folder: str, glob: str | None = "*.zip", archives_per_batch: int | None = None
) -> DataFrame:
    """ZIP archives under `folder` as a stream of binary files. With
    `archives_per_batch`, an interruption loses the work on so many at most."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", LATE_FILE_AGE)
    )
    if archives_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(archives_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def archive_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Archive rows stored in the Parquet files at `path` (a folder or a pattern),
    as a stream."""
    return spark.readStream.schema(BINARY_FILE_SCHEMA).option("maxFileAge", LATE_FILE_AGE).parquet(path)


def run_resumable_archive_ingest(archives: DataFrame, location: str, fmt: str = ingest.DEFAULT_FORMAT) -> None:
    """Ingest every archive not yet committed under `location`, then stop.

    Safe to call again after any interruption with the same stream source and
    location: committed archives are not decoded again.
    """
    outcomes = ingest.archive_outcomes(archives, fmt)
    status = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(F.col("file_name").isNotNull(), F.lit("email"))
        .otherwise(F.lit("archive"))
    )
    writer = (
        outcomes.withColumn("status", status)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", f"{location}/{CHECKPOINTS}/archives")
        .option("path", f"{location}/{OUTCOMES}")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with arrow_batch_rows(archives.sparkSession):
        query = writer.start()
    query.awaitTermination()


def _committed(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{location}/{OUTCOMES}")


def resumable_emails(spark: SparkSession, location: str) -> DataFrame:
    """The email table of all committed archives."""
    return _committed(spark, location).where(F.col("status") == "email").select(*EMAIL_COLUMNS)


def resumable_failures(spark: SparkSession, location: str) -> DataFrame:
    """Failed entries and unreadable archives: archive, file_name, reason."""
    return _committed(spark, location).where(F.col("status") == "failed").select("archive", "file_name", "reason")


def resumable_stats(spark: SparkSession, location: str) -> DataFrame:
    """Parsed emails and failures over all committed archives."""
    status = F.col("status")
    return _committed(spark, location).agg(
        F.count_if(status == "email").cast("long").alias("success_count"),
        F.count_if(status == "failed").cast("long").alias("failure_count"),
    )


def committed_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archives whose rows are committed (one summary row each)."""
    return _committed(spark, location).where(F.col("file_name").isNull()).select("archive").distinct()
