"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailframe.sources.files import delete_made


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext or the `spark.checkpoint.dir` setting; the
    library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared, reliable folder "
            "(for example on HDFS or an object store) before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and continue from there.

    Survives executor loss (the data lives in reliable storage) and keeps
    iterative plans from growing without bound.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_scratch_parent: ContextVar[str | None] = ContextVar("scratch parent", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared checkpoint folder for job outputs."""
    parent = _scratch_parent.get() or checkpoint_dir(spark).rstrip("/")
    return f"{parent}/mailframe-{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str):
    """Put every scratch_path of the enclosed code below one folder, and delete
    that at the end. Results must be stored elsewhere by then."""
    folder = scratch_path(spark, name)
    before = _scratch_parent.set(folder)
    try:
        yield folder
    finally:
        _scratch_parent.reset(before)
        delete_made(spark, folder)


# Rows per Arrow batch sent to the Python decoding stages. Archive and message
# rows carry whole files, so the default of 10,000 rows could put gigabytes in
# one batch.
FILE_ROWS_PER_ARROW_BATCH = 32
_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@contextmanager
def _setting(spark: SparkSession, name: str, value: int):
    old = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, old)


def arrow_batch_rows(spark: SparkSession, rows: int = FILE_ROWS_PER_ARROW_BATCH):
    """Run the enclosed actions with at most `rows` rows per Arrow batch."""
    return _setting(spark, _ARROW_ROWS, rows)


def open_writers(spark: SparkSession, writers: int):
    """Let each task of the enclosed writes fill so many partition folders at
    once, instead of sorting its rows by folder first."""
    return _setting(spark, _OPEN_WRITERS, writers)


def split_bytes(spark: SparkSession, size: int):
    """Let each task of the enclosed actions read at most `size` bytes of files,
    where little data means much work."""
    return _setting(spark, _SPLIT_BYTES, size)
