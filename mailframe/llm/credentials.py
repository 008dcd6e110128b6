"""Secret scans over a history of files, through an incremental blob ledger.

Every version of every file is addressed by the SHA-256 of its content. The
ledger is a Parquet table with one row per blob and rule version that has been
scanned, findings or none. A run scans only the blobs that the ledger lacks
for the current rules, adds them, and joins the findings back to every path
that ever held the blob. Copies are read once, and a rule change rescans each
blob once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.session import scratch_path

RULE_VERSION = "2"

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
# Runs end where their characters end, so asking for the least length in the
# pattern finds the same runs as filtering all of them.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

LEDGER_SCHEMA = "blob binary, rules string, spans array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(text: str) -> list[dict]:
    """Spans of likely credentials, by start and then kind.

    - assign: a name such as `password` or `api_key`, `=` or `:`, and a value
      of at least 12 characters
    - access: an access key id, `AKIA` and 14 or more capitals and digits
    - hex: 16 or more lower-case hexadecimal digits

    Positions count code points; the end is exclusive. A span of one kind may
    lie inside a span of another.
    """
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        # Short values are dropped after matching: they still use up their text.
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_secrets(text.as_py()) for text in batch["text"]]
        rules = pa.array([RULE_VERSION] * len(spans), pa.string())
        yield pa.RecordBatch.from_arrays([batch["blob"], rules, pa.array(spans, _SPANS)], ["blob", "rules", "spans"])


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    """The ledger, or None where none has been written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_versions(versions: DataFrame, ledger_path: str) -> DataFrame:
    """Scan what the ledger lacks and return the findings of all `versions`.

    `versions` has a row per stored version: `path`, any value that names the
    file, and `text`, where null counts as empty; other columns are ignored.
    The result has one row per input row: `path`, `blob` and `spans`, an array
    of (kind, start, end) that is empty where nothing was found. Repeated rows
    stay repeated.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    addressed = versions.select("path", F.unhex(F.sha2(text, 256)).alias("blob"))
    ledger = read_ledger(spark, ledger_path)
    texts = versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    fresh = ledger is None
    if ledger is not None:
        # Only hashes are compared; texts move for blobs that no run has seen.
        path = scratch_path(spark, "unseen-blobs")
        known = ledger.where(F.col("rules") == RULE_VERSION).select("blob")
        addressed.select("blob").distinct().join(known, "blob", "left_anti").write.parquet(path)
        unseen = spark.read.parquet(path)
        fresh = not unseen.isEmpty()
        texts = texts.join(unseen, "blob")
    if fresh:
        # Copies within a task merge before they are sent.
        once = texts.groupBy("blob").agg(F.min("text").alias("text"))
        once.mapInArrow(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    # Two runs at once may both have scanned a blob. Once stored, the findings
    # meet the paths in a join of their own, which splits up a blob of many paths.
    path = scratch_path(spark, "findings")
    current = read_ledger(spark, ledger_path).where(F.col("rules") == RULE_VERSION)
    current.groupBy("blob").agg(F.min("spans").alias("spans")).write.parquet(path)
    return addressed.join(spark.read.parquet(path), "blob").select("path", "blob", "spans")
