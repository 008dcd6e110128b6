"""Run a job named by a configuration: a dict or a Java-style properties file.

The configuration names the processor and its paths. Unknown processors and
missing settings are rejected before any data is read.

Example properties file::

    processor=topRecipients
    processedPath=/data/emails
    outputPath=/data/top_recipients
    topN=100
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from mailframe.plans import jobs


class ConfigError(ValueError):
    """The job configuration is incomplete or names an unknown processor."""


def _archives(spark, c):
    """Archive files under a path, or with inputFormat=parquet a table whose
    rows hold them."""
    kind = c.get("inputFormat", "files")
    if kind not in ("files", "parquet"):
        raise ConfigError(f"inputFormat must be files or parquet, got {kind!r}")
    return spark.read.parquet(c["emailsPath"]) if kind == "parquet" else c["emailsPath"]


def _ingest(spark, c):
    return jobs.ingest_archives_job(
        spark, _archives(spark, c), c["outputPath"], fmt=c.get("emailFormat", "eml"), glob=c.get("pathGlob")
    )


def _ingest_files(spark, c):
    return jobs.ingest_mail_files_job(spark, c["filesPath"], c["outputPath"], fmt=c.get("emailFormat", "eml"))


def _ingest_mailboxes(spark, c):
    return jobs.ingest_mailboxes_job(spark, c["foldersPath"], c["itemsPath"], c["recipientsPath"], c["outputPath"])


def _average(spark, c):
    return {"avg_body_length": jobs.average_length_job(spark, c["processedPath"], c["outputPath"])}


def _top(spark, c):
    try:
        n = int(c.get("topN", "100"))
    except ValueError as exc:
        raise ConfigError(f"topN must be an integer, got {c.get('topN')!r}") from exc
    jobs.top_recipients_job(spark, c["processedPath"], c["outputPath"], n)
    return {"topN": n}


# Processor name -> (required settings, runner).
PROCESSORS: dict[str, tuple[tuple[str, ...], Callable]] = {
    "preprocess": (("emailsPath", "outputPath"), _ingest),
    "ingestMailFiles": (("filesPath", "outputPath"), _ingest_files),
    "ingestMailboxes": (("foldersPath", "itemsPath", "recipientsPath", "outputPath"), _ingest_mailboxes),
    "average": (("processedPath", "outputPath"), _average),
    "topRecipients": (("processedPath", "outputPath"), _top),
}


# Job files may name a class instead, with any prefix before these endings.
CLASS_NAMES = {
    "EmailProcessor": "preprocess",
    "AverageLengthProcessor": "average",
    "TopRecipientsProcessor": "topRecipients",
}
# Settings that have a default when a job is called from Python, but that a job
# file has to state.
STATED = {"preprocess": ("emailFormat",), "topRecipients": ("topN",)}


def parse_properties(lines) -> dict[str, str]:
    """Parse `key=value` (or `key: value`) lines; '#' and '!' start comments."""
    out: dict[str, str] = {}
    for raw in lines:
        line = raw.strip()
        if not line or line[0] in "#!":
            continue
        sep = min((i for i in (line.find("="), line.find(":")) if i >= 0), default=-1)
        if sep < 0:
            out[line] = ""
            continue
        out[line[:sep].strip()] = line[sep + 1 :].strip()
    return out


def load_config(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a properties file from any file system Spark can read."""
    return parse_properties(r["value"] for r in spark.read.text(path).collect())


def validate(config: Mapping[str, str], complete: bool = False) -> tuple[str, Callable]:
    """The processor's name and runner. With `complete`, the settings that a job
    file has to state must be there too."""
    processor = config.get("processor")
    if not processor:
        raise ConfigError("missing setting 'processor'")
    processor = next((name for ending, name in CLASS_NAMES.items() if processor.endswith(ending)), processor)
    if processor not in PROCESSORS:
        raise ConfigError(f"unknown processor {processor!r}; known: {sorted(PROCESSORS)}")
    required, runner = PROCESSORS[processor]
    if complete:
        required = ("jobName", *required, *STATED.get(processor, ()))
    missing = [k for k in required if not config.get(k)]
    if missing:
        raise ConfigError(f"processor {processor!r} is missing settings {missing}")
    return processor, runner


def run_configured_job(spark: SparkSession, config: Mapping[str, str] | str) -> dict:
    """Validate the configuration, run the named job and return its summary."""
    conf = load_config(spark, config) if isinstance(config, str) else dict(config)
    processor, runner = validate(conf)
    result = runner(spark, conf) or {}
    return {"processor": processor, **result}
