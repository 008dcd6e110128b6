"""Training-data reports over a folder of tables.

Each function takes (spark, tables_dir), reads `<tables_dir>/<table>.parquet`
and returns one row per document, piece or result, with digests in place of
texts so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import (
    contamination,
    credentials,
    licences,
    lines,
    neighbours,
    packing,
    personal,
    quality,
    simhash,
    toxicity,
)
from mailframe.session import scratch_path

TOXIC_FROM = 0.3


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """The part of the documents, 0 to folds - 1, that a doc_id falls in, and -1
    for documents without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; labels of the held-out third are not read."""
    documents, held_out = _read(spark, tables_dir, "documents"), _fold(3) == 1
    labels = _read(spark, tables_dir, "labels").where(~held_out)
    model = quality.fit_from_tables(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"), packing.read_tokenizer())


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and the sentences that show it."""
    return licences.licences(_read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely credentials in every document, scanned through a new ledger."""
    versions = _read(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = credentials.scan_versions(versions, scratch_path(spark, "ledger"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("path").alias("doc_id"),
        *(number(kind).alias(f"n_{kind}") for kind in credentials.KINDS),
        F.sha2(listed, 256).alias("base_sha256"),
        listed.alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    return neighbours.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that many share."""
    documents = _read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = lines.with_keep(documents, lines.keep_bitmaps(documents))
    own = F.size(lines.lines_of(F.col("text"))).cast("long")
    kept = marked.select("doc_id", own.alias("n_lines"), lines.kept_lines(F.col("text"), F.col("keep")).alias("kept"))
    return kept.select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the held-out quarter is not trained on."""
    documents, held_out = _read(spark, tables_dir, "documents"), _fold(4) == 2
    labels = _read(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train_from_tables(documents.where(~held_out), labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document. The digest covers the kinds that are
    certain by their form; `spans` lists all kinds."""
    found = personal.personal_data(_read(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in certain),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*certain))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
