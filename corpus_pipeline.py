"""A cleaning run over a document table, from raw texts to packed sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept. The stages drop toxic documents, cut lines that many documents share,
keep one document of each group of near copies, drop documents with benchmark
passages, and pack the rest. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailframe.llm import contamination, lines, packing, simhash, toxicity
from mailframe.llm.queries import TOXIC_FROM
from mailframe.session import scratch_folder, scratch_path
from mailframe.sources.files import delete_made


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below TOXIC_FROM."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.train_from_tables(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def _unused(docs: DataFrame, name: str) -> str:
    """A column name starting with `name` that `docs` does not have yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; n_chars
    follows the text."""
    keep = _unused(docs, "lines_kept")
    marked = lines.with_keep(docs, lines.keep_bitmaps(docs), keep)
    kept = F.array_join(lines.kept_lines(F.col("text"), F.col(keep)), "\n")
    changed = F.col(keep).isNotNull()
    text = F.when(changed, kept).otherwise(F.col("text"))
    cleaned = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.drop(keep)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest
    doc_id; documents without an id come last. Different texts that share an id
    are different documents. Of the rows with neither id nor text one stays."""
    # The numbers are written, so that every later read sees the same ones.
    path, row = scratch_path(spark, "numbered"), _unused(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    blank = F.col("doc_id").isNull() & F.col("text").isNull()
    # Structs compare field by field.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.where(~blank).select(order.alias("doc_id"), "text"))
    first = groups.select(F.col("component_id.row").alias(row)).distinct()
    kept = numbered.join(first, row, "left_semi").unionByName(numbered.where(blank).dropDuplicates(["text"]))
    return kept.drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    spans = contamination.contaminated_spans(docs, contamination.benchmark_windows(benchmark))
    # Ids can be missing or shared by different texts.
    found = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the
    checkpoint folder and read again as the next stage's input. Only the last one
    stays: inputs and working data of a stage go once it is done."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        with scratch_folder(spark, "stage"):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            delete_made(spark, f"{folder}/{number - 1}")
    return docs
