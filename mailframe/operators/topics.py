"""Topic clusters of email bodies, so a large corpus can be browsed by theme.

A body is the set of its words, weighted by how rare they are over hashed terms,
so that no vocabulary is collected on the driver, and Spark ML's k-means groups
the bodies by direction. Counting a word once keeps long quotations and repeated
phrases from making topics of their own. Each topic is described by the words
that more of its bodies hold than of all others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions.text import search_terms
from mailframe.session import cut_lineage

TOPICS = 12
HASHED_TERMS = 1 << 16
TERMS_PER_TOPIC = 8
MIN_TERM_LENGTH = 3


def email_topic_clusters(emails: DataFrame, k: int = TOPICS, seed: int = 7) -> DataFrame:
    """One row for each distinct non-null body of `emails` (body): body_id (its
    SHA-256), topic, and terms, the words that tell the topic from the others."""
    terms = F.filter(F.array_distinct(search_terms("body")), lambda t: F.char_length(t) >= MIN_TERM_LENGTH)
    bodies = cut_lineage(
        emails.where(F.col("body").isNotNull())
        .select("body")
        .distinct()
        # Every body gets the same small entry: without words it would have no direction.
        .select(F.sha2("body", 256).alias("body_id"), terms.alias("words"), F.lit(1e-3).alias("any"))
    )
    if bodies.isEmpty():
        return bodies.select("body_id", F.lit(0).alias("topic"), F.col("words").alias("terms"))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="held", numFeatures=HASHED_TERMS, binary=True),
            IDF(inputCol="held", outputCol="weighted", minDocFreq=2),
            VectorAssembler(inputCols=["weighted", "any"], outputCol="all"),
            Normalizer(inputCol="all", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed, maxIter=30, distanceMeasure="cosine"),
        ]
    )
    placed = cut_lineage(pipeline.fit(bodies).transform(bodies).select("body_id", "words", "topic"))
    counts = placed.select("topic", F.explode("words").alias("term")).groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    # A term speaks for a topic when its share of the topic's words is well
    # above its share of all words; common words are as common everywhere.
    totals = counts.groupBy("term").agg(F.sum("n").alias("term_n"))
    sizes = counts.groupBy("topic").agg(F.sum("n").alias("topic_n"))
    all_n = F.lit(sizes.agg(F.sum("topic_n")).first()[0])
    lift = F.col("n") * F.log(F.col("n") * all_n / (F.col("term_n") * F.col("topic_n")))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("lift"), F.desc("n"), F.asc("term")))
    described = (
        counts.join(totals, "term")
        .join(sizes, "topic")
        .select("topic", "term", "n", lift.alias("lift"))
        .withColumn("r", rank)
        .where(F.col("r") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("ranked"))
        .select("topic", F.transform("ranked", lambda x: x.term).alias("terms"))
    )
    none = F.array().cast("array<string>")
    return placed.join(described, "topic", "left").select("body_id", "topic", F.coalesce("terms", none).alias("terms"))
