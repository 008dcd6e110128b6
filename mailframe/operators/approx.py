"""Approximate answers for email tables too large to summarise exactly.

Each operator keeps a fixed-size state per task (a HyperLogLog++ register
set, a quantile sketch, or a sketch of frequent items), so memory and shuffle
volume do not grow with the number of distinct strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.functions import recipient_score, word_count
from mailframe.session import cut_lineage

# Relative standard deviation asked of HyperLogLog++; 0.5% keeps the estimate
# within 2% of the exact count with a wide margin.
DISTINCT_RSD = 0.005

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
BODY_LENGTH_QUANTILES = (0.5, 0.9, 0.99)

# Candidates that the sketch of frequent recipients keeps; a few megabytes.
TRACKED_RECIPIENTS = 20000
# A recipient that the sketch loses has at most this many times the mean count of
# a candidate, were all items dealt to candidates.
SKETCH_ERROR = 3.5


def approx_distinct_recipients(emails: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct non-null recipient strings."""
    return emails.select(F.inline("recipients")).agg(
        F.approx_count_distinct("emailAddress", rsd).cast("double").alias("distinct_recipients")
    )


def approx_body_length_quantiles(
    emails: DataFrame,
    quantiles: tuple[float, ...] = BODY_LENGTH_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per quantile of body word count (null when no body exists)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = F.percentile_approx(word_count("body"), qs, accuracy)
    nulls = F.array(*[F.lit(None).cast("int") for _ in quantiles])
    return (
        emails.agg(F.coalesce(est, nulls).alias("values"))
        .select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("word_count"))))
        .select(F.col("quantile").cast("double"), F.col("word_count").cast("long"))
    )


def approx_top_recipients(emails: DataFrame, n: int = 100, tracked: int = TRACKED_RECIPIENTS) -> DataFrame:
    """The n recipients with the highest scores: recipient, totalScore.

    A sketch of fixed size finds candidates, and only those are totalled. It may
    miss a recipient whose score is below a known share of the sum of all. Where
    the last of the n does not reach that share, because scores are very even,
    all recipients are totalled instead.
    """
    scored = (
        emails.select(F.inline("recipients"))
        .where(F.col("emailAddress").isNotNull())
        .select(F.col("emailAddress").alias("recipient"), recipient_score("recipientType").alias("score"))
    )

    def top(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("recipient").agg(F.sum("score").alias("totalScore"))
        return totals.orderBy(F.desc("totalScore"), F.asc("recipient")).limit(n)

    # The sketch counts items, so one item stands for half a point.
    halves = scored.select("recipient", F.explode(F.array_repeat("recipient", (2 * F.col("score")).cast("int"))).alias("half"))
    found, items = halves.agg(F.expr(f"approx_top_k(half, {tracked}, {tracked})"), F.count(F.lit(1))).first()
    candidates = emails.sparkSession.createDataFrame([(item["item"],) for item in found or []], "recipient string")
    best = cut_lineage(top(scored.join(F.broadcast(candidates), "recipient")))
    size, last = best.agg(F.count(F.lit(1)), F.min("totalScore")).first()
    if size == n and 2 * last > SKETCH_ERROR * items / tracked:
        return best.orderBy(F.desc("totalScore"), F.asc("recipient"))
    return top(scored)
