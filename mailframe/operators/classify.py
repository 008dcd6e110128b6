"""Tell sent mail from received mail in decoded mailboxes, to label mail whose
folder is lost.

Features come only from the item and its recipient rows (never its folder):
how often the item's sender sends within the mailbox, whether the sender
looks like the mailbox owner (the mailbox file name starts with the owner's
name), and whether the owner is among the recipients. A Spark ML logistic
regression is trained on the labelled items and scores the rest; training
and scoring are distributed, and per-mailbox statistics are aggregates with
map-side combining, so a mailbox holding a large share of items is not a
single task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailframe.operators.mailboxes import reachable_folders
from mailframe.session import cut_lineage

SENT_FOLDER = "Sent Items"
NOTE_CLASS = "IPM.Note"
FEATURES = ("sender_share", "sender_is_top", "sender_has_owner", "owner_in_recipients", "n_recipients", "has_sender")


def _owner_stem(mailbox):
    # 'name-x_000123.pst' -> 'name': the owner's family name, lower case.
    return F.lower(F.regexp_extract(mailbox, r"^([^-_.]+)", 1))


def sent_mail_features(items: DataFrame, recipients: DataFrame) -> DataFrame:
    """Per item: (mailbox, item_id, *FEATURES) from item and recipient columns."""
    sender = F.lower(F.coalesce(F.col("sender"), F.lit("")))
    base = items.select("mailbox", "item_id", sender.alias("s"), _owner_stem(F.col("mailbox")).alias("stem"))
    per_sender = base.groupBy("mailbox", "s").agg(F.count(F.lit(1)).alias("n_s"))
    per_box = per_sender.groupBy("mailbox").agg(F.sum("n_s").alias("n_box"), F.max("n_s").alias("n_top"))
    rec = (
        recipients.join(items.select("mailbox", "item_id"), ["mailbox", "item_id"], "left_semi")
        .select("mailbox", "item_id", F.lower(F.coalesce(F.col("address"), F.lit(""))).alias("a"))
        .join(base.select("mailbox", "item_id", "stem"), ["mailbox", "item_id"])
        .groupBy("mailbox", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_recipients"),
            F.max(F.when((F.col("stem") != "") & F.col("a").contains(F.col("stem")), 1.0).otherwise(0.0)).alias(
                "owner_in_recipients"
            ),
        )
    )
    return (
        base.join(per_sender, ["mailbox", "s"])
        .join(per_box, "mailbox")
        .join(rec, ["mailbox", "item_id"], "left")
        .select(
            "mailbox",
            "item_id",
            (F.col("n_s") / F.col("n_box")).cast("double").alias("sender_share"),
            (F.col("n_s") == F.col("n_top")).cast("double").alias("sender_is_top"),
            ((F.col("stem") != "") & F.col("s").contains(F.col("stem"))).cast("double").alias("sender_has_owner"),
            F.coalesce(F.col("owner_in_recipients"), F.lit(0.0)).alias("owner_in_recipients"),
            F.coalesce(F.col("n_recipients"), F.lit(0)).cast("double").alias("n_recipients"),
            (F.col("s") != "").cast("double").alias("has_sender"),
        )
    )


def labelled_notes(folders: DataFrame, items: DataFrame) -> DataFrame:
    """Notes in reachable folders with label 1 for the 'Sent Items' folder."""
    reach = reachable_folders(folders).select("mailbox", "folder_id")
    names = folders.select("mailbox", "folder_id", "display_name")
    return (
        items.where(F.col("message_class") == NOTE_CLASS)
        .join(reach, ["mailbox", "folder_id"], "left_semi")
        .join(names, ["mailbox", "folder_id"])
        .select("mailbox", "item_id", F.coalesce(F.col("display_name") == SENT_FOLDER, F.lit(False)).cast("int").alias("label"))
    )


def _is_sent(model: LogisticRegressionModel) -> Column:
    """The model's prediction from the FEATURES columns, by its weights: sent mail
    is likelier than not. A fitted model itself also carries a summary of its
    training with the whole session, which Spark cannot always ship to tasks."""
    score = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients):
        score = score + F.col(name) * float(weight)
    return score > 0


def folder_classifier(
    folders: DataFrame, items: DataFrame, recipients: DataFrame, holdout_every: int = 5
) -> DataFrame:
    """Train on notes whose item_id is not a multiple of `holdout_every` and
    predict the rest: (mailbox, item_id, label, predicted)."""
    notes = labelled_notes(folders, items)
    feats = sent_mail_features(items.join(notes.select("mailbox", "item_id"), ["mailbox", "item_id"], "left_semi"), recipients)
    # Training passes over the data many times; materialise it once.
    data = cut_lineage(notes.join(feats, ["mailbox", "item_id"]))
    holdout = (F.col("item_id") % holdout_every) == 0
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
        ]
    ).fit(data.where(~holdout).withColumn("label", F.col("label").cast("double")))
    return data.where(holdout).select("mailbox", "item_id", "label", _is_sent(model.stages[-1]).cast("int").alias("predicted"))
