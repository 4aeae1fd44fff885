"""Predict a listing's category from its title, to fill in missing categories.

The model is learned with grouped counts only:

* a title seen in training predicts its most frequent training label;
* any other title is scored by multinomial naive Bayes over its words (Laplace smoothing),
  restricted to labels that share at least one word with it; a title sharing none gets the
  most frequent training label.

A deterministic 20% of training rows (by a hash of the whole row) is held out to measure
accuracy against always predicting the most frequent label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import trim_spaces


def _title(c: str = "product_name"):
    return F.lower(trim_spaces(c))


def _label(c: str = "category"):
    return F.lower(trim_spaces(c))


def _words(c: str = "title"):
    return F.array_remove(F.split(F.col(c), r"(?U)\s+"), "")


@dataclass
class TitleModel:
    memory: DataFrame  # title -> label
    word_counts: DataFrame  # (label, word, c)
    labels: DataFrame  # (label, prior_log, denom_log)
    top_label: DataFrame  # one row: label

    def predict(self, titles: DataFrame) -> DataFrame:
        """Predict a label for each row of ``titles`` (column ``title``); adds ``predicted``."""
        distinct = titles.select("title").distinct()
        remembered = distinct.join(self.memory, "title")
        unseen = distinct.join(self.memory, "title", "left_anti")
        toks = unseen.select("title", F.explode(_words()).alias("word"))
        n_words = unseen.select("title", F.size(_words()).alias("n"))
        shared = (
            toks.join(self.word_counts, "word")
            .groupBy("title", "label")
            .agg(F.sum(F.log(F.col("c") + 1)).alias("_s"))
            .join(n_words, "title")
            .join(self.labels, "label")
        )
        scored = shared.withColumn("_score", F.col("prior_log") - F.col("n") * F.col("denom_log") + F.col("_s"))
        best = scored.groupBy("title").agg(F.max(F.struct("_score", "label")).getField("label").alias("label"))
        fallback = unseen.join(best, "title", "left_anti").select("title", self.top_label.scalar().alias("label"))
        predicted = remembered.unionByName(best).unionByName(fallback).withColumnRenamed("label", "predicted")
        return titles.join(predicted, "title", "left")


def training_rows(cleaned: DataFrame) -> DataFrame:
    """Rows with a title and a label, and ``holdout`` marking the deterministic 20% evaluation split."""
    rows = cleaned.select(_title().alias("title"), _label().alias("label"), F.xxhash64(*cleaned.columns).alias("_h"))
    rows = rows.where(F.col("title").isNotNull() & F.col("label").isNotNull())
    return rows.withColumn("holdout", F.pmod(F.col("_h"), F.lit(100)) < 20).drop("_h")


def fit(train: DataFrame) -> TitleModel:
    """Learn the title memory and the word counts from (title, label) rows."""
    per_title = train.groupBy("title", "label").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent label per title; ties go to the label first in code point order.
    top = per_title.groupBy("title").agg(F.max("n").alias("_top"))
    memory = (
        per_title.join(top, "title")
        .where(F.col("n") == F.col("_top"))
        .groupBy("title")
        .agg(F.min("label").alias("label"))
    )
    word_counts = train.select("label", F.explode(_words()).alias("word")).groupBy("label", "word").agg(
        F.count(F.lit(1)).alias("c")
    )
    vocab = word_counts.agg(F.countDistinct("word")).scalar()
    totals = word_counts.groupBy("label").agg(F.sum("c").alias("_words"))
    priors = train.groupBy("label").agg(F.count(F.lit(1)).alias("_rows"))
    all_rows = train.agg(F.count(F.lit(1))).scalar()
    labels = (
        priors.join(totals, "label", "left")
        .withColumns({"_v": vocab, "_all": all_rows})
        .select(
            "label",
            F.log(F.col("_rows") / F.col("_all")).alias("prior_log"),
            F.log(F.coalesce("_words", F.lit(0)) + F.col("_v")).alias("denom_log"),
        )
    )
    top_label = priors.orderBy(F.col("_rows").desc(), F.col("label").asc()).limit(1).select("label")
    return TitleModel(memory, word_counts, labels, top_label)


def fill_missing_categories(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions for names without a category, and held-out accuracy figures.

    Returns ``(predictions, metrics)``: predictions have ``product_name`` and
    ``predicted_category``; metrics have ``heldout_rows``, ``accuracy``,
    ``baseline_accuracy``, ``seen_title_rows`` and ``seen_title_accuracy``.
    """
    rows = training_rows(cleaned)
    train = rows.where(~F.col("holdout"))
    test = rows.where(F.col("holdout"))
    model = fit(train)

    missing = cleaned.where(F.col("category").isNull() & F.col("product_name").isNotNull()).select(
        "product_name"
    ).distinct()
    predictions = model.predict(missing.withColumn("title", _title())).select(
        "product_name", F.col("predicted").alias("predicted_category")
    )

    # Rows of equal title and label are judged once, so a frequent title is not one task's work.
    judged = model.predict(test.groupBy("title", "label").agg(F.count(F.lit(1)).alias("n")))
    seen = model.memory.select("title").withColumn("_seen", F.lit(True))
    judged = judged.join(seen, "title", "left").withColumn("_top", model.top_label.scalar())
    total, seen_total = F.sum("n"), F.sum(F.when(F.col("_seen"), F.col("n")))
    hits = (F.col("predicted") == F.col("label")).cast("int") * F.col("n")
    metrics = judged.agg(
        F.coalesce(total, F.lit(0)).alias("heldout_rows"),
        (F.sum(hits) / total).alias("accuracy"),
        (F.sum((F.col("_top") == F.col("label")).cast("int") * F.col("n")) / total).alias("baseline_accuracy"),
        F.coalesce(seen_total, F.lit(0)).alias("seen_title_rows"),
        (F.sum(F.when(F.col("_seen"), hits)) / seen_total).alias("seen_title_accuracy"),
    )
    return predictions, metrics
