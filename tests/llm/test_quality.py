"""The compression classifier on made-up good and bad texts, and on labelled documents it has not seen."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.quality import fit_quality_model, score_quality
from shelfwise.llm.queries import document_quality

SCHEMA = "doc_id long, text string, label int, score string"


def _texts(n):
    random.seed(n)
    words = ["river", "stone", "walked", "slowly", "under", "bridge", "evening", "quiet", "water", "the", "a", "and"]
    for k in range(n):
        prose = " ".join(random.choices(words, k=random.randrange(20, 200)))
        yield k, prose if k % 3 else " ".join(random.choices(["BUY!!", "NOW$$$", "CLICK", "WIN###"], k=80)), int(k % 3 > 0), "clash"


def _fit(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return fit_quality_model(df, df.select("doc_id", "label"), label_col="label")


def test_separates_good_from_bad(spark):
    model = _fit(spark, _texts(300))
    unseen = list(_texts(91))
    scores = {r.id: r.score for r in score_quality(spark.createDataFrame(unseen, SCHEMA), model).collect()}
    assert all((scores[k] >= 0.5) == bool(label) for k, _, label, _ in unseen)


@pytest.mark.parametrize("bound", [{}, {"sample_bytes": 400_000}])
def test_learns_from_all_of_a_long_text(spark, bound):
    """Good and bad texts that start alike and differ only after their first 10,000 characters."""
    rows = [(k, "the same start " * 700 + text * 20, label, "") for k, text, label, _ in _texts(150)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = fit_quality_model(df, df.select("doc_id", "label"), label_col="label", **bound)
    unseen = list(_texts(91))
    scores = {r.id: r.score for r in score_quality(spark.createDataFrame(unseen, SCHEMA), model).collect()}
    good, bad = ([scores[k] for k, _, label, _ in unseen if label == x] for x in (1, 0))
    assert min(good) > max(bad)


def test_odd_documents(spark):
    model = _fit(spark, _texts(300))
    rows = [(1, None, 0, ""), (1, "", 0, ""), (None, "🙂" * 200_000, 0, ""), (None, "x", None, "")]
    scores = [r.score for r in score_quality(spark.createDataFrame(rows, SCHEMA), model).collect()]
    assert len(scores) == 4 and all(0 <= x <= 1 for x in scores) and scores[0] == scores[1]
    assert score_quality(spark.createDataFrame([], SCHEMA), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, "only good text", 1, "")], [(1, None, 0, ""), (2, "x", None, ""), (3, "x", 7, "")]])
def test_too_few_labels_give_one_score(spark, labels):
    model = _fit(spark, labels)
    docs = spark.createDataFrame([(1, "a", 0, ""), (2, "b c", 0, "")], SCHEMA)
    assert len({r.score for r in score_quality(docs, model).collect()}) == 1


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = document_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    good_kept = F.avg(F.when(F.col("quality") == 1, F.col("predicted")))
    accuracy, kept = scored.agg(right, good_kept).first()
    assert accuracy > 0.95 and kept > 0.97
