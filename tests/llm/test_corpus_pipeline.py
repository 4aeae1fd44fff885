"""Each stage of the corpus pipeline takes effect, and keeps clean documents. All texts are made up."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_contaminated, drop_low_quality, drop_near_duplicates, drop_repeated_passages, tokenize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component int"


def _docs(spark, texts):
    return spark.createDataFrame([(k, x, "en", "s", len(x or ""), "i", 1) for k, x in texts], SCHEMA)


def _prose(seed, n):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(n))


def test_near_duplicates_leave_one_document(spark):
    docs = _docs(spark, [(4, _prose(1, 50)), (2, _prose(1, 50).upper()), (3, _prose(2, 50)), (9, None), (8, ""), (None, None)])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "8", "None"]


def test_repeated_passages_are_cut(spark):
    passage = _prose(3, 60)
    docs = _docs(spark, [(1, "start " + passage), (2, f"before {passage} after"), (3, passage), (4, None), (5, "clean text")])
    kept = drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    assert {r.doc_id: (r.text, r.n_chars, r.id) for r in kept.collect()} == {
        1: ("start " + passage, len(passage) + 6, "i"), 2: ("before after", 12, "i"), 4: ("", 0, "i"), 5: ("clean text", 10, "i"),
    }


def test_contaminated_documents_go(spark, tmp_path):
    item = _prose(5, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, [(1, "x " + item), (2, "clean"), (3, None), (None, item), (2, "clean")])
    assert sorted(r.doc_id for r in drop_contaminated(spark, docs, str(tmp_path)).collect()) == [2, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_whole_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    good = {r.doc_id for r in drop_low_quality(spark, docs, data_dir).collect()}
    assert sum(k in good for k, q in labels.items() if q == 1) >= 0.97 * sum(q == 1 for q in labels.values())
    assert sum(k in good for k, q in labels.items() if q == 0) <= 0.2 * sum(q == 0 for q in labels.values())
    result = corpus_pipeline.run(spark, data_dir)
    assert result.where("not lossless").count() == 0
    assert 0 < result.count() < len(good)


def test_stages_take_an_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for stage in (drop_low_quality, drop_near_duplicates, drop_repeated_passages, drop_contaminated, tokenize):
        assert stage(spark, docs, f"{data_root}/sf0.001").collect() == []
