"""Clean a corpus in stages, from raw documents to token ids.

``STAGES`` lists the stages in order. Each takes the documents that the stage before it left and returns
what it keeps, with the columns of ``documents``; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontaminate import benchmark_matches
from shelfwise.llm.quality import fit_quality_model, quality_score
from shelfwise.llm.queries import LEAST_QUALITY, tokenizer_model
from shelfwise.llm.sentencepiece_codec import encode_documents
from shelfwise.llm.simhash import near_duplicate_groups
from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose text the classifier accepts; it learns from the labelled ones among them."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows of equal id are one document and share its fate. Rows without an id are kept.
    """
    later = near_duplicate_groups(docs).where("id > component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages that stand in an earlier document, and drop the documents of which nothing is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_passages(docs, keep=others).where("n_removed = 0 or n_removed < n_words")
    new = {"doc_id": F.col("id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*((new[c] if c in new else F.col("kept").getField(c)).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    found = benchmark_matches(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to the same text."""
    return encode_documents(docs, tokenizer_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
