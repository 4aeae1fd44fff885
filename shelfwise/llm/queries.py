"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.chat_format import format_conversations, read_conversations
from shelfwise.llm.decontaminate import find_benchmark_items
from shelfwise.llm.filter_audit import audit_filters
from shelfwise.llm.license_scan import scan_licenses
from shelfwise.llm.line_dedup import remove_common_lines
from shelfwise.llm.quality import fit_quality_model, score_quality
from shelfwise.llm.sentencepiece_codec import encode_documents
from shelfwise.llm.simhash import near_duplicate_groups
from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.llm.url_filter import Rule, filter_urls
from shelfwise.llm.vector_codes import compress_vectors
from shelfwise.llm.vector_dedup import near_duplicate_vectors
from shelfwise.llm.warc import read_archives, write_archives
from shelfwise.operators.joins import salted_join
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table

SITE_RULES = (
    Rule.parse("block", "net/"),
    Rule.parse("allow", "example.net/en/"),
    Rule.parse("block", "example.com/de/"),
    Rule.parse("allow", "org/fr/"),
)
#: Documents with a lower quality score count as rejected.
LEAST_QUALITY = 0.3


def tokenizer_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A tokenizer model file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, by site rules and else by unwanted terms."""
    return filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES).withColumnRenamed("id", "page_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted text and its loss mask give back."""
    formatted = format_conversations(turns)
    read = read_conversations(formatted.withColumn("formatted_chars", F.length("formatted").cast("bigint")), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return read.select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item."""
    found = find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in earlier documents, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x09-\x0D ]+", " "))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels of four fifths of the documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~held_out))).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding, and whether it is the one to keep."""
    groups = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    kept = (F.col("id") == F.col("component")).alias("kept")
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to the same text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_model())
    return encoded.select(F.col("id").alias("doc_id"), F.size("token_ids").alias("n_tokens"), "token_ids", "lossless")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in new bundles under the shared work folder, and list the records read back."""
    folder = work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    columns = [F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(spark, folder).select(*columns)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document stand in many documents, and a digest of the rest."""
    kept = remove_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five corpus filters remove at each step of every order, per source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code and error, its label's total error, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.hex("codes")).alias("code")
    result = salted_join(coded, totals, "label", "of_label")
    return result.select(F.col("id").alias("vec_id"), code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
