"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import salted_join

SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line in lower case (A-Z only) without ASCII white space at its ends."""
    bare = F.trim(line, F.lit(SPACES))
    # Translating goes character by character; most lines are plain ASCII, where lower() does the same.
    other = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(other)


def _without(lines: Column, gone: Column) -> Column:
    """The lines but for those at the ascending positions ``gone``: the runs between them, put together."""

    def run(end: Column, k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.concat(gone, F.array(F.size(lines))), run))


def remove_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """``id, text, n_lines, n_dropped`` of every document, without the lines found in many documents.

    Lines are compared by :func:`line_key`. A key of at least ``min_chars`` characters that stands in at least
    ``min_docs`` documents loses all its lines in every document; the others stay, in order and unchanged.

    Each row counts as one document, also where rows share an id or have none, and every row is returned.
    A null text counts as empty, and an empty text is one empty line.

    Only 64-bit hashes of the lines are counted and joined. The lines to drop come back as positions, which
    depend on a row's text alone, so rows find theirs by id and a hash of the text. Documents are counted
    where they are read before anything moves: a line that stands everywhere is one count per task, and its
    places are spread over several tasks when they meet the common lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("digest"))

    def key_hash(line: Column) -> Column:
        return F.transform(F.array(line_key(line)), lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))[0]

    hashed = rows.select("id", "digest", F.transform(F.split("text", "\n"), key_hash).alias("lines"))
    in_docs = hashed.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null").groupBy("line").count()
    common = in_docs.where(F.col("count") >= min_docs).select("line")
    places = hashed.select("id", "digest", F.posexplode("lines").alias("position", "line")).where("line is not null")
    dropped = salted_join(places, common.withColumnRenamed("line", "common"), "line", "common")
    gone = dropped.groupBy("id", "digest").agg(F.sort_array(F.collect_set("position")).alias("gone"))
    gone = gone.withColumnsRenamed({"id": "_id", "digest": "_digest"})

    found = rows.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    rest = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(_without(lines, F.col("gone")), "\n"))[0]
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return found.select(
        "id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
