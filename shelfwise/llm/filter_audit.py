"""How corpus filters interact: what each removes in every order, and what it costs.

Word counts come from a sparse document-term matrix, kept in shards of compressed sparse rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shelfwise.llm.words import text_slices
from shelfwise.session import work_dir

#: Text per shard of the matrix. A longer text has a shard of its own.
SHARD_BYTES = 16_000_000
#: Text per bucket of the dictionary. Each bucket numbers its share of all words on its own.
BUCKET_BYTES = 32_000_000
NO_ID = np.iinfo(np.int64).max

FILTERS = "ABCDE"


def _one(values: pa.Array) -> pa.ListArray:
    """A single list that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _encode(rows: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """One shard: the words of each row with their counts, as codes into the shard's own vocabulary.

    The vocabulary is sorted by bucket, and ``bounds`` tells where each bucket's words end.
    """
    vocabulary: defaultdict[bytes, int] = defaultdict()
    vocabulary.default_factory = vocabulary.__len__
    words, counts = [], []
    for text in rows.column(1):
        found = Counter(text.as_py().split())  # bytes split at ASCII white space
        words.append(np.fromiter(map(vocabulary.__getitem__, found), dtype=np.int32, count=len(found)))
        counts.append(np.fromiter(found.values(), dtype=np.int32, count=len(found)))
    starts = np.r_[0, np.cumsum([len(x) for x in words])].astype(np.int32)
    bucket = np.fromiter(map(crc32, vocabulary), dtype=np.int64, count=len(vocabulary)) % buckets
    order = np.argsort(bucket, kind="stable")
    code = np.empty(len(order), dtype=np.int32)
    code[order] = np.arange(len(order))
    bounds = np.cumsum(np.bincount(bucket, minlength=buckets)).astype(np.int32)
    lists = {
        "rows": rows.column(0), "starts": pa.array(starts), "words": pa.array(code[np.concatenate(words)]),
        "counts": pa.array(np.concatenate(counts)), "vocabulary": pa.array(vocabulary, pa.binary(), size=len(vocabulary)).take(pa.array(order)),
        "bounds": pa.array(bounds),
    }
    return pa.RecordBatch.from_arrays([pa.array([uuid4().hex]), *map(_one, lists.values())], ["shard", *lists])


def _deal(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each shard's vocabulary into its buckets."""
    for batch in source:
        for shard, vocabulary, bounds in zip(*batch.columns):
            ends = bounds.values.to_numpy()
            offsets = np.r_[np.int32(0), ends]
            present = np.flatnonzero(np.diff(offsets))
            words = pa.ListArray.from_arrays(pa.array(offsets[np.r_[present, len(ends)]]), vocabulary.values)
            yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()] * len(present), pa.string()), present.astype(np.int32), words], ["shard", "bucket", "words"])


def _number(table: pa.Table) -> pa.Table:
    """Replace a bucket's words by their ranks among its distinct words, the same in every shard."""
    words = table.column("words").combine_chunks()
    coded = words.flatten().dictionary_encode()
    rank = np.empty(len(coded.dictionary), dtype=np.int32)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    ranks = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(pc.list_value_length(words))], pa.int32()), pa.array(rank[coded.indices.to_numpy()]))
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "ranks": ranks})


def document_term_matrix(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """How often each word stands in each text, as a sparse matrix in shards of neighbouring rows.

    Words are runs of other characters than ASCII white space, and case matters. A shard holds ``rows``, the
    columns named in ``keep`` of each of its documents; ``words`` and ``counts`` of all its documents in turn;
    and ``starts``, where each document's words begin, with the end of the last. A word has the same number
    in all shards. Null texts have no words; every row is in one shard.

    Each shard is first encoded with its own vocabulary, where its texts are read, and written to the shared
    work folder. Only vocabularies, not texts, are shuffled to number the words of the whole table. A word
    that stands in every document is sent once per shard.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode(rows, buckets) for batch in source for rows in text_slices(batch, 1, SHARD_BYTES))

    texts = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    lists = StructType.fromDDL("starts array<int>, words array<int>, counts array<int>, vocabulary array<binary>, bounds array<int>")
    schema = StructType([*StructType().add("shard", "string").add("rows", ArrayType(texts.schema["row"].dataType)), *lists])
    folder = work_dir(docs.sparkSession, "term_matrix")
    # A shard to a file: Spark decodes up to thousands of a file's rows at a time, and a shard is one very long row.
    texts.mapInArrow(encode, schema).write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(folder)
    shards = docs.sparkSession.read.schema(schema).parquet(folder)

    dealt = shards.select("shard", "vocabulary", "bounds").mapInArrow(_deal, "shard string, bucket int, words array<binary>")
    numbered = dealt.groupBy("bucket").applyInArrow(_number, "shard string, bucket int, ranks array<int>")

    def renumber(table: pa.Table, ranks: pa.Table) -> pa.Table:
        ranks = ranks.sort_by("bucket")
        lists = ranks.column("ranks").combine_chunks()
        bucket = np.repeat(ranks.column("bucket").to_numpy(), pc.list_value_length(lists).to_numpy())
        numbers = lists.flatten().to_numpy().astype(np.int64) * buckets + bucket
        words = numbers[table.column("words").combine_chunks().flatten().to_numpy()]
        return table.set_column(table.column_names.index("words"), "words", _one(pa.array(words)))

    stored = shards.schema
    matrix = StructType([*(stored[c] for c in ("shard", "rows", "starts")), StructField("words", ArrayType(LongType())), stored["counts"]])
    rows = shards.select("shard", "rows", "starts", "words", "counts").groupBy("shard")
    return rows.cogroup(numbered.groupBy("shard")).applyInArrow(renumber, matrix)


def row_totals(matrix: DataFrame) -> DataFrame:
    """The kept columns of every document in the matrix, with ``n_words``, the sum of its row, and
    ``n_distinct``, the number of its entries that are not zero and belong to a word of the dictionary."""

    def totals(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for k in range(batch.num_rows):
                rows, starts, words, counts = (batch.column(c)[k].values for c in range(4))
                counts = counts.to_numpy()
                entries = words.is_valid().to_numpy(zero_copy_only=False) & (counts > 0)
                sums = [np.diff(np.r_[0, np.cumsum(x, dtype=np.int64)][starts.to_numpy()]) for x in (counts, entries)]
                yield pa.RecordBatch.from_arrays([rows, *sums], ["row", "n_words", "n_distinct"])

    row = matrix.schema["rows"].dataType.elementType
    schema = StructType().add("row", row).add("n_words", "long").add("n_distinct", "long")
    return matrix.select("rows", "starts", "words", "counts").mapInArrow(totals, schema).select("row.*", "n_words", "n_distinct").drop("_")


def _repeats(rows: DataFrame) -> DataFrame:
    """Count rows by ``part, failed, good, toxic``, with E added to ``failed`` for texts of a smaller id.

    Copies of a text are counted before they meet, so a text that a third of all rows hold is a few counts.
    """
    kinds = ["digest", "part", "failed", "good", "toxic"]
    by_id = rows.groupBy(*kinds, "id").agg(F.count("*").alias("n"))
    counted = by_id.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min("id").alias("id"), F.min_by("n", "id").alias("n_at_id"))
    least = F.min("id").over(Window.partitionBy("digest"))
    first = F.when(F.col("id") == least, F.col("n_at_id")).otherwise(0)
    split = F.array(
        F.struct("failed", first.alias("n")),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - first).alias("n")),
    )
    return counted.select("part", "good", "toxic", split.alias("both")).select("part", "good", "toxic", F.inline("both"))


def filter_interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order in which the filters can be applied.

    ``failures`` counts documents: ``n`` of them in ``part`` fail exactly the filters whose letters, in the
    order of ``filters``, are in ``failed``; ``good`` and ``toxic`` tell how they are labelled. Returns per
    ``part, filter_order, step``, zeros included: ``kept`` after the step; ``removed`` by it; ``redundant``, which fail its
    filter but were removed before; ``unique_fails``, which fail its filter only; ``good_lost`` and ``toxic_lost`` among
    the removed; and ``shapley``, what its filter removes summed over all orders.
    """
    cells = failures.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )
    orders = F.array(*[F.lit("".join(x)) for x in permutations(filters)])
    steps = cells.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    fails = F.expr("contains(failed, substring(filter_order, step, 1))")
    gone = F.expr("translate(substring(filter_order, 1, step - 1), failed, '') <> substring(filter_order, 1, step - 1)")
    # Each of the filters that a document fails removes it in an equal share of the orders.
    share = F.expr(f"n * {factorial(len(filters))} div length(failed)")

    def total(condition: Column, of: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("bigint")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(fails & (F.length("failed") == 1)).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
    min_words: int = 200, min_distinct_pct: int = 50, max_capitals_pct: int = 2, signs: str = "#$%&*|",
) -> DataFrame:
    """How five filters of a corpus interact, per value of ``part_col``; see :func:`filter_interactions`.

    A document fails A with fewer than ``min_words`` words; B if less than ``min_distinct_pct`` percent of them are
    distinct; C if more than ``max_capitals_pct`` percent of its characters are A-Z; D if it holds one of ``signs``;
    E if its text equals that of a document with a smaller id.

    Null texts count as empty and null parts as an empty name. Rows without an id count as later than all
    others, rows of equal id as neither earlier nor later than one another. ``labels`` holds ``doc_id``, ``quality``
    and ``toxic``; of several labels of one document, any 1 counts. An empty table has no parts, so no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    wrong = F.concat(
        F.when(capitals * 100 > F.char_length(text) * max_capitals_pct, "C").otherwise(""),
        F.when(text.rlike("[" + "".join("\\" + x for x in signs) + "]"), "D").otherwise(""),
    )
    given = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        wrong.alias("wrong"), F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("digest"), text.alias("text"),
    )
    counted = row_totals(document_term_matrix(given, keep=["id", "part", "wrong", "digest"]))
    few = F.when(F.col("n_words") < min_words, "A").otherwise("")
    dull = F.when(F.col("n_distinct") * 100 < F.col("n_words") * min_distinct_pct, "B").otherwise("")
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = counted.join(known, "id", "left").select(
        "id", "part", "digest", F.concat(few, dull, "wrong").alias("failed"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )
    return filter_interactions(_repeats(marked))
