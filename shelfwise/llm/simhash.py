"""Near-duplicate documents by SimHash fingerprints of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.session import shared_root

HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory that one very long text needs.
CHUNK = 1 << 18
#: BITS[b, k] is bit k of byte b; LANE shifts each of a hash's eight bytes into its own histogram.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
LANE = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    Words are split at ASCII white space and lower-cased in A-Z. A bit is set if it is set in more
    than half of the XXH64 hashes of the shingles, repeats included. A text with fewer words than a
    shingle has its whole word sequence as its only shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[k : k + n] for k in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        size = min(CHUNK, n - start)
        octets = np.fromiter(hashes, dtype="<u8", count=size).view(np.uint8).reshape(size, 8)
        seen = np.bincount((octets + LANE).ravel(), minlength=2048).reshape(8, 256)
        counts += (seen @ BITS).ravel()
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def simhash_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One (``id``, ``fingerprint``) row per document; null texts count as empty."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            prints = [simhash(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(batches, "id bigint, fingerprint bigint")


def near_fingerprints(prints: DataFrame, max_bits: int = 2, blocks: int = 5, bucket_size: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has one row per fingerprint: ``fingerprint`` and its ``id``. The 64 bits are split
    into ``blocks`` blocks. Two fingerprints that differ in at most ``max_bits`` bits agree in
    ``blocks - max_bits`` blocks at least, so each fingerprint is filed under every such choice of
    blocks; those filed together are compared bit by bit.

    A bucket of more than ``bucket_size`` fingerprints would yield too many pairs. Its members are
    linked through the values in reach of both sides instead: fingerprints at ``max_bits`` or fewer
    bits meet in a value at most half as far from each. That finds the same components with a number
    of links that is linear in the bucket's size.
    """
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be at least 0 and less than the number of blocks")
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept) for kept in combinations(range(blocks), blocks - max_bits)]
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bits")) for k, m in enumerate(masks)))
    filed = prints.select("id", "fingerprint", F.explode(keys).alias("key")).select("id", "fingerprint", "key.*")
    sizes = filed.groupBy("choice", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = filed.join(sizes, ["choice", "bits"]).checkpoint()

    small = shared.where(F.col("size") <= bucket_size).drop("size")
    other = small.select("choice", "bits", F.col("id").alias("b"), F.col("fingerprint").alias("near"))
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    pairs = small.join(other, ["choice", "bits"]).where((F.col("id") < F.col("b")) & (differing <= max_bits))

    large = shared.where(F.col("size") > bucket_size).select("id", "fingerprint").distinct()
    reach = F.array(
        *(
            F.struct(F.lit(n).alias("flips"), _signed(sum(1 << k for k in flips)).alias("mask"))
            for n in range((max_bits + 1) // 2 + 1)
            for flips in combinations(range(64), n)
        )
    )
    met = large.select("id", "fingerprint", F.explode(reach).alias("r"))
    met = met.select("id", "r.flips", F.col("fingerprint").bitwiseXOR(F.col("r.mask")).alias("value"))
    # If max_bits is odd, two fingerprints may not both be at the larger distance from where they meet.
    first = met.where(F.col("flips") <= max_bits // 2).groupBy("value").agg(F.min("id").alias("b"))
    through = met.join(first, "value").where("id <> b")
    return pairs.select(F.col("id").alias("a"), "b").unionByName(through.select(F.col("id").alias("a"), "b")).distinct()


def _signed(mask: int):
    """A 64-bit pattern as a bigint literal."""
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component`` is the
    smallest id reachable by links, the document's own included. Equal fingerprints are handled as
    one, so a text with any number of copies costs no more than a single one. Texts that are null,
    empty or without words share fingerprint 0. Repeated rows each get their row. A row without an id
    gets its group's component, which is null if no row of the group has an id.
    """
    shared_root(docs.sparkSession)
    rows = simhash_documents(docs, id_col, text_col, shingle_words).checkpoint()
    prints = rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    joined = connected_components(near_fingerprints(prints, max_bits)).withColumnRenamed("id", "first_id")
    groups = prints.withColumnRenamed("id", "first_id").join(joined, "first_id", "left")
    groups = groups.select("fingerprint", F.coalesce("component", "first_id").alias("component"))
    return rows.join(groups, "fingerprint", "left").select("id", "fingerprint", "component")
