"""Removal of passages that already stand in an earlier document."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.words import WordHasher, window_hashes

#: A difference cover: every number modulo PERIOD is the difference of two of its members. Two equal
#: passages therefore have, within their first PERIOD words, a place that is a cover position in both.
PERIOD = 7
COVER = np.array([0, 1, 3])

NO_ID = np.iinfo(np.int64).max


class _Group:
    """The documents of one group as a single run of word hashes."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = table.column("id").to_numpy()
        self.texts = [x.as_py() for x in table.column("text")]
        hasher = WordHasher()
        hashed = [hasher(x)[2] for x in self.texts]
        self.sizes = np.array([len(x) for x in hashed], dtype=np.int64)
        self.words = np.concatenate([*hashed, np.empty(0, dtype=np.uint64)])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.row = np.repeat(np.arange(len(self.ids)), self.sizes)  # of each word
        self.window = window

    def starts(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words of one document start."""
        n = max(0, len(self.words) - size + 1)
        return np.flatnonzero(self.row[:n] == self.row[size - 1 :])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the runs at cover positions that a window is sure to hold one of."""
        size = self.window - PERIOD + 1
        starts = self.starts(size)
        at_cover = np.isin(np.arange(PERIOD), COVER)[(starts - self.first[self.row[starts]]) % PERIOD]
        starts = starts[at_cover]
        return starts, window_hashes(self.words, size)[starts]

    def windows(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold an anchor whose hash several documents have."""
        starts, hashes = self.anchors()
        near = np.zeros(len(self.words) + 1, dtype=np.int32)
        found = starts[np.isin(hashes, shared) | _in_several(hashes, self.ids[self.row[starts]])]
        np.add.at(near, np.maximum(found - PERIOD + 1, 0), 1)
        np.add.at(near, found + 1, -1)
        starts = self.starts(self.window)
        return starts[np.cumsum(near)[starts] > 0]


def _in_several(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a hash stands in documents of different ids."""
    _, group = np.unique(hashes, return_inverse=True)
    least, most = _extremes(group, ids)
    return (least < most)[group]


def _extremes(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest id of each group, groups being numbered from 0."""
    order = np.lexsort((ids, group))
    ordered, first = group[order], np.ones(len(group), dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ids[order][first], ids[order][np.roll(first, -1)]


def _by_bucket(part: int, buckets: int, hashes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Deal hashes, and what belongs to them, to the buckets: one row for each bucket that gets any."""
    bucket = (hashes >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    arrays = {"hashes": hashes.view(np.int64), **columns}
    lists = {k: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for k, v in arrays.items()}
    return pa.table({"bucket": present.astype(np.int32), "part": np.full(len(present), part, dtype=np.int32), **lists})


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _lists(table: pa.Table, keep: np.ndarray) -> pa.Table:
    """``part`` and ``hashes`` of a bucket's rows, with the marked hashes only."""
    lengths = np.array([len(x) for x in table.column("hashes")], dtype=np.int64)
    kept = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(lengths)]]
    hashes = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(_flat(table, "hashes")[keep]))
    return pa.table({"part": table.column("part"), "hashes": hashes})


def _known_elsewhere(table: pa.Table) -> pa.Table:
    """Of a bucket's anchors, those that several groups of documents have."""
    _, group, count = np.unique(_flat(table, "hashes"), return_inverse=True, return_counts=True)
    return _lists(table, count[group] > 1)


def _earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Of a bucket's windows, those that another group has in an earlier document."""
    both = np.rec.fromarrays([_flat(table, "hashes"), _flat(table, "second")])
    _, group = np.unique(both, return_inverse=True)
    ids = _flat(table, "first_id")
    return _lists(table, _extremes(group, ids)[0][group] < ids)


def _cut(text: bytes, removed: np.ndarray, hasher: WordHasher) -> bytes:
    """The text without the marked words and the white space behind each."""
    starts = np.append(hasher(text)[0], len(text))
    edges = np.flatnonzero(np.diff(np.r_[0, removed.astype(np.int8), 0]))
    cuts = np.r_[0, starts[edges], len(text)].tolist()
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _part(identifier: Column, text: Column, parts: int) -> Column:
    """The group of a document: by its id, or by its text if it has none."""
    key = F.when(identifier.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(identifier))
    return F.pmod(key, F.lit(parts)).cast("int")


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, keep: Sequence[str] = (),
    group_bytes: int = 8_000_000,
) -> DataFrame:
    """``id, text, n_words, n_removed`` of every document, without the passages it shares with earlier ones.

    A word goes if it lies in a run of ``window`` words that also stands, word for word, in a document
    with a smaller id. Words are separated by ASCII white space. All runs are judged on the texts as
    given. What stays keeps its white space; ``n_words`` counts the words before the removal. The columns
    named in ``keep`` are returned unchanged in a struct ``kept``.

    Documents are dealt by id, or by text without one, into groups of about ``group_bytes``, so a source or a passage with very
    many rows is spread evenly. First each group names the hashes of short runs at the positions of a
    difference cover, which any two equal windows share at an aligned place. Only windows around runs
    that several documents have are then compared in full, by 128-bit hashes with the smallest id of
    each group. A group sends each hash once, however many of its documents hold it.

    Null texts count as empty. Rows without an id count as later than all others, and rows of equal id
    do not count as earlier than one another; every row is returned.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must be at least {PERIOD + 1} words")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = total // group_bytes + 1
    given_id = F.col(id_col).cast("bigint")
    texts = docs.select(
        _part(given_id, F.col(text_col), n).alias("part"), given_id.alias("given_id"), F.coalesce(given_id, F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"),
    )
    groups = texts.groupBy("part")

    def send_anchors(table: pa.Table) -> pa.Table:
        return _by_bucket(table.column("part")[0].as_py(), n, np.unique(_Group(table, window).anchors()[1]))

    def send_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _by_bucket(0, n, np.empty(0, np.uint64), second=np.empty(0, np.int64), first_id=np.empty(0, np.int64))
        group = _Group(table, window)
        starts = group.windows(_flat(shared, "hashes").view(np.uint64))
        lanes = [window_hashes(group.words, window, lane)[starts] for lane in (0, 1)]
        # The first of each distinct window in order of ids has the group's smallest id.
        order = np.lexsort((group.ids[group.row[starts]], *lanes))
        first = np.ones(len(order), dtype=bool)
        first[1:] = np.any([x[order][1:] != x[order][:-1] for x in lanes], axis=0)
        order = order[first]
        first_ids = group.ids[group.row[starts[order]]]
        return _by_bucket(table.column("part")[0].as_py(), n, lanes[0][order], second=lanes[1][order].view(np.int64), first_id=first_ids)

    def remove(table: pa.Table, shared: pa.Table, earlier: pa.Table) -> pa.Table:
        group, hasher = _Group(table, window), WordHasher()
        starts = group.windows(_flat(shared, "hashes").view(np.uint64))
        hashes, ids = window_hashes(group.words, window)[starts], group.ids[group.row[starts]]
        _, number = np.unique(hashes, return_inverse=True)
        repeated = starts[np.isin(hashes, _flat(earlier, "hashes").view(np.uint64)) | (_extremes(number, ids)[0][number] < ids)]
        covered = np.zeros(len(group.words) + 1, dtype=np.int32)
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + window, -1)
        removed = np.cumsum(covered)[:-1] > 0
        marks = [removed[a : a + k] for a, k in zip(group.first, group.sizes)]
        counts = np.array([x.sum() for x in marks], dtype=np.int64)
        kept = [_cut(x, m, hasher) if k else x for x, m, k in zip(group.texts, marks, counts)]
        return pa.table({"id": table.column("given_id"), "text": pa.array(kept, pa.binary()), "n_words": group.sizes, "n_removed": counts, "kept": table.column("kept")})

    def remove_group(table: pa.Table, replies: pa.Table) -> pa.Table:
        first = replies.filter(replies.column("anchors"))
        second = replies.filter(pc.invert(replies.column("anchors")))
        return remove(table, first, second)

    result = StructType().add("id", "long").add("text", "binary").add("n_words", "long").add("n_removed", "long").add(texts.schema["kept"])
    answer = "part int, hashes array<bigint>"
    anchors = groups.applyInArrow(send_anchors, f"bucket int, {answer}")
    shared = anchors.groupBy("bucket").applyInArrow(_known_elsewhere, answer)
    windows = groups.cogroup(shared.groupBy("part")).applyInArrow(
        send_windows, f"bucket int, {answer}, second array<bigint>, first_id array<bigint>"
    )
    earlier = windows.groupBy("bucket").applyInArrow(_earlier_elsewhere, answer)
    replies = shared.withColumn("anchors", F.lit(True)).unionByName(earlier.withColumn("anchors", F.lit(False)))
    kept = groups.cogroup(replies.groupBy("part")).applyInArrow(remove_group, result)
    columns = ["id", F.col("text").cast("string").alias("text"), "n_words", "n_removed"]
    return kept.select(*columns, F.col("kept").dropFields("_").alias("kept")) if keep else kept.select(*columns)
