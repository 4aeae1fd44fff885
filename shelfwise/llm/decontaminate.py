"""Documents that contain benchmark items, found by MinHash and verified shingle by shingle."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import NOT_ALPHANUMERIC, WordHasher, window_hashes

WORD = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
MATCHES = "array<struct<item_id:bigint,shared:int,shingles:int>>"
ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int32()), ("shingles", pa.int32())]))
#: Items of so few shingles are a small part of any window, and are looked up without MinHash.
SHORT = 8
#: Characters of documents that are hashed at a time.
CHUNK_CHARS = 1 << 19


def _shingles(text: str, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall(text)
    return set(zip(*(words[k:] for k in range(size))))


class Signatures:
    """The MinHash minima of one partition's items: for each function, sorted, with the items they belong to."""

    def __init__(self, items: list[int], minima: np.ndarray, bits: int):
        order = np.argsort(minima, axis=1, kind="stable")
        self.minima = np.take_along_axis(minima, order, axis=1)  # function x item
        self.items = np.array(items, dtype=np.int32)[order]
        # Which low bits the minima have, one bit each: a quick test that nearly all windows fail.
        self.low = np.uint64((1 << bits) - 1)
        known = np.zeros((len(minima), 1 << bits), dtype=bool)
        np.put_along_axis(known, (minima & self.low).astype(np.int64), True, axis=1)
        self.known = np.packbits(known, axis=1, bitorder="little")

    def matches(self, function: int, values: np.ndarray) -> Iterator[tuple[int, int]]:
        """(position, item) of the values that are an item's minimum."""
        low = values & self.low
        hits = np.flatnonzero(self.known[function][low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
        first, end = (np.searchsorted(self.minima[function], values[hits], side=side) for side in ("left", "right"))
        for k in np.flatnonzero(first < end):
            for item in self.items[function, first[k] : end[k]].tolist():
                yield int(hits[k]), item


class ItemIndex:
    """MinHash signatures of benchmark items, partitioned by the items' sizes.

    Items of at most ``SHORT`` distinct shingles are looked up by the hash of each shingle, so none of
    them is missed. The others have signatures. Partition ``s`` holds the items of more than ``s / 2`` and at most ``s`` distinct shingles. A text
    is cut into windows of ``2 * s`` shingles that overlap by half, so an item's passage lies whole in
    one window of its partition, and the two sets are of comparable size however long the text is.
    With the default 64 functions an item with 80 % of its shingles in a window fails to share a
    minimum with it about once in a million cases, at worst.

    An item takes 12 bytes per function, up to 16 bytes per function and partition for the quick test, and its text.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, hashes: int = 64):
        random = np.random.default_rng(7)
        self.size = shingle_words
        self.factors = random.integers(1, 1 << 63, size=hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.items: list[tuple[int, str, int]] = []  # id, text in lower case, distinct shingles
        self.short: dict[int, list[int]] = {}
        signatures: dict[int, dict[int, np.ndarray]] = {}
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for item_id, text in items:
            text = text.lower()
            if shingles := len(_shingles(text, shingle_words)):
                hashed = window_hashes(hasher(text.encode())[2], shingle_words)
                if shingles <= SHORT:
                    for shingle in set(hashed.tolist()):
                        self.short.setdefault(shingle, []).append(len(self.items))
                else:
                    partition = signatures.setdefault(1 << (shingles - 1).bit_length(), {})
                    partition[len(self.items)] = (hashed * self.factors[:, None]).min(axis=1)
                self.items.append((item_id, text, shingles))
        self.partitions = {s: Signatures(list(x), np.stack(list(x.values()), axis=1), len(x).bit_length() + 5) for s, x in signatures.items()}
        self.low = np.uint64((1 << len(self.short).bit_length() + 8) - 1)
        self.known_short = np.zeros(int(self.low) + 1, dtype=bool)
        self.known_short[[shingle & int(self.low) for shingle in self.short]] = True

    def candidates(self, hashed: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(start, end, item): stretches of shingles that share a minimum, or a shingle, with an item."""
        if self.short:
            for at in np.flatnonzero(self.known_short[hashed & self.low]).tolist():
                for item in self.short.get(int(hashed[at]), ()):
                    yield at, at + 1, item
        if not self.partitions or not len(hashed):
            return
        smallest, largest = min(self.partitions), max(self.partitions)
        padded = np.pad(hashed, (0, -len(hashed) % smallest), mode="edge")
        blocks = np.ascontiguousarray(padded.reshape(-1, smallest).T)
        for k, factor in enumerate(self.factors):
            minima, size = (blocks * factor).min(axis=0), smallest
            while size <= largest:
                if size in self.partitions:
                    windows = np.minimum(minima, np.append(minima[1:], minima[-1]))
                    for w, item in self.partitions[size].matches(k, windows):
                        yield w * size, (w + 2) * size, item
                minima = np.pad(minima, (0, len(minima) % 2), mode="edge")
                minima = np.minimum(minima[::2], minima[1::2])
                size *= 2

    def search(self, texts: list[str], hasher: WordHasher) -> Iterator[tuple[int, int, int]]:
        """(text's position, item, shared shingles) of every text and item that :meth:`candidates` names.

        The texts are hashed as one sequence. A window that reaches over two texts only adds a
        candidate for each: shingles are counted in one text at a time.
        """
        lower = [x.lower() for x in texts]
        encoded = [x.encode() for x in lower]
        starts, _, hashed = hasher(b" ".join(encoded))
        ends = np.cumsum([len(x) + 1 for x in encoded])
        found = set()
        for start, end, item in self.candidates(window_hashes(hashed, self.size)):
            words = starts[[start, min(end + self.size, len(starts)) - 1]]
            first, last = np.searchsorted(ends, words, side="right")
            found.update((text, item) for text in range(first, last + 1))
        shingles: tuple[int, set] = (-1, set())
        for text, item in sorted(found):
            if text != shingles[0]:
                shingles = text, _shingles(lower[text], self.size)
            yield text, item, len(_shingles(self.items[item][1], self.size) & shingles[1])


def _item_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``size`` characters (or one item)."""
    block, chars = [], 0
    for item_id, text in items.toLocalIterator():
        if block and chars + len(text) > size:
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    yield block


def benchmark_matches(
    text: Column, items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
    containment: float = 0.8, block_chars: int = 5_000_000,
) -> Column:
    """The benchmark items that each text contains, as an array of (item_id, shared, shingles).

    A text contains an item if it holds at least ``containment`` of the item's distinct shingles of
    ``shingle_words`` words; letter case and punctuation do not count. Texts are searched where they are
    read and never shuffled. Every task gets the items' index; a benchmark of more than ``block_chars``
    characters is searched in several passes over a text, each with an index that small.

    Null and empty texts contain nothing. An item of fewer words than a shingle has none and is found
    nowhere. Repeated items, and items without an id, are all reported.
    """
    wanted = items.where(F.col(item_text_col).isNotNull()).select(F.col(item_id_col).cast("bigint"), item_text_col)
    context = items.sparkSession.sparkContext

    def matcher(block: list[tuple[int, str]]) -> Column:
        index = context.broadcast(ItemIndex(block, shingle_words))

        @F.arrow_udf(MATCHES)
        def matches(source: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = WordHasher(NOT_ALPHANUMERIC)
            for texts in source:
                yield pa.array(_matches(texts, index.value, hasher, containment), ARROW_MATCHES)

        return matches(text)

    return F.concat(*map(matcher, _item_blocks(wanted, block_chars)))


def _matches(texts: pa.Array, index: ItemIndex, hasher: WordHasher, containment: float) -> list[list[tuple[int, int, int]]]:
    found: list[list] = [[] for _ in texts]
    chunk, chars = [], 0
    for position, text in enumerate(texts):
        chunk.append(text.as_py() or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS or position == len(texts) - 1:
            for at, item, shared in index.search(chunk, hasher):
                item_id, _, shingles = index.items[item]
                if shared >= containment * shingles:
                    found[position + 1 - len(chunk) + at].append({"item_id": item_id, "shared": shared, "shingles": shingles})
            chunk, chars = [], 0
    return found


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``id, item_id, shared, shingles`` for every document and each item it contains.

    ``options`` are those of :func:`benchmark_matches`. Repeated rows and rows without an id each give
    their own matches.
    """
    return docs.select(F.col(id_col).alias("id"), F.inline(benchmark_matches(F.col(text_col), items, **options)))
