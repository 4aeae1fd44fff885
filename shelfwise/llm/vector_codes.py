"""Compression of vectors to codes of a few bytes, with codebooks found by exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of its nearest codebook entry. LAESA
finds it: distances between every part and a few fixed pivots are computed once; together with the
distances between pivots and entries, they bound how near an entry can be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_dir

#: Scaled components are held within this limit on both sides, so that sums of squares stay exact.
LIMIT = 1 << 26
PIVOTS = 3


def _parts(values: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal parts, filled up with zeros at the end: part x row x position."""
    width = -(-values.shape[1] // parts)
    padded = np.pad(values, ((0, 0), (0, parts * width - values.shape[1])))
    return padded.reshape(len(values), parts, width).transpose(1, 0, 2)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2)).astype(np.float32)


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """The first point, then each time the point that is farthest from the pivots so far."""
    chosen = [0]
    for _ in range(count - 1):
        chosen.append(int(_distances(points, points[chosen]).min(axis=1).argmax()))
    return points[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance; both exact.

    A point's distance to an entry is at least the difference of their distances to any pivot. Entries are
    visited in the order of these bounds, until the next bound exceeds the best distance found.
    """
    from_pivots = _distances(pivots, entries)
    bounds = np.zeros((len(points), len(entries)), dtype=np.float32)
    for k, row in enumerate(from_pivots):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - row), out=bounds)
    # Room for the rounding of the distances, which are single precision.
    bounds -= np.float32(1e-6) * (to_pivots.max(initial=0) + from_pivots.max(initial=0))
    order = np.argsort(bounds, axis=1)
    nearest = order[:, 0].copy()
    least = ((points - entries[nearest]) ** 2).sum(axis=1)
    open_rows = np.arange(len(points))
    for rank in range(1, len(entries)):
        entry = order[open_rows, rank]
        near = bounds[open_rows, entry] <= np.sqrt(least[open_rows])
        open_rows, entry = open_rows[near], entry[near]
        if not len(open_rows):
            break
        squared = ((points[open_rows] - entries[entry]) ** 2).sum(axis=1)
        best = least[open_rows]
        better = (squared < best) | ((squared == best) & (entry < nearest[open_rows]))
        nearest[open_rows[better]], least[open_rows[better]] = entry[better], squared[better]
    return nearest, least


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """``id, label, codes, error`` of every usable vector, and the codebooks (part x entry x position).

    Components become the integers ``floor(scale * x)``. Each part's codebook starts as that part of the vectors with
    the ``entries`` smallest ids. In each of ``rounds`` rounds every part goes to its nearest entry, and each entry
    moves to the mean of its parts, rounded down; entries without parts stay. ``codes`` holds one byte per part, and
    ``error`` the squared distances to the final entries, summed over the parts. ``entries`` may be up to 256.

    Vectors that are null, empty, or hold a null or a value that is not finite are left out, as are those of another
    length than most. Repeated rows each count and are each returned; rows without an id come last. Scaled components
    are held within 2^26. Of an empty table the codebooks are empty.

    The integers and their distances to the pivots are written once to the shared work folder and read in
    each round. A task sums its parts by entry, so only sums move, and the driver holds the codebooks alone.
    """
    spark = vectors.sparkSession
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vec"))
    usable = given.where(F.size("vec") > 0).where(finite)
    lengths = usable.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None:
        return spark.createDataFrame([], "id bigint, label string, codes binary, error bigint"), np.zeros((parts, 0, 0), dtype=np.int64)
    scaled = F.transform("vec", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int"))
    integers = usable.where(F.size("vec") == lengths.n).select("id", "label", scaled.alias("vec"))

    first = integers.orderBy(F.col("id").asc_nulls_last(), "vec").limit(entries).collect()
    books = _parts(np.array([r.vec for r in first], dtype=np.int64), parts)
    pivots = np.stack([choose_pivots(book) for book in books])

    def measure(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                cut = _parts(_matrix(batch.column("vec"), batch.num_rows).astype(np.int64), parts)
                known = np.concatenate([_distances(x, p) for x, p in zip(cut, pivots)], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(known))], ["id", "label", "vec", "to_pivots"])

    folder = work_dir(spark, "vector_parts")
    integers.mapInArrow(measure, "id bigint, label string, vec array<int>, to_pivots array<float>").write.parquet(folder)
    measured = spark.read.parquet(folder)

    def assign(batch: pa.RecordBatch, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of a batch, with the nearest entry of each and its squared distance (part x row)."""
        cut = _parts(_matrix(batch.column("vec"), batch.num_rows).astype(np.int64), parts)
        known = _matrix(batch.column("to_pivots"), batch.num_rows).reshape(batch.num_rows, parts, -1)
        found = [nearest_entries(cut[k], known[:, k], pivots[k], codebooks[k]) for k in range(parts)]
        return cut, *(np.stack(x) for x in zip(*found))

    for _ in range(rounds):
        moved = _entry_sums(measured, assign, books)
        books = np.where(moved[..., :1] > 0, moved[..., 1:] // np.maximum(moved[..., :1], 1), books)

    def encode(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                _, nearest, squared = assign(batch, books)
                codes = pa.array([x.tobytes() for x in nearest.T.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), codes, squared.sum(axis=0)], ["id", "label", "codes", "error"])

    return measured.mapInArrow(encode, "id bigint, label string, codes binary, error bigint"), books


def _entry_sums(measured: DataFrame, assign, books: np.ndarray) -> np.ndarray:
    """How many parts go to each entry, then their componentwise sums: part x entry x (1 + position)."""
    parts, entries, width = books.shape

    def sums(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, 1 + width), dtype=np.int64)
        for batch in source:
            if batch.num_rows:
                cut, nearest, _ = assign(batch, books)
                rows = np.concatenate([np.ones((*nearest.shape, 1), dtype=np.int64), cut], axis=2)
                np.add.at(total, (nearest + np.arange(parts)[:, None] * entries).ravel(), rows.reshape(-1, 1 + width))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([cell, total.ravel()[cell]], ["cell", "value"])

    result = np.zeros(parts * entries * (1 + width), dtype=np.int64)
    for row in measured.select("vec", "to_pivots").mapInArrow(sums, "cell bigint, value bigint").groupBy("cell").agg(F.sum("value")).collect():
        result[row[0]] = row[1]
    return result.reshape(parts, entries, 1 + width)
