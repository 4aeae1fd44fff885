"""Text quality from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

LEVEL = 1
#: Texts are compressed in pieces of this many bytes, so that the dictionary, and not the text's own
#: earlier part, is what a piece is compared with, however long the text is.
PIECE = 2048


@dataclass(frozen=True)
class QualityModel:
    """Two Zstandard dictionaries and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.good), _compressor(self.bad)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _pieces(text: bytes) -> list[bytes]:
    return [text[k : k + PIECE] for k in range(0, len(text), PIECE)]


def _features(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """A constant, the normalised size difference, and the logarithm of the compression ratio."""
    pieces = _pieces(text)
    with_good = sum(len(good.compress(x)) for x in pieces) + 1
    with_bad = sum(len(bad.compress(x)) for x in pieces) + 1
    ratio = float(np.log(with_good / (len(text) + 1)))
    return [1.0, 10 * (with_bad - with_good) / max(with_bad, with_good), ratio, ratio * ratio]


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample_rows: int = 2000, sample_bytes: int = 16_000_000, dictionary_bytes: int = 32768,
) -> QualityModel:
    """Fit on a bounded sample of documents that ``labels`` calls 1 (good) or 0 (bad).

    The sample holds at most ``sample_rows`` documents of each label, picked by their ids' hashes, and at
    most ``sample_bytes`` of their text; nothing else in this module is bounded. Texts are taken whole as
    long as they fit; else the longest give pieces from all over the text, evenly spaced. Half of the sample
    trains the two dictionaries, the other half calibrates the score by logistic regression, at the
    labels' own proportion. Only ids are shuffled to pick it, and only its texts are fetched.

    Other labels, null labels and labels of unknown documents are left out; null texts count as empty. If
    a label has fewer than 20 documents there is nothing to compare, and every score is the share of label 1.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    usable = docs.select(F.col(id_col).alias("id")).join(known, "id")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    picked: dict[int, list[bytes]] = {}
    for label in (0, 1):
        chosen = usable.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("id").distinct()
        text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
        sizes = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("size")).join(F.broadcast(chosen), "id")
        limit = _fair_size([r["size"] for r in sizes.orderBy("id", "size").limit(sample_rows).collect()], sample_bytes)
        parts = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("size"), _spread(text, limit).alias("parts"))
        texts = parts.join(F.broadcast(chosen), "id").orderBy("id", "size", "parts")
        picked[label] = [b"".join(r["parts"]) for r in texts.limit(sample_rows).collect()]
    total = sum(counts.values())
    if min(map(len, picked.values())) < 20:
        share = (counts.get(1, 0) + 1) / (total + 2)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    good, bad = (_dictionary(picked[k][::2], dictionary_bytes) for k in (1, 0))
    model = QualityModel(good, bad, ())
    both = model.compressors()
    rows = [(_features(x, *both), k, counts[k] / total / len(picked[k][1::2])) for k in (0, 1) for x in picked[k][1::2]]
    features, labels, weight = (np.array(x, dtype=float) for x in zip(*rows))
    return QualityModel(good, bad, tuple(_logistic(features, labels, weight * len(rows))))


def _fair_size(sizes: list[int], total: int) -> int:
    """The size to which the longest texts must be reduced for all to fit into ``total`` bytes."""
    for k, size in enumerate(sorted(sizes)):
        share = total // (len(sizes) - k)
        if size > share:
            return share
        total -= size
    return max(sizes, default=0)


def _spread(text: Column, limit: int) -> Column:
    """The whole of a binary text of at most ``limit`` bytes, or evenly spaced pieces of about that size."""
    count, size = max(1, limit // PIECE), min(PIECE, limit)
    room = F.octet_length(text) - size

    def piece(k: Column) -> Column:
        return F.substring(text, (room * (2 * k + 1) / (2 * count)).cast("int") + 1, F.lit(size))

    return F.when(F.octet_length(text) <= limit, F.array(text)).otherwise(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), piece))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    pieces = [p for x in texts for p in _pieces(x)]
    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little or too uniform text to train on: the text itself serves
        return b"".join(pieces)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> list[float]:
    """Weighted logistic regression by Newton's method, with a small penalty that keeps it finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _probability(x, w)
        gradient = x.T @ (weight * (y - p)) - ridge * w
        curvature = (x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score (0 to 1, higher: better text) of each whole text; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(source: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = model.compressors()
        weights = np.array(model.weights)
        for texts in source:
            features = np.array([_features(x.as_py() or b"", good, bad) for x in texts]).reshape(-1, len(weights))
            yield pa.array(_probability(features, weights))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` of every document; repeated rows and rows without an id get theirs too."""
    return docs.select(F.col(id_col).alias("id"), quality_score(model, F.col(text_col)).alias("score"))
