"""Near-duplicate vectors by product quantisation: inverted lists, table-lookup distances, exact rerank."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.operators.joins import salted_join
from shelfwise.session import shared_root

ROW = "id bigint, label string, vec array<float>, copies bigint, list int, probes array<int>, codes binary, slack float"


@dataclass(frozen=True)
class Quantizer:
    """Centres of the inverted lists, and for each subspace the codewords of what a centre leaves over."""

    centres: np.ndarray  # lists x dimensions
    codewords: np.ndarray  # subspaces x codewords x dimensions of a subspace

    @property
    def dimensions(self) -> int:
        return self.centres.shape[1]

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors cut into subspaces, filled up with zeros: subspace x vector x dimension."""
        subspaces, _, width = self.codewords.shape
        padded = np.pad(vectors, ((0, 0), (0, subspaces * width - vectors.shape[1])))
        return padded.reshape(len(vectors), subspaces, width).transpose(1, 0, 2)

    def encode(self, unit: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest lists (own list first), codes, and the distance between each vector and its code."""
        probed = np.concatenate([_nearest(x, self.centres, probes) for x in _slices(unit, self.centres)])
        rest = self.split(unit - self.centres[probed[:, 0]])
        codes = np.stack([_distances(r, w).argmin(axis=1) for r, w in zip(rest, self.codewords)], axis=1)
        coded = np.stack([w[c] for w, c in zip(self.codewords, codes.T)])
        return probed, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=(0, 2)))

    def table_distances(self, queries: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Squared distance of every (uncoded) query to every coded vector of a list, by table lookup."""
        rest = self.split(queries - self.centres[centre])
        return sum(_distances(r, w)[:, c] for r, w, c in zip(rest, self.codewords, codes.T))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _slices(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """The points in slices whose distances to all centres fit into some 32 MB."""
    step = max(1, (1 << 22) // len(centres))
    return [points[at : at + step] for at in range(0, len(points), step)]


def _nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the ``count`` nearest centres of each point, the nearest first."""
    distances = _distances(points, centres)
    if count == 1:
        return distances.argmin(axis=1)[:, None].astype(np.int32)
    near = np.argpartition(distances, count - 1, axis=1)[:, :count]
    order = np.argsort(np.take_along_axis(distances, near, axis=1), axis=1, kind="stable")
    return np.take_along_axis(near, order, axis=1).astype(np.int32)


def _own(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_nearest(x, centres, 1)[:, 0] for x in _slices(points, centres)])


def _kmeans(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centres of the points; where there are fewer points, some of the centres coincide."""
    centres = points[np.random.default_rng(5).permutation(max(k, len(points)))[:k] % len(points)].copy()
    for _ in range(rounds):
        nearest = _own(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=k)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def fit_quantizer(vectors: DataFrame, lists: int, subspaces: int = 8, sample_rows: int = 20_000) -> Quantizer | None:
    """Fit on at most ``sample_rows`` vectors, or ten for each list, picked by their ids' hashes; None without any vector."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(max(sample_rows, 10 * lists)).select("vec").toArrow().column("vec")
    if not len(rows):
        return None
    sizes = pc.list_value_length(rows).to_numpy()
    width = np.bincount(sizes).argmax()
    unit = _unit(_matrix(rows.filter(pa.array(sizes == width)), width).astype(float))
    centres = _kmeans(unit, lists)
    shape = Quantizer(centres, np.zeros((subspaces, 1, -(-width // subspaces))))
    rest = shape.split(unit - centres[_own(unit, centres)])
    return Quantizer(centres, np.stack([_kmeans(x, 256) for x in rest]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _links_in_block(table: pa.Table, quantizer: Quantizer, cosine: float) -> pa.Table:
    """Compare the visitors of a block of a list with its members.

    Gives each vector its number of links, copies of the other vector included, and the smallest id it is
    connected with here. A visitor counts all its links. A member counts a visitor only if it won't itself
    visit that vector's list.
    """
    visiting = table.column("visiting").to_numpy(zero_copy_only=False)
    queries, members = table.filter(pa.array(visiting)), table.filter(pa.array(~visiting))
    if not (queries.num_rows and members.num_rows):
        return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "least": pa.array([], pa.int64())})
    q, m = (_unit(_matrix(t.column("vec"), quantizer.dimensions).astype(float)) for t in (queries, members))
    (q_ids, q_copies), (m_ids, m_copies) = ((t.column("id").to_numpy(), t.column("copies").to_numpy()) for t in (queries, members))
    codes = np.frombuffer(b"".join(members.column("codes").to_pylist()), dtype=np.uint8).reshape(len(m), -1)
    # A vector within reach is at most its coding error farther away by its code: no link is lost here.
    reach = (np.sqrt(2 - 2 * cosine) + members.column("slack").to_numpy() + 1e-4) ** 2
    linked = quantizer.table_distances(q, table.column("at")[0].as_py(), codes) <= reach
    linked &= q_ids[:, None] != m_ids
    for row in np.flatnonzero(linked.any(axis=1)):
        near = np.flatnonzero(linked[row])
        linked[row, near] = m[near] @ q[row] >= cosine
    probes = _matrix(members.column("probes"), len(members.column("probes")[0]))
    own = queries.column("list").to_numpy()
    once = np.zeros_like(linked)
    for number in np.unique(own):
        once[own == number] = ~(probes == number).any(axis=1)
    q_links, m_links = linked @ m_copies, q_copies @ (linked & once)
    top = np.iinfo(np.int64).max
    q_least, m_least, before = q_ids.copy(), m_ids.copy(), None
    while before is None or (q_least != before).any():
        before = q_least.copy()
        m_least = np.minimum(m_least, np.where(linked, q_least[:, None], top).min(axis=0))
        q_least = np.minimum(q_least, np.where(linked, m_least, top).min(axis=1))
    touched = np.r_[q_links > 0, linked.any(axis=0)]
    columns = {"id": np.r_[q_ids, m_ids], "links": np.r_[q_links, m_links], "least": np.r_[q_least, m_least]}
    return pa.table({k: v[touched].astype(np.int64) for k, v in columns.items()})


def lists_to_visit(probes: int, lists: int) -> int:
    """How many lists a vector visits: ``probes`` of 16, and twice as many for every 16 times more lists.

    With more lists, near vectors are more often filed apart. At this rate the share of links found stays
    about the same, also for vectors that are spread evenly and only just near enough.
    """
    return min(lists, int(np.ceil(probes * max(1, lists / 16) ** 0.25)))


def lists_for(rows: int) -> int:
    """The number of inverted lists: one for every 1000 vectors, from four million on twice the square root.

    Finding a vector's lists then costs about as much as searching them, so the work grows with the rows to the
    power of 1.5 and not with their square. Small tables have 16 lists, but at least 100 vectors for each.
    """
    return max(1, min(16, rows // 100), min(rows // 1000, int(2 * rows**0.5)))


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93,
    probes: int = 4, lists: int | None = None, block_size: int = 1500,
) -> DataFrame:
    """``id, n_links, component`` of every vector.

    Vectors of equal label are linked if their cosine, in double precision, is at least ``cosine``;
    ``component`` is the smallest id reachable by links. Equal vectors of a label are searched once, by their
    smallest id, and count as often as they occur. Every vector is filed in the inverted list of its
    nearest centre and visits the nearest lists, ``probes`` of them if there are 16 and more if there are
    more (see :func:`lists_to_visit`); ``lists`` grows with the table unless given (see :func:`lists_for`).
    There, distances to the members' codes, taken from lookup tables, rule most members out, and the rest are
    compared exactly. A pair is found if either of its vectors visits the other's list, and is then counted for
    both. No link below ``cosine`` is reported; the tests hold the share of links found against a full comparison.

    A list of one label with more than ``block_size`` members or visitors is cut into blocks, and each pair
    of blocks is a task's work. Links are counted there and never written out as pairs.

    Vectors that are null, zero or hold a null or a value that is not finite have no links, nor have those
    with a null label or of another length than most. Of rows that share an id, the largest counts.
    """
    shared_root(vectors.sparkSession)
    given = F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<float>").alias("vec"))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), given.alias("v")).groupBy("id").agg(F.max("v").alias("v")).select("id", "v.*")
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("id is not null and label is not null").where(finite & F.exists("vec", lambda x: x != 0))
    different = usable.groupBy("label", "vec").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "label", "vec", "copies").checkpoint()
    lists = lists or lists_for(different.count())
    quantizer, visited = fit_quantizer(different, lists), lists_to_visit(probes, lists)
    ids = rows.select("id")
    if quantizer is None:
        return ids.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    shared = vectors.sparkSession.sparkContext.broadcast(quantizer)

    def file(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                near, codes, slack = shared.value.encode(_unit(_matrix(table.column("vec"), shared.value.dimensions).astype(float)), visited)
                new = [near[:, 0], near.tolist(), [x.tobytes() for x in codes], slack]
                types = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.float32()]
                arrays = [pa.array(x, t) for x, t in zip(new, types)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, "list", "probes", "codes", "slack"])

    filed = different.where(F.size("vec") == quantizer.dimensions).mapInArrow(file, ROW).checkpoint()
    visits = filed.withColumn("at", F.explode("probes"))
    sizes = visits.groupBy("label", "at").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    each = F.sequence(F.lit(0), F.col("blocks") - 1)
    queries = visits.join(sizes, ["label", "at"]).select("*", block.alias("query_block"), F.explode(each).alias("member_block"), F.lit(True).alias("visiting"))
    members = filed.withColumn("at", F.col("list")).join(sizes, ["label", "at"])
    members = members.select("*", F.explode(each).alias("query_block"), block.alias("member_block"), F.lit(False).alias("visiting"))
    blocks = queries.unionByName(members).groupBy("label", "at", "query_block", "member_block")
    found = blocks.applyInArrow(lambda t: _links_in_block(t, shared.value, cosine), "id bigint, links bigint, least bigint").checkpoint()

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    answers = filed.select("id", "label", "vec", "copies").join(counts, "id", "left").join(joined, "id", "left").select(
        "id", "label", "vec", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    repeated = answers.where("copies > 1").select(F.struct("label", "vec").alias("value"), "n_links", "component")
    copies = salted_join(usable.select("id", F.struct("label", "vec").alias("own")), repeated, "own", "value")
    linked = answers.where("copies = 1").unionByName(copies, allowMissingColumns=True).select("id", "n_links", "component")
    result = ids.join(linked, "id", "left")
    return result.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
