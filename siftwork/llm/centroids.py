"""Exact k-means whose assignment step reads a VA-file (Weber, Schek and Blott, 1998).

Beside each vector lies its approximation: the few-bit number of its cell in every dimension. Lookup tables turn an
approximation into an interval for the distance to each centroid. If one interval lies below all others, and did so
in the round before, the vector has not moved and adds nothing to the clusters' running sums. Only the other
vectors are fetched in full. A round is one scan and shuffles no vector.

Cells are narrow where a sample of the vectors is dense, so neither long tails nor outliers blur the other vectors.
"""

import heapq
import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.matrices import list_array_to_matrix
from siftwork.llm.arrays import flatten_string_array
from siftwork.operators.sums import tree_sum
from siftwork.sizing import compute_num_tasks
from siftwork.sources.workspace import Scratch, checkpoint

INT64_MAX = np.iinfo(np.int64).max
MAX_PAIRS_PER_CHUNK = 1 << 14
MIN_TASK_ROWS, MAX_TASK_ROWS = 1_000, 500_000

log = logging.getLogger(__name__)


def _pack_bits(bits: np.ndarray, absent: np.ndarray | None = None) -> pa.Array:
    """One binary value per row of bits; null where `absent`."""
    packed = np.packbits(bits.reshape(len(bits), -1), axis=1)
    return pa.array(
        packed.view(f"S{packed.shape[1]}").ravel(), pa.binary(packed.shape[1]), absent
    ).cast(pa.binary())


def _unpack_bits(values: pa.Array, *shape: int) -> np.ndarray:
    packed = flatten_string_array(values)[0].reshape(len(values), -1)
    return np.unpackbits(packed, axis=1, count=np.prod(shape)).reshape(
        len(values), *shape
    )


def _iter_row_chunks(rows: int, centroids: np.ndarray) -> Iterator[slice]:
    step = max(1, MAX_PAIRS_PER_CHUNK // len(centroids))
    return (slice(start, start + step) for start in range(0, rows, step))


def _edges(sampled: np.ndarray, count: int) -> np.ndarray:
    """Where the `count` cells of one dimension begin, and where the last one ends. Cells that are not needed are empty.

    Each step makes the cut that most narrows the cells of the sampled values, summed over those values.
    """
    cuts = np.union1d(sampled, sampled + 1)
    below = np.searchsorted(np.sort(sampled), cuts)

    def with_best_cut(first: int, end: int) -> tuple[int, int, int, int]:
        at, n = cuts[first:end], below[first:end]
        gains = (n - below[first]) * (cuts[end] - at) + (below[end] - n) * (
            at - cuts[first]
        )
        return -gains.max(), first, first + gains.argmax(), end

    cells = [with_best_cut(0, len(cuts) - 1)]
    while len(cells) < count and cells[0][0] < 0:
        _, first, cut, end = cells[0]
        heapq.heapreplace(cells, with_best_cut(first, cut))
        heapq.heappush(cells, with_best_cut(cut, end))
    return cuts[
        sorted(first for _, first, _, _ in cells) + [-1] * (count + 1 - len(cells))
    ]


class Grid(NamedTuple):
    """In each dimension, `2 ** bits` cells. Cell `c` reaches from `edges[c]` to just below `edges[c + 1]`."""

    edges: np.ndarray
    bits: int

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> "Grid":
        """Cells for all vectors that lie within the range of the `sample`."""
        return cls(np.array([_edges(values, 1 << bits) for values in sample.T]), bits)

    def approximate(self, vectors: np.ndarray) -> pa.Array:
        by_dimension = [
            np.searchsorted(edges[1:], values, "right")
            for edges, values in zip(self.edges, vectors.T)
        ]
        cells = np.stack(by_dimension, axis=1).astype(np.uint8)
        return _pack_bits(
            cells[:, None, :] >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1
        )

    def cells(self, approximations: pa.Array) -> np.ndarray:
        planes = _unpack_bits(approximations, self.bits, len(self.edges))
        return sum(planes[:, bit] << bit for bit in range(self.bits))

    def intervals(self, centroids: np.ndarray) -> np.ndarray:
        """By dimension and cell, the least and the most that it adds to the squared distance to each centroid.

        Distances are taken less that to the centroids' mean. This changes no comparison, but cancels most of what
        a cell leaves open, so the intervals are several times narrower.
        """
        ends = np.stack([self.edges[:, :-1], self.edges[:, 1:] - 1], axis=2)[..., None]
        own = centroids.T[:, None, None, :]
        mean = own.sum(axis=3, keepdims=True) // len(centroids)
        return np.sort((ends - own) ** 2 - (ends - mean) ** 2, axis=2)

    def contenders(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Marks for each vector the centroids whose interval reaches down to the lowest upper end."""
        tables = self.intervals(centroids)
        marks = np.empty((len(cells), len(centroids)), bool)
        for rows in _iter_row_chunks(len(cells), centroids):
            bounds = sum(
                table.take(column, axis=0)
                for table, column in zip(tables, cells[rows].T)
            )
            marks[rows] = bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)
        return marks


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, contenders: np.ndarray
) -> np.ndarray:
    """The first nearest centroid. Distances are worked out only where there are several contenders."""
    nearest = np.empty(len(vectors), np.int32)
    for rows in _iter_row_chunks(len(vectors), centroids):
        marks = contenders[rows].astype(bool)
        distances = np.where(marks, 0, INT64_MAX)
        row, centroid = np.nonzero(marks & (marks.sum(axis=1, keepdims=True) > 1))
        gaps = vectors[rows][row] - centroids[centroid]
        distances[row, centroid] = np.einsum("ij,ij->i", gaps, gaps)
        nearest[rows] = distances.argmin(axis=1)
    return nearest


class _VaFile:
    """The stored vectors, each with its `approximation`."""

    def __init__(
        self,
        vectors: DataFrame,
        start: np.ndarray,
        bits: int,
        max_fit_rows: int,
        scratch: Scratch,
    ):
        self.size = size = start.shape[1]
        components = vectors.select(F.posexplode("vector"))
        ranges = sorted(
            components.groupBy("pos")
            .agg(F.min("col"), F.max("col"), F.count("col"))
            .collect()
        )
        _, low, high, counts = np.array(ranges or [(0, 0, 0, 0)] * size).T
        spans = (
            np.maximum(high, start.max(axis=0)).astype(float)
            - np.minimum(low, start.min(axis=0))
            + 1
        )
        if (
            max(spans @ spans, np.abs([low, high], dtype=float).max() * counts[0])
            >= INT64_MAX
        ):
            raise OverflowError(
                "distances or sums of these vectors do not fit 64 bits; lower the scale"
            )
        drawn = (
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(max(int(counts[0]), 1)))
            < max_fit_rows
        )
        sample = (
            vectors.where(drawn)
            .select("vector")
            .limit(max_fit_rows)
            .toArrow()["vector"]
        )
        self.grid = grid = Grid.fit(
            np.vstack([low, high, list_array_to_matrix(sample, size)]), bits
        )
        self.tasks = compute_num_tasks(
            vectors.sparkSession, int(counts[0]), MIN_TASK_ROWS, MAX_TASK_ROWS
        )

        @F.arrow_udf("binary")
        def approximate(lists: pa.Array) -> pa.Array:
            return grid.approximate(list_array_to_matrix(lists, size))

        self.rows = scratch.save(
            vectors.select(
                "vec_id", "vector", approximate("vector").alias("approximation")
            )
        )

    def moves(self, before: np.ndarray | None, now: np.ndarray) -> np.ndarray:
        """By how much each cluster's sum of vectors, followed by its count, changes between two sets of centroids."""
        grid = self.grid
        size = self.size
        both = [now] if before is None else [now, before]

        @F.arrow_udf("binary")
        def unless_settled(approximations: pa.Array) -> pa.Array:
            cells = grid.cells(approximations)
            marks = np.stack(
                [grid.contenders(cells, centroids) for centroids in both], axis=1
            )
            return _pack_bits(
                marks,
                absent=(marks.any(axis=1).sum(axis=1) == 1) & (before is not None),
            )

        def changes(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
            vectors = list_array_to_matrix(batch["vector"], size)
            marks = _unpack_bits(batch["contenders"], len(both), len(now))
            counted = np.pad(vectors, ((0, 0), (0, 1)), constant_values=1)
            change = np.zeros((len(now), size + 1), int)
            chosen = [
                _find_nearest_centroids(vectors, centroids, marks[:, turn])
                for turn, centroids in enumerate(both)
            ]
            moved = slice(None) if before is None else chosen[0] != chosen[1]
            for update, clusters in zip((np.add, np.subtract), chosen):
                update.at(change, clusters[moved], counted[moved])
            yield [change, np.array([len(vectors)])]

        # A deterministic function would be copied into the filter and run twice.
        judged = self.rows.select(
            "vector",
            unless_settled.asNondeterministic()("approximation").alias("contenders"),
        )
        change, fetched = tree_sum(
            judged.where(F.col("contenders").isNotNull()), self.tasks, changes
        ) or (0, [0])
        log.info("fetched %d full vectors", fetched[0])
        return change

    def assignment(self, centroids: np.ndarray) -> Column:
        grid, size = self.grid, self.size

        @F.arrow_udf("cluster int, distance long")
        def assign(approximations: pa.Array, lists: pa.Array) -> pa.Array:
            vectors = list_array_to_matrix(lists, size)
            clusters = _find_nearest_centroids(
                vectors,
                centroids,
                grid.contenders(grid.cells(approximations), centroids),
            )
            distances = ((vectors - centroids[clusters]) ** 2).sum(axis=1)
            return pa.StructArray.from_arrays(
                [clusters, distances], ["cluster", "distance"]
            )

        return assign("approximation", "vector")


class ClusteringResult(NamedTuple):
    """The final `centroids`, and as `members` each row's `vec_id`, `cluster` and squared `distance`."""

    centroids: np.ndarray
    members: DataFrame


def init_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The `count` rows, or all if fewer, with the smallest SHA-256 of `<seed>:<vec_id>`.

    Null ids come last, and rows with one id in the order of their vectors.
    """
    draw = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("draw")
    first = (
        vectors.select(draw, "vector")
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .limit(count)
    )
    return np.array([row.vector for row in first.collect()], np.int64)


def cluster_vectors(
    vectors: DataFrame,
    start: np.ndarray,
    rounds: int = 10,
    bits: int = 6,
    max_fit_rows: int = 10_000,
) -> ClusteringResult:
    """Run Lloyd's algorithm from the centroids `start` on the integer `vector` of every row, then assign once more.

    A vector goes to the nearest centroid, on a tie to the first. A centroid becomes the floor of its vectors' mean,
    or stays if it has none. Repeated rows count each time, and ids are only carried. Vectors that are null or not
    of the centroids' length are left out, as are all if there is no centroid. Other columns are ignored.
    `bits`, from 1 to 8, and the sample of at most `max_fit_rows` vectors that places the cells decide only how many
    vectors are fetched. Numbers too large for exact 64-bit results are an error.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")
    if not start.size:
        return ClusteringResult(
            start,
            vectors.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"),
        )
    with Scratch(vectors.sparkSession) as scratch:
        stored = _VaFile(
            vectors.where(F.array_size("vector") == start.shape[1]),
            start,
            bits,
            max_fit_rows,
            scratch,
        )
        before, now, totals = (
            None,
            start,
            np.zeros((len(start), stored.size + 1), np.int64),
        )
        for _ in range(rounds):
            totals += stored.moves(before, now)
            sums, counts = totals[:, :-1], totals[:, -1:]
            before, now = now, np.where(counts > 0, sums // np.maximum(counts, 1), now)
            if np.array_equal(before, now):
                break
        members = stored.rows.select(
            "vec_id", stored.assignment(now).alias("assigned")
        ).select("vec_id", "assigned.*")
        return ClusteringResult(now, checkpoint(members))
