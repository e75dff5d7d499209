"""Exact top-k maximum inner product search (MIPS), based on MAXIMUS (Abuzaid, Sethi, Bailis and Zaharia, 2019).

Every anchor in a cluster lies within some maximum angle of the centroid. A candidate's score against a unit-norm
anchor is therefore at most its own norm times the cosine of the amount by which its angle to the centroid exceeds
that maximum. Candidates are sorted by this upper bound once per cluster. Each anchor scans the shared list and stops
when the bound falls below the lowest score that could still enter its top k, which guarantees an exact result.
"""

from typing import NamedTuple

import numpy as np

from siftwork.llm.arrays import get_ragged_indices, find_run_starts

FIRST_STRIDE, MAX_STRIDE = 64, 4_096
ANCHOR_BATCH_SIZE = 256
# Tolerances for floating-point error in angles and norms, so that an upper bound is never underestimated.
ANGLE_SLACK, LENGTH_SLACK = 1e-6, 1e-9
EXACT_IN_DOUBLES, SCORE_LIMIT = 1 << 52, 1 << 62
SPHERICAL_KMEANS_ITERATIONS = 8


class Points(NamedTuple):
    """A batch of points, each with an id, an encoded label and an integer vector."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        return Points(*(column[indices] for column in self))


class SearchResults(NamedTuple):
    """The anchor, band and candidate index and score of each result, plus the total number of pairs `scored`."""

    anchor: np.ndarray
    band: np.ndarray
    candidate: np.ndarray
    score: np.ndarray
    scored: int


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_spherical_kmeans(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return up to `count` spherical k-means centroids, initialised from the first vectors."""
    points = l2_normalize_rows(vectors)
    centroids = points[:count]
    for _ in range(SPHERICAL_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = l2_normalize_rows(sums)
    return centroids


def _rank_by_upper_bound(
    anchor_vectors: np.ndarray, unit_candidates: np.ndarray, candidate_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate indices and their score upper bounds against any normalised anchor, highest bound first."""
    anchor_vectors = l2_normalize_rows(anchor_vectors)
    centroid = l2_normalize_rows(anchor_vectors.sum(axis=0))
    anchor_angles, candidate_angles = (
        np.arccos(np.clip(points @ centroid, -1, 1))
        for points in (anchor_vectors, unit_candidates)
    )
    bounds = candidate_norms * (
        np.cos(np.maximum(candidate_angles - anchor_angles.max() - ANGLE_SLACK, 0))
        + LENGTH_SLACK
    )
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


class _TopKBuffer:
    """Tracks the top `count` candidates of each query and the minimum score (`floor`) a new candidate must reach."""

    def __init__(self, floor: np.ndarray, count: int):
        self.count = count
        self.floor = floor.copy()
        self._last = np.full(floor.shape, np.iinfo(np.int64).max)
        self.entries = np.zeros((3, 0), np.int64)

    def offer(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, score: np.ndarray
    ) -> None:
        qualifies = (score > self.floor.flat[query_idx]) | (
            candidate_idx < self._last.flat[query_idx]
        )
        query_idx, candidate_idx, score = entries = np.hstack(
            [self.entries, np.stack([query_idx, candidate_idx, score])[:, qualifies]]
        )
        entries = entries[:, np.lexsort((candidate_idx, -score, query_idx))]
        _, rank = get_ragged_indices(
            np.diff(find_run_starts(entries[0]), append=len(query_idx))
        )
        self.entries = entries[:, rank < self.count]
        query_idx, candidate_idx, score = entries[:, rank == self.count - 1]
        self.floor.flat[query_idx], self._last.flat[query_idx] = score, candidate_idx


def _scan_candidates(
    anchors: Points,
    bands: np.ndarray,
    candidates: Points,
    ranking: tuple,
    same_label: bool,
    count: int,
) -> tuple[np.ndarray, int]:
    (order, bounds), top_k, max_scores = (
        ranking,
        _TopKBuffer(bands[..., 0], count),
        bands[..., 1],
    )
    anchor_norms = np.linalg.norm(anchors.vectors, axis=1, keepdims=True)
    start = 0
    stride = FIRST_STRIDE
    n_scored = 0
    while start < len(order):
        active_idx = np.flatnonzero(
            (
                (top_k.floor <= max_scores)
                & (top_k.floor <= anchor_norms * bounds[start])
            ).any(axis=1)
        )
        if not len(active_idx):
            break
        block_idx = order[start : start + stride]
        active_anchors = anchors.take(active_idx)
        block = candidates.take(block_idx)
        scores = (active_anchors.vectors @ block.vectors.T).astype(np.int64)[:, None]
        eligible = ((active_anchors.labels[:, None] == block.labels) == same_label) & (
            active_anchors.ids[:, None] != block.ids
        )
        in_range = (scores >= top_k.floor[active_idx, :, None]) & (
            scores <= max_scores[active_idx, :, None]
        )
        anchor_idx, band_idx, block_offset = np.nonzero(in_range & eligible[:, None])
        top_k.offer(
            active_idx[anchor_idx] * bands.shape[1] + band_idx,
            block_idx[block_offset],
            scores[anchor_idx, 0, block_offset],
        )
        start = start + stride
        stride = min(2 * stride, MAX_STRIDE)
        n_scored = n_scored + scores.size
    return top_k.entries, n_scored


def find_top_k_in_bands(
    anchors: Points,
    clusters: np.ndarray,
    bands: np.ndarray,
    candidates: Points,
    same_label: bool,
    count: int,
) -> SearchResults:
    """Find the top `count` candidates for each anchor within each of its inclusive (min, max) score `bands`.

    Candidates must share the anchor's label if `same_label` is true, and have a different label otherwise. Those
    with the anchor's id are excluded. Ties go to the lower candidate index. The anchors' `clusters` affect only
    how early each scan terminates, not the matches found.
    """
    candidate_norms = np.linalg.norm(candidates.vectors, axis=1)
    score_bound = candidate_norms.max(initial=0) * np.linalg.norm(
        anchors.vectors, axis=1
    ).max(initial=0)
    if score_bound >= SCORE_LIMIT:
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; lower the scale"
        )
    if score_bound < EXACT_IN_DOUBLES:
        anchors, candidates = (
            points._replace(vectors=points.vectors.astype(float))
            for points in (anchors, candidates)
        )

    unit_candidates = l2_normalize_rows(candidates.vectors)
    results = [np.zeros((4, 0), np.int64)]
    n_scored = 0
    for cluster in np.unique(clusters):
        member_idx = np.flatnonzero(clusters == cluster)
        ranking = _rank_by_upper_bound(
            anchors.vectors[member_idx], unit_candidates, candidate_norms
        )
        for batch_idx in np.split(
            member_idx, range(ANCHOR_BATCH_SIZE, len(member_idx), ANCHOR_BATCH_SIZE)
        ):
            (query_idx, *top_matches), n_pairs = _scan_candidates(
                anchors.take(batch_idx),
                bands[batch_idx],
                candidates,
                ranking,
                same_label,
                count,
            )
            anchor_idx, band_idx = np.divmod(query_idx, max(bands.shape[1], 1))
            results.append(np.stack([batch_idx[anchor_idx], band_idx, *top_matches]))
            n_scored += n_pairs
    return SearchResults(*np.hstack(results), n_scored)
