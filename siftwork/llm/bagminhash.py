"""Vectorised BagMinHash (Ertl, KDD 2018) over many bags, using integers as the discretised weights.

Each element defines a Poisson process over time and weight, seeded only by the element. Within a bag, only points
at or below the element's weight are relevant. Each point maps to one signature component, which keeps its earliest
point. The probability that two bags match in a component then equals their weighted Jaccard similarity.

The weight axis is partitioned hierarchically: root processes cover (0, 1], (1, 2], (2, 4], (4, 8] and so on, and
each is split in half until it covers a single weight. Processes above the element's weight, or whose next point is
past the time limit, are pruned. Cost therefore scales with the number of distinct elements and depends very little
on their weights.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from siftwork.llm.arrays import splitmix64, get_ragged_indices

COMPONENT_BITS = 24
# A bag's initial time limit leaves some component empty with a probability of about exp(-TIME_LIMIT_MARGIN).
TIME_LIMIT_MARGIN = 2
# Positions in a process's random sequence, named by what each draw is used for.
WAIT, SIDE, LOWER_SEED, UPPER_SEED, FIRST_POINT = range(1, 6)


class _Processes(NamedTuple):
    """Poisson processes over the weight ranges (`low`, `low + width`], each with the `time` of its next point."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> COMPONENT_BITS) + 0.5) / (1 << 64 - COMPONENT_BITS))


def _init_root_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Processes:
    element_idx, root_idx = get_ragged_indices(1 + np.frexp(weights - 1)[1])
    low = (1 << root_idx) >> 1
    seed = splitmix64(elements[element_idx], root_idx)
    width = np.maximum(low, 1)
    return _Processes(
        bag_ids[element_idx],
        weights[element_idx],
        low,
        width,
        seed,
        _sample_exponential(splitmix64(seed, WAIT)) / width,
    )


def _split_processes(processes: _Processes) -> _Processes:
    """Split each process into two children, each covering half of its weight range.

    One child inherits the pending point. Poisson processes are memoryless, so the other samples a new waiting
    time starting from that point.
    """
    bag_ids, weight, low, width, seed, time = processes
    half_width = width >> 1
    in_lower = splitmix64(seed, SIDE) & 1 == 0
    children = [
        (
            bag_ids,
            weight,
            child_low,
            half_width,
            child_seed,
            time
            + ~inherits_point
            * _sample_exponential(splitmix64(child_seed, WAIT))
            / half_width,
        )
        for child_low, child_seed, inherits_point in (
            (low, splitmix64(seed, LOWER_SEED), in_lower),
            (low + half_width, splitmix64(seed, UPPER_SEED), ~in_lower),
        )
    ]
    return _Processes(*map(np.concatenate, zip(*children)))


def _find_leaf_processes(processes: _Processes, time_limits: np.ndarray) -> _Processes:
    """Return the single-weight processes within their element's weight that have a point before the time limit."""
    leaves = []
    while len(processes.bag):
        is_relevant = (processes.low < processes.weight) & (
            processes.time < time_limits[processes.bag]
        )
        leaves.append(processes.where(is_relevant & (processes.width == 1)))
        processes = _split_processes(
            processes.where(is_relevant & (processes.width > 1))
        )
    return _Processes(*map(np.concatenate, zip(*leaves)))


def _generate_points(
    leaves: _Processes, time_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bag ids, hashes and times of all points before the time limit.

    Points are generated in blocks, and the block size grows for long-lived processes.
    """
    bag_ids = leaves.bag
    seed = leaves.seed
    time = leaves.time
    n_drawn = 0
    while len(bag_ids):
        block_size = 1 + n_drawn // 2
        hashes = splitmix64(
            seed, FIRST_POINT + n_drawn + np.arange(block_size)[:, None]
        )
        times = np.cumsum(np.vstack([time, _sample_exponential(hashes)]), axis=0)
        in_limit = times < time_limits[bag_ids]
        yield np.broadcast_to(bag_ids, hashes.shape)[in_limit[:-1]], hashes[
            in_limit[:-1]
        ], times[:-1][in_limit[:-1]]
        active = np.flatnonzero(in_limit[-1])
        bag_ids = bag_ids[active]
        seed = seed[active]
        time = times[-1, active]
        n_drawn = n_drawn + block_size


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    size: int,
) -> np.ndarray:
    """Compute a signature of `size` components for each bag from its distinct 64-bit elements and their weights.

    Returns one row per bag. Empty bags get an all-zero signature.
    """
    total_weights = np.bincount(bag_ids, weights, n_bags)
    min_times = np.full(n_bags * size, np.inf)
    signatures = np.zeros(n_bags * size, np.uint64)
    time_limits = (
        size * (math.log(size) + TIME_LIMIT_MARGIN) / np.maximum(total_weights, 1)
    )
    unfinished = total_weights > 0
    while unfinished.any():
        mask = unfinished[bag_ids]
        leaves = _find_leaf_processes(
            _init_root_processes(bag_ids[mask], elements[mask], weights[mask]),
            time_limits,
        )
        for point_bag_ids, hashes, times in _generate_points(leaves, time_limits):
            component = (
                hashes.view(np.int64) & (1 << COMPONENT_BITS) - 1
            ) * size >> COMPONENT_BITS
            slot = point_bag_ids * size + component
            np.minimum.at(min_times, slot, times)
            earliest_idx = np.flatnonzero(min_times[slot] == times)
            signatures[slot[earliest_idx]] = hashes[earliest_idx]
        unfinished &= np.isinf(min_times).reshape(n_bags, size).any(axis=1)
        time_limits *= 2
    return signatures.reshape(n_bags, size)
