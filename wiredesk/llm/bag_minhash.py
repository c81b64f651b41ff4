"""Multiset signatures whose slots match with probability equal to the weighted Jaccard similarity.

Based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (2018). Each unit of an
element's weight is a *level* with its own Poisson process, seeded by element and level, whose
points are assigned to random signature slots. Each slot stores the level with the earliest point.
Two bags match in a slot if and only if their union's earliest point comes from a shared level.

An element's levels are the leaves of a tree of processes. A branch is split only while its first
point can still affect the signature, so even very large weights are cheap.
"""

import numpy as np

from wiredesk.llm.ragged import Ragged
from wiredesk.llm.words import scramble

_LEVELS = 1 << 32
_EMPTY = np.iinfo(np.uint64).max
_HALF_WORD_BITS = np.uint64(32)


def compute_signatures(
    elements: Ragged, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute `num_slots` 32-bit values per bag of distinct element hashes with integer weights."""
    total_weights = elements.reduce(np.add, weights)
    element_bag_ids = elements.owners()
    minimums = np.full((elements.row_count, num_slots), _EMPTY)
    # About 90% of bags fill every slot within this time horizon. The rest retry with a longer one.
    horizon = num_slots * (np.log(num_slots) + 2.3) / np.maximum(total_weights, 1)
    pending = total_weights > 0
    while pending.any():
        pending_idx = np.flatnonzero(pending[element_bag_ids])
        bag_ids = element_bag_ids[pending_idx]
        keys = elements.values[pending_idx]
        element_idx, keys, times = _sample_first_points(
            keys, weights[pending_idx], horizon[bag_ids]
        )
        _update_minimums(minimums, bag_ids[element_idx], keys, times, horizon)
        pending &= (minimums == _EMPTY).any(axis=1)
        horizon *= 2
    return minimums.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band with its index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for slot_values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = scramble(keys, slot_values)
    return keys


def _bits_to_uniform(random_bits: np.ndarray) -> np.ndarray:
    """Convert the low 32 random bits to a uniform sample in (0, 1)."""
    return (random_bits.astype(np.uint32) + 0.5) / 2.0**32


def _sample_first_points(
    keys: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival time of each level.

    Only levels within their element's weight that have a point by the horizon are included.
    """
    element_idx = np.arange(len(keys))
    low = np.zeros_like(element_idx)
    high = np.full_like(element_idx, _LEVELS)
    time = -np.log(_bits_to_uniform(scramble(keys))) / _LEVELS
    leaves = []
    while len(element_idx):
        # Most weights are small, so the tree is unbalanced to keep the lowest levels near the root.
        middle = np.minimum(2 * low + 1, (low + high) >> 1)
        random_bits = scramble(keys[element_idx], middle)
        # One child inherits the parent's first point, with probability proportional to its rate.
        # The other child's first point follows after an exponential delay.
        is_lower_first = (
            _bits_to_uniform(random_bits >> _HALF_WORD_BITS) * (high - low)
            < middle - low
        )
        delay = -np.log(_bits_to_uniform(random_bits))
        lower_time = time + ~is_lower_first * delay / (middle - low)
        upper_time = time + is_lower_first * delay / (high - middle)
        branches = []
        for start, end, first_time in (
            (low, middle, lower_time),
            (middle, high, upper_time),
        ):
            is_active = (start < weights[element_idx]) & (
                first_time <= horizon[element_idx]
            )
            is_leaf = end - start == 1
            idx = np.flatnonzero(is_active & is_leaf)
            leaves.append(
                (
                    element_idx[idx],
                    scramble(keys[element_idx[idx]], -end[idx]),
                    first_time[idx],
                )
            )
            idx = np.flatnonzero(is_active & ~is_leaf)
            branches.append((element_idx[idx], start[idx], end[idx], first_time[idx]))
        element_idx, low, high, time = map(np.concatenate, zip(*branches))
    return tuple(map(np.concatenate, zip(*leaves)))


def _update_minimums(
    minimums: np.ndarray,
    bag_ids: np.ndarray,
    keys: np.ndarray,
    times: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate each level's process up to the horizon, updating `minimums` in place.

    Each entry of `minimums` packs an arrival time and a level hash into one integer.
    """
    num_slots = minimums.shape[1]
    num_drawn = 0
    while len(keys):
        # Small bags have few levels with many points each, so sample in batches of increasing size.
        draw_idx = np.arange(num_drawn, num_drawn + 1 + num_drawn // 3)
        random_bits = scramble(keys, draw_idx[:, None])
        arrival_times = np.vstack(
            [times, -np.log(_bits_to_uniform(random_bits))]
        ).cumsum(axis=0)
        slots = (
            (random_bits >> _HALF_WORD_BITS) * np.uint64(num_slots) >> _HALF_WORD_BITS
        ).astype(np.int64)
        points = (
            arrival_times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64)
            << _HALF_WORD_BITS
        )
        within_horizon = arrival_times <= horizon[bag_ids]
        points = np.where(within_horizon[:-1], points | keys >> _HALF_WORD_BITS, _EMPTY)
        np.minimum.at(
            minimums.reshape(-1), (bag_ids * num_slots + slots).ravel(), points.ravel()
        )
        active_idx = np.flatnonzero(within_horizon[-1])
        bag_ids = bag_ids[active_idx]
        keys = keys[active_idx]
        times = arrival_times[-1, active_idx]
        num_drawn += len(draw_idx)
