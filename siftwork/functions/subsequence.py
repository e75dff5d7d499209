"""Longest common subsequence (LCS) lengths for the rows of an Arrow batch. Spark has no built-in equivalent.

Uses the bit-parallel recurrence from H. Hyyrö, "Bit-parallel LCS-length computation
revisited", 2004: one bit per character of the shorter text, one step per character of the longer text.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from siftwork.functions.matrices import get_parent_indices

LIMB_BITS = 63
LIMB_MASK = np.uint64((1 << LIMB_BITS) - 1)
MIN_VECTORIZED_PAIRS = 64
MAX_VECTORIZED_STEPS = 8_192
MIN_LIMBS_PER_BATCH = 1_024
MAX_LIMBS_PER_BATCH = 16_384
MAX_MASKS_PER_BATCH = 1 << 22
MASK_CACHE_SIZE = 512


def _build_position_masks(text: str) -> dict[str, int]:
    masks = dict.fromkeys(text, 0)
    for position, character in enumerate(text):
        masks[character] |= 1 << position
    return masks


def _count_limbs(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // LIMB_BITS)


def _get_ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element of a flattened ragged array."""
    group_indices = get_parent_indices(sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(sizes) - sizes)[group_indices],
    )


def _find_alignment_offset(short: str, long: str) -> int:
    """Return the offset in `long` that aligns `short` on their longest common substring."""
    start = match_start = match_len = 0
    while start + match_len < len(short):
        end, skip = start + match_len + 1, match_len // 2
        if short[start + skip : end] not in long:
            start += skip + 1
        elif short[start:end] in long:
            match_start, match_len = start, match_len + 1
        else:
            start += 1
    return min(
        max(long.find(short[match_start : match_start + match_len]) - match_start, 0),
        len(long) - len(short),
    )


class LcsAligner:
    """Computes LCS lengths for pairs of texts in a batch. Pairs are given as two arrays of indices into `texts`."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbol_ranks = np.cumsum(
            np.bincount(code_points, minlength=1) > 0, dtype=np.int32
        )
        self.symbols = symbol_ranks[code_points] - 1
        self.alphabet_size = int(symbol_ranks[-1])
        self._masks_of = lru_cache(MASK_CACHE_SIZE)(_build_position_masks)

    def whole(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCS length of the full texts of each pair."""
        short, long = self._by_length(first, second)
        return self._common(
            short, long, np.zeros(len(long), np.int64), self.lengths[long]
        )

    def best_window(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the maximum LCS length between the shorter text and any equal-length window of the longer text."""
        short, long = self._by_length(first, second)
        width = self.lengths[short]
        best = np.zeros_like(width)
        start = np.zeros_like(width)
        while (
            pending := np.flatnonzero(
                (best < width) & (start + width <= self.lengths[long])
            )
        ).size:
            lcs_lengths = self._common(
                short[pending], long[pending], start[pending], width[pending]
            )
            best[pending] = np.maximum(best[pending], lcs_lengths)
            # Shifting by one increases the LCS length by at most one, so skip windows that cannot beat the best.
            start[pending] += best[pending] - lcs_lengths + 1
        return best

    def anchored_window(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Like `best_window`, but evaluate only the window aligned on the longest common substring."""
        short, long = self._by_length(first, second)
        offsets = [
            0 if a == b else _find_alignment_offset(self.texts[a], self.texts[b])
            for a, b in zip(short, long)
        ]
        return self._common(
            short, long, np.array(offsets, np.int64), self.lengths[short]
        )

    def _by_length(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_is_shorter = self.lengths[first] <= self.lengths[second]
        return np.where(first_is_shorter, first, second), np.where(
            first_is_shorter, second, first
        )

    def _common(
        self, short: np.ndarray, long: np.ndarray, offset: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        """Return the LCS length between each shorter text and the given window of the longer text.

        Short pairs are vectorized limb by limb and long pairs in wavefront batches. When there are too few
        pairs to vectorize, they are computed one at a time.
        """
        result = self.lengths[short]
        is_pending = (result > 0) & (short != long)
        vectorizable = np.flatnonzero(
            is_pending & ((result // LIMB_BITS + 1) * width <= MAX_VECTORIZED_STEPS)
        )
        if len(vectorizable) >= MIN_VECTORIZED_PAIRS:
            pairs = vectorizable[np.argsort(-width[vectorizable])]
            result[pairs] = self._step_together(
                short[pairs], self.starts[long[pairs]] + offset[pairs], width[pairs]
            )
            is_pending[pairs] = False
        for pairs in self._waves(
            np.flatnonzero(is_pending), _count_limbs(self.lengths[short]), width
        ):
            result[pairs] = self._step_in_wave(
                short[pairs], self.starts[long[pairs]] + offset[pairs], width[pairs]
            )
            is_pending[pairs] = False
        for pair in np.flatnonzero(is_pending):
            window = self.texts[long[pair]][offset[pair] : offset[pair] + width[pair]]
            result[pair] = self._step_alone(self.texts[short[pair]], window)
        return result

    def _step_alone(self, short: str, long: str) -> int:
        state = all_bits = (1 << len(short)) - 1
        for mask in filter(None, map(self._masks_of(short).get, long)):
            match_bits = state & mask
            state = (state + match_bits) | (state ^ match_bits)
        return len(short) - (state & all_bits).bit_count()

    def _step_together(
        self, short: np.ndarray, window_starts: np.ndarray, steps: np.ndarray
    ) -> np.ndarray:
        """Compute LCS lengths one limb at a time, vectorized across pairs.

        `steps` must be in descending order so that the active pairs always form a prefix.
        """
        result = np.zeros(len(short), np.int64)
        pairs = np.arange(len(short))
        carries = {}
        for first_bit in range(0, self.lengths[short].max(), LIMB_BITS):
            remaining = np.flatnonzero(self.lengths[short[pairs]] > first_bit)
            pairs = pairs[remaining]
            window_starts = window_starts[remaining]
            steps = steps[remaining]
            masks, row_offsets = self._limb_masks(short[pairs], first_bit)
            state = np.full(len(pairs), LIMB_MASK)
            for step, num_active in enumerate(
                np.searchsorted(-steps, -np.arange(steps[0])).tolist()
            ):
                active_state = state[:num_active]
                match_bits = active_state & masks.take(
                    row_offsets[:num_active]
                    + self.symbols[step:].take(window_starts[:num_active])
                )
                sums = active_state + match_bits
                if first_bit:
                    sums += carries[step].take(remaining[:num_active])
                carries[step] = sums > LIMB_MASK
                np.bitwise_or(
                    sums & LIMB_MASK, active_state ^ match_bits, out=active_state
                )
            result[pairs] += LIMB_BITS - np.bitwise_count(state)
        return result

    def _limb_masks(
        self, short: np.ndarray, first_bit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat table of symbol position masks for one limb of each text, and each pair's row offset."""
        text_ids, pair_to_row = np.unique(short, return_inverse=True)
        row, bit = np.nonzero(
            np.arange(LIMB_BITS) < self.lengths[text_ids, None] - first_bit
        )
        masks = np.zeros(len(text_ids) * self.alphabet_size, np.uint64)
        flat_indices = (
            row * self.alphabet_size
            + self.symbols[self.starts[text_ids][row] + first_bit + bit]
        )
        np.add.at(masks, flat_indices, np.uint64(1) << bit.astype(np.uint64))
        return masks, pair_to_row * self.alphabet_size

    def _waves(
        self, pairs: np.ndarray, limb_counts: np.ndarray, width: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield cache-sized batches of `pairs`, longest first, skipping those with too few active limbs per step."""
        pairs = pairs[np.argsort(-(width + limb_counts)[pairs])]
        capacity = min(
            MAX_LIMBS_PER_BATCH, MAX_MASKS_PER_BATCH // (self.alphabet_size + 1)
        )
        for batch in np.split(
            pairs,
            np.flatnonzero(np.diff(np.cumsum(limb_counts[pairs]) // capacity)) + 1,
        ):
            if (
                len(batch)
                and limb_counts[batch] @ width[batch]
                >= MIN_LIMBS_PER_BATCH * width[batch[0]]
            ):
                yield batch

    def _step_in_wave(
        self, short: np.ndarray, window_starts: np.ndarray, width: np.ndarray
    ) -> np.ndarray:
        """Compute LCS lengths as a wavefront, vectorized across all limbs of all pairs.

        Each limb lags one character behind the previous limb, because it depends on that limb's carry.
        Before a pair's first character and after its last, a limb reads a padding symbol, which is a no-op.
        """
        limb_counts = _count_limbs(self.lengths[short])
        pad_symbol = self.alphabet_size
        limb_ends = np.cumsum(limb_counts)
        steps = width + limb_counts - 1
        limb_starts, (masks, row_offsets) = limb_ends - limb_counts, self._wave_masks(
            short
        )
        state = np.full(limb_ends[-1], LIMB_MASK)
        carries = np.zeros(limb_ends[-1] + 1, np.uint64)
        # The view into this buffer shifts left by one per step, which passes each symbol to the next higher limb.
        symbol_buffer = np.full(steps[0] + limb_ends[-1], pad_symbol)
        for step, num_active in enumerate(
            np.searchsorted(-steps, -np.arange(steps[0])).tolist()
        ):
            num_limbs = limb_ends[num_active - 1]
            first_limbs = limb_starts[:num_active]
            active_state = state[:num_limbs]
            symbol_view = symbol_buffer[steps[0] - step :][:num_limbs]
            next_symbols = self.symbols.take(
                window_starts[:num_active] + step, mode="clip"
            )
            symbol_view[first_limbs], carries[first_limbs] = (
                np.where(step < width[:num_active], next_symbols, pad_symbol),
                0,
            )
            match_bits = masks.take(row_offsets[:num_limbs] + symbol_view)
            match_bits &= active_state
            sums = active_state + match_bits
            sums += carries[:num_limbs]
            np.right_shift(sums, LIMB_BITS, out=carries[1 : num_limbs + 1])
            sums &= LIMB_MASK
            active_state ^= match_bits
            active_state |= sums
        return np.add.reduceat(
            LIMB_BITS - np.bitwise_count(state).astype(np.int64), limb_starts
        )

    def _wave_masks(self, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat table of symbol position masks for all limbs of each text, and each pair's limb row offsets."""
        text_ids, pair_to_text = np.unique(short, return_inverse=True)
        limb_counts = _count_limbs(self.lengths[text_ids])
        num_cols = self.alphabet_size + 1
        first_row, (text_index, position) = np.cumsum(
            limb_counts
        ) - limb_counts, _get_ragged_indices(self.lengths[text_ids])
        limb, bit = np.divmod(position, LIMB_BITS)
        masks = np.zeros(limb_counts.sum() * num_cols, np.uint64)
        flat_indices = (first_row[text_index] + limb) * num_cols + self.symbols[
            self.starts[text_ids][text_index] + position
        ]
        np.add.at(masks, flat_indices, np.uint64(1) << bit.astype(np.uint64))
        pair, limb = _get_ragged_indices(limb_counts[pair_to_text])
        return masks, (first_row[pair_to_text[pair]] + limb) * num_cols
