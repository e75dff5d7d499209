"""Recompression of word sequences, used to select a high-level anchor symbol for each sliding window.

Two kinds of round alternate. Run compression replaces every run of equal symbols with a new symbol. Pair
compression partitions the alphabet into left and right symbols and replaces every left-right pair. A new symbol's
name is a hash of the symbols it replaces, and one bit of the name decides whether it is left or right. Names are
therefore consistent across tasks without a shared dictionary, and Spark can run all rounds in a single stage.

Each symbol tracks its context: the span of words that the rounds read to produce it. The same words always
produce the same symbol, so identical windows contain the same interior symbols and select the same anchor.
"""

from typing import NamedTuple

import numpy as np

from siftwork.llm.arrays import splitmix64, find_run_starts

OUT_OF_BOUNDS = 1 << 40
INDEX_BITS, LEVEL_SHIFT = 32, 56
TIE_BREAK_MASK = (1 << LEVEL_SHIFT) - (1 << INDEX_BITS)


class SymbolSequence(NamedTuple):
    """A sequence of symbols, each with its context as the word range [`low`, `high`)."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def low_with_previous(self, indices: np.ndarray) -> np.ndarray:
        return np.append(-OUT_OF_BOUNDS, self.low)[indices]

    def high_with_next(self, indices: np.ndarray) -> np.ndarray:
        return np.append(self.high, OUT_OF_BOUNDS)[indices + 1]


def compress_runs(symbols: SymbolSequence) -> tuple[SymbolSequence, np.ndarray]:
    """Collapse runs of equal symbols, returning the compressed sequence and a mask of its new symbols.

    A run's boundaries depend on both of its neighbours, so its context includes them.
    """
    run_starts = find_run_starts(symbols.names)
    lengths = np.diff(run_starts, append=len(symbols.names))
    names = symbols.names[run_starts]
    is_run = lengths > 1
    names[is_run] = splitmix64(names[is_run], lengths[is_run])
    return (
        SymbolSequence(
            names,
            symbols.low_with_previous(run_starts),
            symbols.high_with_next(run_starts + lengths - 1),
        ),
        is_run,
    )


def compress_pairs(
    symbols: SymbolSequence, bit: int
) -> tuple[SymbolSequence, np.ndarray]:
    """Merge left-right pairs, returning the compressed sequence and a mask of its new symbols.

    A left symbol's context extends to the next symbol, and a right symbol's to the previous one.
    """
    is_left = (symbols.names >> bit) & 1 == 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    kept_idx = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    names = symbols.names[kept_idx]
    is_pair = is_pair_start[kept_idx]
    names[is_pair] = splitmix64(
        splitmix64(names[is_pair], 1) + symbols.names[kept_idx[is_pair] + 1], 1
    )
    low = np.where(
        is_left[kept_idx], symbols.low[kept_idx], symbols.low_with_previous(kept_idx)
    )
    return (
        SymbolSequence(
            names,
            low,
            np.where(
                is_left[kept_idx],
                symbols.high_with_next(kept_idx),
                symbols.high[kept_idx],
            ),
        ),
        is_pair,
    )


def _find_candidate_anchors(
    word_hashes: np.ndarray, window: int
) -> list[SymbolSequence]:
    """Return candidate anchors by level: first the words, then each round's new symbols with a short enough context.

    Pairs are common, so only those that fit in half a window are kept; each of these can anchor many windows.
    """

    def filter_candidates(
        symbols: SymbolSequence, is_new: np.ndarray, max_context: int
    ) -> SymbolSequence:
        indices = np.flatnonzero(is_new & (symbols.high - symbols.low <= max_context))
        return SymbolSequence(*(field[indices] for field in symbols))

    symbols = SymbolSequence(
        word_hashes, np.arange(len(word_hashes)), np.arange(1, len(word_hashes) + 1)
    )
    levels = [symbols]
    for bit in range(max(1, window.bit_length() - 2)):
        symbols, is_new = compress_runs(symbols)
        levels.append(filter_candidates(symbols, is_new, window))
        symbols, is_new = compress_pairs(symbols, bit)
        levels.append(filter_candidates(symbols, is_new, window // 2))
    return levels


def _max_covering_priority(
    starts: np.ndarray, ends: np.ndarray, priority: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each of `size` positions, the highest priority among the intervals that cover it."""
    # Reverse sparse table: cover each interval with two power-of-two blocks, then push each maximum down to its halves.
    exponent = np.frexp(ends - starts)[1].astype(np.int64) - 1
    blocks = np.zeros((exponent.max() + 1, size), np.int64)
    np.maximum.at(blocks.reshape(-1), exponent * size + starts, priority)
    np.maximum.at(
        blocks.reshape(-1), exponent * size + ends - (1 << exponent), priority
    )
    for level in range(len(blocks) - 1, 0, -1):
        child_blocks = blocks[level - 1]
        child_length = 1 << (level - 1)
        np.maximum(child_blocks, blocks[level], out=child_blocks)
        np.maximum(
            child_blocks[child_length:],
            blocks[level, :-child_length],
            out=child_blocks[child_length:],
        )
    return blocks[0]


def select_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[SymbolSequence, np.ndarray]:
    """Return the candidate symbols and, for each window position, the index of its anchor among them.

    The anchor is the highest-level symbol whose context lies inside the window. Ties are broken by name, then
    by position. `word_hashes` must contain at least `window` elements.
    """
    levels = _find_candidate_anchors(word_hashes, window)
    symbols = SymbolSequence(*map(np.concatenate, zip(*levels)))
    level = np.repeat(
        np.arange(len(levels)), [len(candidates.names) for candidates in levels]
    )
    priority = (
        level << LEVEL_SHIFT
        | symbols.names.view(np.int64) & TIE_BREAK_MASK
        | np.arange(len(level))
    )
    n_windows = len(word_hashes) - window + 1
    starts = np.maximum(symbols.high - window, 0)
    ends = np.minimum(symbols.low + 1, n_windows)
    return (
        symbols,
        _max_covering_priority(starts, ends, priority, n_windows)
        & (1 << INDEX_BITS) - 1,
    )
