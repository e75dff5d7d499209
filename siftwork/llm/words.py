"""Tokenization of text batches, and 64-bit hashing of words and word sequences."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from siftwork.llm.arrays import (
    SPLITMIX_GAMMA,
    splitmix64,
    flatten_string_array,
    mix64,
    counts_to_offsets,
    get_ragged_indices,
    build_string_array,
)

CHUNK_BYTES = 8
CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(CHUNK_BYTES + 1)], np.uint64
)
ASCII_SEPARATORS = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, Kana, and the blocks of Han characters.
UNSPACED_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
UNSPACED_SCRIPTS = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_RANGES
)


def white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes (0x09 to 0x0D and 0x20)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def space_and_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of non-alphanumeric ASCII and the punctuation ranges U+0080-00BF, U+2000-203F, U+3000-303F."""
    mask = ASCII_SEPARATORS[data]
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    mask[two_byte_starts[:, None] + np.arange(2)] = True
    mask[three_byte_starts[:, None] + np.arange(3)] = True
    return mask


def hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span of `data`. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            mix64(
                chunk_view[offsets] & CHUNK_MASKS[np.minimum(remaining, CHUNK_BYTES)]
            ),
            remaining,
        )

    hashes = hash_chunks(starts, sizes)
    span_idx, chunk_idx = get_ragged_indices((sizes - 1) // CHUNK_BYTES)
    chunk_offsets = (chunk_idx + 1) * CHUNK_BYTES
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(starts[span_idx] + chunk_offsets, sizes[span_idx] - chunk_offsets),
    )
    return mix64(hashes)


class TokenizedTexts:
    """The words of a batch of texts as one flat sequence; text `i` spans `offsets[i]` up to `offsets[i + 1]`."""

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = white_space,
    ):
        self._data, text_offsets = flatten_string_array(texts)
        self._inside = ~is_separator(self._data)
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.sizes = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self._starts
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.sizes)

    def spelled(self) -> pa.StringArray:
        return build_string_array(
            self._data[self._inside], counts_to_offsets(self.sizes)
        )

    def hashes(self) -> np.ndarray:
        return hash_bytes(self._data, self._starts, self.sizes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each `width`-word shingle. Shorter texts yield one, empty texts none."""
        text_idx, positions = get_ragged_indices(
            np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        )
        starts = self.offsets[text_idx] + positions
        return text_idx, SpanHasher(self.hashes()).of(
            starts, starts + np.minimum(self.counts, width)[text_idx]
        )


class SpanHasher:
    """Polynomial hash of any span of a sequence in constant time. Equal spans hash equally regardless of position."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), SPLITMIX_GAMMA, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values), pow(SPLITMIX_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
