"""MinHash sketching for containment search: tokenisation, sketch parameters and per-block MinHash values."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftwork.llm.arrays import splitmix64
from siftwork.llm.words import UNSPACED_SCRIPTS, TokenizedTexts, space_and_punctuation

BOILERPLATE_ITEM_THRESHOLD = 8
MIN_SKETCH_PER_MISSING = 1.5


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenise into lowercase words without punctuation. In scripts without spaces, each character is a word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[{UNSPACED_SCRIPTS}]", r" \0 "
    )
    return TokenizedTexts(normalized, space_and_punctuation)


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Return one odd multiplier per hash function. Multiplying by an odd number permutes the 64-bit shingle hashes."""
    return splitmix64(np.zeros(count, np.uint64), np.arange(1, count + 1)) | 1


class Shape(NamedTuple):
    """Document sketch parameters for one partition of items: shingles per block and number of hash functions."""

    block: int
    n_hashes: int

    @classmethod
    def for_items(
        cls, min_shingles: int, min_containment: float, miss_rate: float
    ) -> "Shape":
        """Choose parameters for items with at least `min_shingles` shingles, matched at `min_containment` or above."""
        block_size = 1 << min_shingles.bit_length()
        jaccard = min_containment * min_shingles / (min_shingles + block_size - 1)
        return cls(block_size, math.ceil(math.log(miss_rate) / math.log1p(-jaccard)))


def iter_block_minhashes(
    shingles: np.ndarray, shapes: Sequence[Shape]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the shape index and per-block MinHash values for each hash function of each shape.

    `shapes` must be sorted by ascending block size.
    """
    padded = np.pad(shingles, (0, -len(shingles) % shapes[-1].block), "edge")
    for hash_idx, multiplier in enumerate(
        generate_hash_multipliers(max(shape.n_hashes for shape in shapes))
    ):
        minhashes, block_size = padded * multiplier, 1
        for shape_idx, shape in enumerate(shapes):
            if hash_idx < shape.n_hashes:
                while block_size < shape.block:
                    minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                    block_size = 2 * block_size
                yield shape_idx, minhashes
