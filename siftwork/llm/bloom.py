"""A size-bounded Bloom filter, built with Spark and queried with NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.llm.arrays import splitmix64

NUM_PROBES = 8
KEYS_PER_WORD = 2
COLLECTED_BYTES_PER_WORD = 16


def _probe(
    keys: np.ndarray, probe_idx: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for the given probe."""
    hashes = splitmix64(keys, probe_idx)
    return hashes.view(np.int64) & (n_words - 1), (np.uint64(1) << (hashes >> 58)).view(
        np.int64
    )


class BloomFilter:
    """Bloom filter over a materialised DataFrame with a single long column.

    The false positive rate is about six per million, and rises once `max_bytes` caps the filter size.
    """

    def __init__(self, keys_df: DataFrame, max_bytes: int):
        target_words = keys_df.count() // KEYS_PER_WORD
        max_words = max_bytes // COLLECTED_BYTES_PER_WORD // 2
        n_words = 1 << min(target_words, max_words).bit_length()

        def compute_bit_masks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for probe_idx in range(NUM_PROBES):
                    word_idx, bit_mask = _probe(
                        batch[0].to_numpy().view(np.uint64), probe_idx, n_words
                    )
                    yield pa.record_batch({"word": word_idx, "bit": bit_mask})

        nonzero_words = (
            keys_df.mapInArrow(compute_bit_masks, "word long, bit long")
            .groupBy("word")
            .agg(F.bit_or("bit"))
            .toArrow()
        )
        self._words = np.zeros(n_words, np.int64)
        self._words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `keys` that the filter might contain."""
        indices = np.arange(len(keys))
        for probe_idx in range(NUM_PROBES):
            word_idx, bit_mask = _probe(keys[indices], probe_idx, len(self._words))
            indices = indices[(self._words[word_idx] & bit_mask) != 0]
        return indices
