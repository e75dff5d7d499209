"""Distributed training of word vectors without collecting the vocabulary on a single node.

Texts are partitioned into blocks of bounded size, and vectors are stored in a partitioned table. In each step, a join
sends every block the vectors for its words, the block returns one update per word, and Spark sums the updates. A
frequent word therefore costs one row per block, however often it occurs.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.functions.matrices import lengths
from siftwork.sizing import compute_num_tasks
from siftwork.sources.workspace import Scratch

MIN_BLOCK_WORDS = 10_000
MAX_BLOCK_WORDS = 1_000_000
MAX_WORDS_PER_SLICE = 5_000


class TextBlocks:
    """Texts with a unique `key` and an array of word `ids`, hashed into blocks within each of a few numbered `part`s.

    Every block also receives the `shared` ids, which identify model parameters other than word vectors.
    """

    def __init__(
        self, texts: DataFrame, key: Sequence[str], shared: Column, scratch: Scratch
    ):
        materialized = scratch.save(texts)
        part_sizes = (
            materialized.groupBy("part").agg(F.sum(F.size("ids") + 1)).collect()
        )
        max_part_size = max((n_words for _, n_words in part_sizes), default=0)
        self._count = compute_num_tasks(
            texts.sparkSession, max_part_size, MIN_BLOCK_WORDS, MAX_BLOCK_WORDS
        )
        bucketed = materialized.withColumn(
            "block",
            F.pmod(F.xxhash64(*map(named, key)), F.lit(self._count)).cast("int"),
        )
        ids = F.explode(F.array_distinct("ids")).alias("id")
        shared_ids = (
            bucketed.select("part", "block").distinct().select("*", F.explode(shared))
        )
        self._needs = scratch.save(
            bucketed.select("part", "block", ids).distinct().union(shared_ids)
        )
        self._texts = scratch.cache(bucketed.repartitionById(self._count, "block"))

    def ids(self) -> DataFrame:
        return self._needs.select("id").distinct()

    def map(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        part: int | None = None,
    ) -> DataFrame:
        """Apply `func` to each block's texts and the `id` and `vector` rows they need, for one `part` or all parts."""
        part_filter = F.lit(True) if part is None else F.col("part") == part
        block_vectors = self._needs.where(part_filter).join(
            vectors.select("id", "vector").hint("merge"), "id"
        )
        vectors_by_block = block_vectors.repartitionById(self._count, "block").groupBy(
            "block"
        )
        texts_by_block = self._texts.where(part_filter).groupBy("block")
        return texts_by_block.cogroup(vectors_by_block).applyInArrow(
            lambda left, right: func(left, right), schema
        )


def iter_text_slices(
    texts: pa.Table, vectors: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split a block into slices of whole texts, yielding the row slice, text lengths and each word's `vectors` row."""
    sizes = lengths(texts["ids"])
    vector_rows = pc.index_in(pc.list_flatten(texts["ids"]), vectors["id"]).to_numpy()
    offsets = np.append(0, sizes.cumsum())
    _, slice_starts = np.unique(
        (offsets[:-1] + np.arange(len(sizes))) // MAX_WORDS_PER_SLICE, return_index=True
    )
    for start, end in pairwise([*slice_starts, len(sizes)]):
        yield slice(start, end), sizes[start:end], vector_rows[
            offsets[start] : offsets[end]
        ]
