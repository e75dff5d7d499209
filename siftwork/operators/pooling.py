"""Sum pooling of word vectors over the words in each row.

Embeddings, sentiment scores, word lists and tag counts all use this operation with different lookup tables.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.functions.lists import divide_by_scalar
from siftwork.functions.matrices import matrix_to_list_array
from siftwork.operators.joins import salted_join
from siftwork.sizing import get_broadcast_limit, fits_broadcast, estimate_row_bytes
from siftwork.sources.workspace import checkpoint

SUM_FIELDS = ("total", "weighted")


def _pool_batch(
    vocabulary: pa.Array,
    vectors_by_dim: np.ndarray,
    words: pa.Array,
    *weights: pa.Array,
) -> pa.Array:
    vocab_idx = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
    in_vocab = vocab_idx >= 0
    row_idx = np.repeat(
        np.arange(len(words)), words.value_lengths().fill_null(0).to_numpy()
    )[in_vocab]
    vocab_idx = vocab_idx[in_vocab]
    factors = [
        1.0,
        *(
            weight_array.flatten().to_numpy(zero_copy_only=False)[in_vocab]
            for weight_array in weights
        ),
    ]
    sums = [
        np.column_stack(
            [
                np.bincount(row_idx, values[vocab_idx] * factor, len(words))
                for values in vectors_by_dim
            ]
        )
        for factor in factors
    ]
    counts = pa.array(np.bincount(row_idx, minlength=len(words)), pa.int32())
    fields = [counts, *(matrix_to_list_array(matrix.astype(float)) for matrix in sums)]
    return pa.StructArray.from_arrays(fields, ["n", *SUM_FIELDS[: len(sums)]])


def _pool_with_broadcast(
    broadcast_table: Broadcast, array_cols: list[Column]
) -> Column:
    @F.arrow_udf(
        ", ".join(
            [
                "n int",
                *(f"{name} array<double>" for name in SUM_FIELDS[: len(array_cols)]),
            ]
        )
    )
    def pool_words(*batches: pa.Array) -> pa.Array:
        return _pool_batch(*broadcast_table.value, *batches)

    return pool_words(*array_cols)


class VectorTable:
    """A lookup table that maps each unique `word` to a `vector` of `size` doubles.

    If the table's measured size fits the broadcast limit, each task pools its rows in Arrow batches without
    exploding or shuffling any text. Otherwise, only the most frequent words, which account for most of any
    text, are broadcast, and occurrences of the remaining words are looked up with a join.
    """

    def __init__(self, table: DataFrame, size: int):
        self.size = size
        self.table = checkpoint(
            table.select("word", F.col("vector").cast("array<double>"))
        )
        self._whole = (
            self._broadcast(self.table) if fits_broadcast(self.table) else None
        )

    def pool(
        self,
        df: DataFrame,
        words: ColumnOrName,
        output_col: str,
        weights: ColumnOrName | None = None,
    ) -> DataFrame:
        """Add a struct with `n`, the count of in-vocabulary tokens, and `total`, the sum of their vectors.

        If `weights` (an array of doubles aligned with `words`) is given, the struct also includes the `weighted` sum.
        """
        array_cols = [named(words), *([] if weights is None else [named(weights)])]
        if self._whole is None:
            return self._pool_in_two_parts(df, array_cols, output_col)
        return df.withColumn(output_col, _pool_with_broadcast(self._whole, array_cols))

    def mean(self, df: DataFrame, words: ColumnOrName, output_col: str) -> DataFrame:
        """Add the mean vector of the in-vocabulary words, or a zero vector if there are none."""
        pooled = named(output_col)
        return self.pool(df, words, output_col).withColumn(
            output_col, divide_by_scalar(pooled["total"], pooled["n"])
        )

    def _broadcast(self, vectors_df: DataFrame) -> Broadcast:
        arrow_table = vectors_df.toArrow()
        vectors_by_dim = (
            arrow_table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.size)
            .T.copy()
        )
        return vectors_df.sparkSession.sparkContext.broadcast(
            (arrow_table["word"].combine_chunks(), vectors_by_dim)
        )

    def _frequent_part(self, tokens_df: DataFrame) -> DataFrame:
        """Return entries for the most frequent words, taking whole log2 frequency buckets up to the broadcast limit."""
        word_buckets = tokens_df.groupBy("word").agg(
            F.floor(F.log2(F.count("*"))).alias("band")
        )
        bucketed_df = checkpoint(self.table.join(word_buckets, "word"))
        sizes = sorted(
            bucketed_df.groupBy("band")
            .agg(F.sum(estimate_row_bytes(self.table)))
            .collect(),
            reverse=True,
        )
        limit = get_broadcast_limit(bucketed_df.sparkSession)
        top_buckets = [
            bucket
            for (bucket, _), total_bytes in zip(
                sizes, accumulate(size for _, size in sizes)
            )
            if total_bytes <= limit
        ]
        return bucketed_df.where(F.col("band").isin(top_buckets)).drop("band")

    def _pool_in_two_parts(
        self, df: DataFrame, array_cols: list[Column], output_col: str
    ) -> DataFrame:
        indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        zipped = F.arrays_zip(
            *[array.alias(name) for array, name in zip(array_cols, ("word", "weight"))]
        )
        tokens_df = indexed_df.select("_row", F.inline(zipped))
        frequent_vectors = self._frequent_part(tokens_df)

        factors = dict(zip(SUM_FIELDS[: len(array_cols)], ("1", "weight")))
        sums = [
            F.array(
                *[
                    F.expr(f"sum({factor} * vector[{index}])")
                    for index in range(self.size)
                ]
            ).alias(name)
            for name, factor in factors.items()
        ]
        rare_tokens_df = tokens_df.join(
            F.broadcast(frequent_vectors.select("word")), "word", "left_anti"
        )
        rare_sums_df = (
            salted_join(rare_tokens_df, self.table, ["word"], "inner")
            .groupBy("_row")
            .agg(F.struct(F.count("*").cast("int").alias("n"), *sums).alias("_rare"))
        )

        frequent_sums = named(output_col)
        rare_sums = F.col("_rare")
        combined_sums = F.struct(
            (frequent_sums["n"] + rare_sums["n"]).alias("n"),
            *[
                F.zip_with(
                    frequent_sums[name], rare_sums[name], lambda x, y: x + y
                ).alias(name)
                for name in factors
            ],
        )
        return (
            indexed_df.join(rare_sums_df, "_row", "left")
            .withColumn(
                output_col,
                _pool_with_broadcast(self._broadcast(frequent_vectors), array_cols),
            )
            .withColumn(
                output_col,
                F.when(rare_sums.isNull(), frequent_sums).otherwise(combined_sums),
            )
            .drop("_row", "_rare")
        )
