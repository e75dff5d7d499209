"""Character n-gram embeddings, so that rare, misspelt and out-of-vocabulary words also get a vector.

N-gram vectors are fitted so that their mean over a word approximates that word's context-trained embedding
(Zhao, Mudgal and Liang, 2018). They are stored in a regular DataFrame and stay distributed unless the table is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.functions.lists import divide_by_scalar, summed
from siftwork.operators.pooling import VectorTable
from siftwork.sources.workspace import checkpoint

NGRAM_LENGTHS = range(3, 7)


def char_ngrams(word: ColumnOrName) -> Column:
    """Return the n-grams of 3 to 6 code points of the word, after wrapping it in `<` and `>` boundary markers."""
    padded = F.concat(F.lit("<"), named(word), F.lit(">"))
    return F.concat(
        *[
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
            for n in NGRAM_LENGTHS
        ]
    )


def with_subword_vectors(
    df: DataFrame, ngram_vectors: DataFrame, dim: int, output_col: str = "vector"
) -> DataFrame:
    """Add the mean `vector` of each `word`'s n-grams found in `ngram_vectors`, or a zero vector if none is found."""
    return VectorTable(ngram_vectors.withColumnRenamed("piece", "word"), dim).mean(
        df, char_ngrams("word"), output_col
    )


def fit_ngram_vectors(
    word_vectors: DataFrame, dim: int, refinements: int = 1
) -> DataFrame:
    """Fit a `vector` for every n-gram (`piece`) of the given words.

    Each n-gram is initialised to the mean vector of the words that contain it. Each refinement adds the mean residual
    of those words, which moves the vectors towards the least-squares fit.
    """

    def average_by_ngram(words: DataFrame, output_col: str) -> DataFrame:
        exploded = words.select(F.explode(char_ngrams("word")).alias("piece"), "vector")
        return exploded.groupBy("piece").agg(
            divide_by_scalar(summed("vector", dim), F.count("*")).alias(output_col)
        )

    targets = checkpoint(word_vectors.select("word", "vector"))
    ngram_vectors = average_by_ngram(targets, "vector")
    for _ in range(refinements):
        ngram_vectors = checkpoint(ngram_vectors)
        fitted = with_subword_vectors(targets, ngram_vectors, dim, "reached")
        steps = average_by_ngram(
            fitted.withColumn(
                "vector", F.zip_with("vector", "reached", lambda x, y: x - y)
            ),
            "step",
        )
        updated_vector = F.zip_with("vector", "step", lambda x, step: x + step).alias(
            "vector"
        )
        ngram_vectors = ngram_vectors.join(steps, "piece").select(
            "piece", updated_vector
        )
    return ngram_vectors
