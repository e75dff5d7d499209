"""Readers for pretrained word vectors in text format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import with_columns_evaluated_once
from siftwork.functions.numbers import parse_number
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.delimited import Paths, read_lines

LEXICON_VECTOR_SIZE = 40


def parse_word_vectors(df: DataFrame, vector_size: int) -> DataFrame:
    """Return `word` and `vector` for the rows whose `vector_text` holds exactly `vector_size` finite numbers."""
    components = F.transform(
        F.array_remove(F.split("vector_text", " "), ""),
        lambda token: parse_number(token),
    )
    parsed_df = with_columns_evaluated_once(
        repartition_for_parallelism(df.select("word", "vector_text")), vector=components
    )
    is_valid = (F.array_size("vector") == vector_size) & F.forall(
        "vector", lambda x: x.isNotNull()
    )
    return parsed_df.where(is_valid).select("word", "vector")


def read_word_vectors(spark: SparkSession, paths: Paths, vector_size: int) -> DataFrame:
    """Read lines of `word v1 ... vn`, one per word, skipping those without exactly `vector_size` numbers."""
    parts = F.split("raw_line", " ", 2)
    entries_df = read_lines(spark, paths).select(
        parts[0].alias("word"), F.get(parts, 1).alias("vector_text")
    )
    return parse_word_vectors(entries_df, vector_size)
