"""Lexicon-based text features: sentiment, word list counts, part-of-speech counts and stop word removal."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.functions.numbers import finite, ratio_or_zero
from siftwork.functions.stemming import stemmed_text
from siftwork.functions.strings import tokens, remove_punctuation, words
from siftwork.operators.joins import salted_join
from siftwork.operators.pooling import VectorTable
from siftwork.operators.reshaping import build_column_name_map
from siftwork.sizing import fits_broadcast
from siftwork.sources.workspace import checkpoint

NEGATIONS = ("not", "no", "never")
NEGATION_FACTOR = -0.5
STOP_SET_GROWTH = 16
WORD_LISTS = ("us", "gb", "english", "stop", "positive", "negative")
WORD_LIST_COUNT_COLUMNS = (
    "n_us",
    "n_gb",
    "n_non_english",
    "n_stop",
    "n_positive",
    "n_negative",
)


def get_stop_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.array_contains("word_lists", "stop")).select("word")


class SentimentScorer:
    """Scores text by the mean polarity and subjectivity of its opinion words.

    A negation multiplies the polarity of the next word by `NEGATION_FACTOR`, inverting and weakening it.
    """

    def __init__(self, lexicon: DataFrame):
        scores = [finite("polarity"), finite("subjectivity")]
        opinion_words_df = lexicon.where(scores[0].isNotNull() & scores[1].isNotNull())
        self._opinions = VectorTable(
            opinion_words_df.select("word", F.array(*scores).alias("vector")), 2
        )

    def apply(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `sentiment` and `subjectivity`; both are 0 for a text without opinion words."""
        next_word_weights = F.transform(
            "_words",
            lambda word: F.when(word.isin(*NEGATIONS), NEGATION_FACTOR).otherwise(1.0),
        )
        word_weights = F.slice(
            F.array_prepend(next_word_weights, 1.0), 1, F.size("_words")
        )
        pooled_df = self._opinions.pool(
            df.withColumn("_words", words(text_col)), "_words", "_opinion", word_weights
        )
        opinion = F.col("_opinion")
        mean_scores = {
            "sentiment": ratio_or_zero(opinion["weighted"][0], opinion["n"]),
            "subjectivity": ratio_or_zero(opinion["total"][1], opinion["n"]),
        }
        return pooled_df.withColumns(mean_scores).drop("_words", "_opinion")


def with_word_list_counts(
    df: DataFrame, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Add `WORD_LIST_COUNT_COLUMNS`, counting occurrences for the spelling lists and distinct words for the others.

    Opinion words are matched after removing punctuation, so `can't` and `cant` count as the same word.
    """
    membership = F.array(
        *[F.array_contains("word_lists", name).eqNullSafe(True) for name in WORD_LISTS]
    )
    membership_table = VectorTable(
        lexicon.select("word", membership.alias("vector")), len(WORD_LISTS)
    )
    token_arrays = {
        "_all": F.col("_words"),
        "_distinct": F.array_distinct("_words"),
        "_bare": F.array_distinct(tokens(remove_punctuation(text_col))),
    }
    df = df.withColumn("_words", words(text_col))
    for name, token_array in token_arrays.items():
        df = membership_table.pool(df, token_array, name)

    def count_matches(pooled_col: str, word_list: str):
        return F.col(pooled_col)["total"][WORD_LISTS.index(word_list)].cast("int")

    counts = (
        count_matches("_all", "us"),
        count_matches("_all", "gb"),
        F.size("_words") - count_matches("_all", "english"),
        count_matches("_distinct", "stop"),
        count_matches("_bare", "positive"),
        count_matches("_bare", "negative"),
    )
    return df.withColumns(dict(zip(WORD_LIST_COUNT_COLUMNS, counts))).drop(
        "_words", *token_arrays
    )


def get_pos_tag_columns(
    lexicon: DataFrame, reserved_names: Sequence[str] = ()
) -> dict[str, str]:
    """Map the lexicon's part-of-speech tags, in order, to their column names in a wide table."""
    return build_column_name_map(lexicon.select("pos_tag"), reserved_names)


def with_tag_counts(
    df: DataFrame, text_col: str, lexicon: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Add `tag_counts`, an array with the number of word occurrences for each of `tags`."""
    if not tags:
        return df.withColumn("tag_counts", F.array().cast("array<int>"))
    one_hot = F.transform(F.lit(list(tags)), lambda tag: tag == F.col("pos_tag"))
    tag_table = VectorTable(
        lexicon.dropna(subset="pos_tag").select("word", one_hot.alias("vector")),
        len(tags),
    )
    pooled_df = tag_table.pool(df, words(text_col), "tag_counts")
    return pooled_df.withColumn(
        "tag_counts", F.col("tag_counts.total").cast("array<int>")
    )


def _remove_stop_words(
    df: DataFrame, columns: Mapping[str, str], stop_words_df: DataFrame
) -> DataFrame:
    """Remove stop words from token arrays. `columns` maps each output column to its input column.

    Uses `StopWordsRemover` if the stop words are small enough to broadcast, and a join otherwise.
    """
    if fits_broadcast(stop_words_df, STOP_SET_GROWTH):
        remover = StopWordsRemover(
            inputCols=[*columns.values()], outputCols=[*columns], caseSensitive=True
        )
        return remover.setStopWords(
            [row.word for row in stop_words_df.collect()]
        ).transform(df)
    indexed_df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
    words_df = indexed_df.select(
        "_row", F.explode(F.array_distinct(F.concat(*columns.values()))).alias("word")
    )
    matches_df = (
        salted_join(words_df, stop_words_df, ["word"], "inner")
        .groupBy("_row")
        .agg(F.collect_set("word").alias("_stops"))
    )
    row_stop_words = F.coalesce("_stops", F.array())
    filtered_tokens = {
        name: F.filter(input_col, lambda word: ~F.array_contains(row_stop_words, word))
        for name, input_col in columns.items()
    }
    return (
        indexed_df.join(matches_df, "_row", "left")
        .withColumns(filtered_tokens)
        .drop("_row", "_stops")
    )


def with_stems(
    df: DataFrame, columns: Mapping[str, str], lexicon: DataFrame
) -> DataFrame:
    """Add lowercased, stemmed text with stop words removed. `columns` maps each output column to its input column."""
    token_cols, filtered_cols = (
        [f"_{stage}_{name}" for name in columns] for stage in ("every", "kept")
    )
    tokenized_df = df.withColumns(dict(zip(token_cols, map(words, columns.values()))))
    filtered_df = _remove_stop_words(
        tokenized_df, dict(zip(filtered_cols, token_cols)), get_stop_words(lexicon)
    )
    return filtered_df.withColumns(
        dict(zip(columns, map(stemmed_text, filtered_cols)))
    ).drop(*token_cols, *filtered_cols)
