"""Feature extraction for labelled texts, as standalone jobs and as combined model input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.functions.lists import divide_by_scalar, l2_normalize
from siftwork.functions.strings import words
from siftwork.functions.vectors import with_dense_vector, get_vector_size
from siftwork.operators import text
from siftwork.operators.embeddings import (
    WORD_VECTOR_SIZE,
    train_word_vectors,
    with_latent_components,
)
from siftwork.operators.lexicon import (
    WORD_LIST_COUNT_COLUMNS,
    get_stop_words,
    with_tag_counts,
    with_word_list_counts,
)
from siftwork.operators.pooling import VectorTable
from siftwork.operators.reshaping import (
    iter_column_groups,
    expand_array,
    iter_wide_tables,
)
from siftwork.operators.subwords import fit_ngram_vectors, with_subword_vectors
from siftwork.operators.tagging import tag_parts_of_speech
from siftwork.session import run_concurrently
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.tables import read_table
from siftwork.sources.word_vectors import (
    LEXICON_VECTOR_SIZE,
    parse_word_vectors,
    read_word_vectors,
)
from siftwork.sources.workspace import Workspace, checkpoint

COMMON_FEATURES = (
    *text.STYLE_FEATURES,
    *WORD_LIST_COUNT_COLUMNS,
    "mean_vector",
    "tfidf",
)


def read_texts(
    spark: SparkSession, data_dir: str, corpus: str | None = None
) -> DataFrame:
    texts = read_table(spark, data_dir, "labelled_texts")
    return repartition_for_parallelism(
        texts if corpus is None else texts.where(F.col("corpus") == corpus)
    )


def with_common_features(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the `COMMON_FEATURES`. Word vectors and TF-IDF weights are fitted on `texts` without using labels."""
    vectors, term_features = run_concurrently(
        texts.sparkSession,
        lambda: VectorTable(train_word_vectors(texts, words("body")), WORD_VECTOR_SIZE),
        lambda: with_word_list_counts(
            text.with_tfidf(texts, ["text_id"], "body"), "body", lexicon
        ),
    )
    pooled = with_dense_vector(
        vectors.mean(term_features, words("body"), "mean_vector"),
        "mean_vector",
        WORD_VECTOR_SIZE,
    )
    return text.with_style_features(pooled, "body").fillna(0.0, "words_per_sentence")


def text_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bag-of-words counts per text, excluding stop words and each corpus's least and most frequent terms."""
    stop_words = get_stop_words(read_table(spark, data_dir, "lexicon"))
    return text.count_terms(
        read_texts(spark, data_dir), ["text_id"], "body", stop_words, by=["corpus"]
    )


def text_tfidf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute length-normalised TF-IDF weights for terms in at least 1% of a corpus's texts and write `tfidf`."""
    weights = text.tfidf(
        read_texts(spark, data_dir), ["text_id"], "body", by=["corpus"]
    )
    return Workspace(spark, out_dir).save("tfidf", weights)


def passage_lsa(spark: SparkSession, data_dir: str, dimensions: int = 20) -> DataFrame:
    """Reduce the passages' TF-IDF matrix to `dimensions` latent components with truncated SVD."""
    passages = read_texts(spark, data_dir, "passage").select("text_id", "body")
    matrix = checkpoint(text.with_tfidf(passages, ["text_id"], "body").drop("body"))
    num_features = get_vector_size(matrix, "tfidf")
    return with_latent_components(
        matrix, F.unwrap_udt("tfidf"), num_features, dimensions, "components"
    ).drop("tfidf")


def text_word_vectors(
    spark: SparkSession, data_dir: str, size: int = WORD_VECTOR_SIZE
) -> DataFrame:
    """Train word vectors on all texts, using a context window of three words on each side."""
    return train_word_vectors(read_texts(spark, data_dir), words("body"), size)


def text_subword_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = WORD_VECTOR_SIZE,
    min_count: int = 5,
) -> DataFrame:
    """Train subword n-gram vectors and use them to embed every word in the texts and forum comments.

    Fits on words that occur at least `min_count` times in the texts, with a context window of five; `n` is 0 for words
    absent from the texts. Persists `piece_vectors`, so runs with the same `out_dir` embed new words without retraining.
    """
    texts = read_texts(spark, data_dir)
    comments = repartition_for_parallelism(
        read_table(spark, data_dir, "forum_comments")
    )

    def train_ngram_vectors() -> DataFrame:
        word_vectors = train_word_vectors(texts, words("body"), size, window=5)
        return fit_ngram_vectors(word_vectors.where(F.col("n") >= min_count), size)

    word = F.explode(words("body")).alias("word")
    occurrences = texts.select(word, F.lit(1).alias("n")).union(
        comments.select(word, F.lit(0))
    )
    ngram_vectors = Workspace(spark, out_dir).keep("piece_vectors", train_ngram_vectors)
    return with_subword_vectors(
        occurrences.groupBy("word").agg(F.sum("n").alias("n")), ngram_vectors, size
    )


def pool_text_vectors(
    spark: SparkSession,
    data_dir: str,
    vectors_path: str,
    size: int = LEXICON_VECTOR_SIZE,
) -> DataFrame:
    """Load word vectors from a text file and pool them per text into a mean and an L2-normalised sum."""
    vectors = VectorTable(read_word_vectors(spark, vectors_path, size), size)
    known_word_count = F.col("pooled.n")
    vector_sum = F.col("pooled.total")
    return vectors.pool(read_texts(spark, data_dir), words("body"), "pooled").select(
        "text_id",
        known_word_count.alias("n_known"),
        divide_by_scalar(vector_sum, known_word_count).alias("mean_vector"),
        l2_normalize(vector_sum).alias("unit_vector"),
    )


def text_token_sequences(
    spark: SparkSession, data_dir: str, length: int = 150
) -> DataFrame:
    """Encode discussion comments as fixed-length, left-padded sequences of word ids."""
    comments = read_texts(spark, data_dir, "talk")
    return text.encode_sequences(
        comments, "text_id", "body", checkpoint(text.word_ids(comments, "body")), length
    )


def text_embedding_matrix(
    spark: SparkSession, data_dir: str, noise: float = 0.0
) -> DataFrame:
    """Build a sequence model's embedding matrix by aligning lexicon vectors with the discussion comments' word ids."""
    vectors = parse_word_vectors(
        read_table(spark, data_dir, "lexicon"), LEXICON_VECTOR_SIZE
    )
    vocabulary = text.word_ids(read_texts(spark, data_dir, "talk"), "body")
    return text.align_embeddings(vocabulary, vectors, LEXICON_VECTOR_SIZE, noise)


def text_style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute style features for each text: punctuation variety and mean sentence length."""
    return text.with_style_features(read_texts(spark, data_dir), "body").select(
        "text_id", *text.STYLE_FEATURES
    )


def text_word_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's matches in the spelling, stop word and opinion lists, and its out-of-vocabulary words."""
    word_counts = with_word_list_counts(
        read_texts(spark, data_dir), "body", read_table(spark, data_dir, "lexicon")
    )
    return word_counts.select("text_id", *WORD_LIST_COUNT_COLUMNS)


def text_tag_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count part-of-speech tags per text, write `tag_counts` with a column per tag and return it in long format."""
    workspace = Workspace(spark, out_dir)
    lexicon = read_table(spark, data_dir, "lexicon")

    def count_tags(group_columns: dict[str, str]) -> DataFrame:
        tag_counts = with_tag_counts(
            read_texts(spark, data_dir), "body", lexicon, list(group_columns)
        )
        return tag_counts.select(
            "text_id", *expand_array(F.col("tag_counts"), list(group_columns.values()))
        )

    column_groups = list(
        iter_column_groups(lexicon.select("pos_tag"), taken=["text_id"])
    )
    workspace.save_wide("tag_counts", map(count_tags, column_groups))
    tag_columns = {
        tag: column_name
        for group in column_groups
        for tag, column_name in group.items()
    }
    counts_by_tag = F.map_from_arrays(
        F.lit(list(tag_columns)), F.array(*map(named, tag_columns.values()))
    ).cast("map<string, int>")
    return workspace.load("tag_counts").select(
        "text_id", F.explode(counts_by_tag).alias("pos_tag", "n")
    )


def text_context_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag every word with its part of speech, inferring tags for out-of-vocabulary words from context and suffixes.

    Writes `tag_counts` with a column per tag.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    tagged = checkpoint(
        tag_parts_of_speech(read_texts(spark, data_dir), "text_id", "body", lexicon)
    )

    def count_tags(tag_names: Column) -> Column:
        return F.transform(
            tag_names, lambda tag: F.size("tags") - F.size(F.array_remove("tags", tag))
        )

    wide_tables = iter_wide_tables(
        tagged, ["text_id"], lexicon.select("pos_tag"), count_tags
    )
    Workspace(spark, out_dir).save_wide("tag_counts", wide_tables)
    return tagged
