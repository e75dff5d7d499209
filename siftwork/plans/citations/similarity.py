"""Fuzzy string and content similarity between papers, and citation prediction based on similarity alone."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.lists import total, l2_normalize
from siftwork.functions.similarity import fuzzy_scores
from siftwork.functions.strings import concat_fields, normalize_text, words
from siftwork.operators.best_pairs import find_top_pair_candidates, likely_floors
from siftwork.operators.joins import join_lookup, pair_with_earlier_records
from siftwork.operators.lexicon import with_stems
from siftwork.operators.ordering import with_running_totals
from siftwork.operators.pooling import VectorTable
from siftwork.operators.text import tfidf
from siftwork.plans.citations.pairs import PAIR_KEYS, build_labelled_pairs
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.delimited import read_csv
from siftwork.sources.tables import SCHEMAS, read_table
from siftwork.sources.word_vectors import LEXICON_VECTOR_SIZE, parse_word_vectors
from siftwork.sources.workspace import Workspace, checkpoint

TEXT_FIELDS = {
    "abstract": "abstract",
    "title": "article_title",
    "full_text": "full_text",
}
COMPARED_FIELDS = ("abstract", "article_title", "author_str", "full_text")
COMPARED_COLUMN_PAIRS = [(field, f"other_{field}") for field in COMPARED_FIELDS]
MIN_PROBES = 50


def read_stemmed_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the papers, replacing each of the `TEXT_FIELDS` with a `<field>_stems` column."""
    columns = {f"{field}_stems": column for field, column in TEXT_FIELDS.items()}
    papers = repartition_for_parallelism(read_table(spark, data_dir, "papers"))
    return with_stems(papers, columns, read_table(spark, data_dir, "lexicon")).drop(
        *TEXT_FIELDS.values()
    )


def format_list_literal(ids: str) -> Column:
    """Format an array of ids as a `ref_list` string, such as `['12', '34']`."""
    quoted = F.transform(ids, lambda pmid: F.format_string("'%d'", pmid))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")).alias(
        "ref_list"
    )


def paper_text_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise paper texts for matching: lower-case them, drop stop words and stem the rest."""
    return read_stemmed_papers(spark, data_dir).select(
        "pmid", *[f"{field}_stems" for field in TEXT_FIELDS]
    )


def title_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paper's title against every earlier title in its set with four fuzzy matching metrics."""
    titles = read_table(spark, data_dir, "papers").select(
        "pmid", "paper_set", "pub_date", normalize_text("article_title").alias("title")
    )
    scores = [
        score.alias(f"{metric}_score")
        for metric, score in fuzzy_scores("title", "other_title").items()
    ]
    return pair_with_earlier_records(titles, ["paper_set"], "pub_date").select(
        *PAIR_KEYS, *scores
    )


def citation_pair_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every labelled pair on its entire stemmed abstract, title and full text with four fuzzy matching metrics.

    Writes the scores, shared author count, date difference and label to the `pair_features` CSV.
    """
    scores = [
        score.alias(f"{field}_{metric}")
        for field in TEXT_FIELDS
        for metric, score in fuzzy_scores(
            f"{field}_stems", f"other_{field}_stems", exhaustive=False
        ).items()
    ]
    pairs = build_labelled_pairs(read_stemmed_papers(spark, data_dir))
    features = checkpoint(
        pairs.select(*PAIR_KEYS, "label", *scores, "shared_authors", "date_diff")
    )
    Workspace(spark, out_dir).export("pair_features", features)
    return features.drop("shared_authors", "date_diff")


def citation_cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of the TF-IDF vectors and of the mean word vectors for every labelled pair.

    Each paper's text is reduced to two unit vectors before pairing, so the pair join does not shuffle raw text.
    """
    papers = repartition_for_parallelism(
        read_table(spark, data_dir, "papers")
    ).withColumn("text", concat_fields(list(TEXT_FIELDS.values())))
    weight_map = F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias(
        "weights"
    )
    weights = tfidf(papers, ["pmid"], "text").groupBy("pmid").agg(weight_map)
    word_vectors = parse_word_vectors(
        read_table(spark, data_dir, "lexicon"), LEXICON_VECTOR_SIZE
    )
    pooled = VectorTable(word_vectors, LEXICON_VECTOR_SIZE).mean(
        papers, words("text"), "vector"
    )
    normalized = pooled.withColumn("vector", l2_normalize("vector")).drop(
        "text", *TEXT_FIELDS.values()
    )

    products = F.map_zip_with(
        "weights", "other_weights", lambda _, a, b: F.coalesce(a * b, F.lit(0.0))
    )
    return build_labelled_pairs(normalized.join(weights, "pmid", "left")).select(
        *PAIR_KEYS,
        "label",
        F.coalesce(total(F.map_values(products)), F.lit(0.0)).alias("tfidf_cosine"),
        total(F.zip_with("vector", "other_vector", lambda a, b: a * b)).alias(
            "vector_cosine"
        ),
    )


def _predict_citations(
    papers: DataFrame,
    quantile: float,
    query_filter: Column | bool = True,
    floor: Column | None = None,
) -> DataFrame:
    """Predict `cited` for each paper that matches `query_filter` and has candidates left after pruning.

    `certain` is true if enough candidates reached the paper's score `floor` for the result to be exact.
    """
    n = F.col("n_candidates")
    rank = F.count("*").over(Window.partitionBy("pmid").orderBy(F.desc("score")))
    top_k = n - F.floor(F.lit(Decimal(str(quantile))) * (n - 1)).cast("long")
    pairs = pair_with_earlier_records(papers, ["paper_set"], "pub_date", query_filter)
    top_pairs = find_top_pair_candidates(
        pairs,
        *PAIR_KEYS,
        COMPARED_COLUMN_PAIRS,
        top_k,
        carried=["n_candidates"],
        floor=floor,
    )
    above_quantile = F.when(
        F.col("at_least_as_good") < top_k, F.struct("score", "other_pmid")
    )
    cited = F.sort_array(F.collect_list(above_quantile))["other_pmid"]
    is_exact = F.count("*") >= F.max(top_k)
    ranked = top_pairs.withColumn("at_least_as_good", rank)
    return ranked.groupBy("pmid").agg(cited.alias("cited"), is_exact.alias("certain"))


def _predict_citations_with_pruning(
    papers: DataFrame, quantile: float, has_many_candidates: Column, sample_every: int
) -> DataFrame:
    """Return the same lists as `_predict_citations`, pruning with a sampled score floor where `has_many_candidates`.

    Papers whose floor turns out too high are retried without one.
    """
    is_sampled = F.pmod(F.xxhash64("pmid"), F.lit(sample_every)) == 0
    sample = pair_with_earlier_records(
        papers, ["paper_set"], "pub_date", has_many_candidates, is_sampled
    )
    floors = checkpoint(
        likely_floors(sample, "pmid", COMPARED_COLUMN_PAIRS, 1 - quantile)
    )
    predictions = _predict_citations(
        papers.join(floors, "pmid", "left"), quantile, floor=F.col("floor")
    )
    verified = checkpoint(predictions.where("certain"))
    to_retry = checkpoint(floors.join(verified, "pmid", "left_anti"))
    if to_retry.isEmpty():
        return verified
    return verified.union(
        _predict_citations(
            papers.join(to_retry, "pmid", "left"), quantile, F.col("floor").isNotNull()
        )
    )


def find_similar_earlier_papers(
    papers: DataFrame, quantile: float, sample_every: int = 32
) -> DataFrame:
    """Return each paper's `n_candidates` and, as `cited` in ascending score order, those above the score `quantile`.

    A candidate is an earlier paper in the same set; its score is the sum of the similarities of four entire fields.
    The dates alone determine the candidate count, and hence the rank k of the highest score that does not exceed the
    quantile. Each join tile therefore only searches for its top k and prunes pairs that cannot be among them.

    In a large set, k exceeds the tile size. In that case one in `sample_every` candidates is scored first to estimate
    a per-paper score floor shared by all its tiles. Floors are verified, so they affect cost but never the result.
    """
    day_keys = ["paper_set", "pub_date"]
    lowercase_cols = [F.lower(field).alias(field) for field in COMPARED_FIELDS]
    daily_counts = with_running_totals(
        papers.dropna(subset=day_keys).groupBy(day_keys).count(),
        ["pub_date"],
        ["count"],
        ["paper_set"],
    )
    candidate_counts = checkpoint(
        daily_counts.select(
            *day_keys, (F.col("count_so_far") - F.col("count")).alias("n_candidates")
        )
    )
    papers_with_counts = join_lookup(
        papers.select("pmid", *day_keys, *lowercase_cols), candidate_counts, day_keys
    )
    has_many_candidates = F.col("n_candidates") >= MIN_PROBES * sample_every
    if candidate_counts.where(has_many_candidates).isEmpty():
        ref_lists = _predict_citations(papers_with_counts, quantile)
    else:
        ref_lists = _predict_citations_with_pruning(
            papers_with_counts, quantile, has_many_candidates, sample_every
        )
    all_ref_lists = (
        papers_with_counts.select("pmid", "n_candidates")
        .fillna(0)
        .join(ref_lists.drop("certain"), "pmid", "left")
    )
    return all_ref_lists.withColumn("cited", F.coalesce("cited", F.array()))


def recommend_citations(
    spark: SparkSession,
    papers_path: str,
    out_dir: str | None = None,
    quantile: float = 0.99,
    multiline: bool = True,
) -> DataFrame:
    """Read papers from TSV files and predict references for those with no `ref_list`. Writes `submission`."""
    papers = read_csv(
        spark, papers_path, SCHEMAS["papers"], sep="\t", multiline=multiline
    )
    recommended = checkpoint(
        find_similar_earlier_papers(papers.where(F.col("ref_list").isNull()), quantile)
    )
    Workspace(spark, out_dir).export(
        "submission", recommended.select("pmid", format_list_literal("cited"))
    )
    return recommended
