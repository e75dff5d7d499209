"""Affinity features between a displayed article and the user's view history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.lists import split_delimited
from siftwork.operators.joins import join_lookup, join_lookups
from siftwork.plans.news.articles import TERM_LISTS
from siftwork.plans.news.clicks import SHOWING
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import checkpoint


def _get_viewed_articles(impressions: DataFrame) -> DataFrame:
    """Return the distinct article ids (`viewed`) across each impression's view histories."""
    exploded = impressions.select(
        "impression_id", F.explode(F.split("uvh", "[,S]")).alias("piece")
    )
    viewed_id = F.regexp_extract("piece", r"\A *([0-9]+) *\z", 1).try_cast("bigint")
    return (
        exploded.select("impression_id", viewed_id.alias("viewed")).dropna().distinct()
    )


def _group_terms_by_article(article_terms: DataFrame) -> DataFrame:
    """Collect each article's distinct `terms`, formatted as `<kind>:<term>` so a keyword never matches a concept."""
    term_arrays = [
        split_delimited(column).alias(kind) for kind, column in TERM_LISTS.items()
    ]
    exploded = article_terms.unpivot(
        "item_id", term_arrays, "kind", "pieces"
    ).withColumn("piece", F.explode("pieces"))
    prefixed_terms = exploded.where(F.trim("piece") != "").withColumn(
        "term", F.concat_ws(":", "kind", F.trim("piece"))
    )
    return prefixed_terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def click_history_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view history features per displayed article: previously seen, shared terms and related articles.

    Earlier views of the displayed article itself are excluded when counting shared terms.
    """
    impression_items = checkpoint(
        read_table(spark, data_dir, "impression_items").select(*SHOWING).distinct()
    )
    history = checkpoint(
        _get_viewed_articles(read_table(spark, data_dir, "impressions"))
    )
    terms = checkpoint(
        _group_terms_by_article(read_table(spark, data_dir, "article_terms"))
    )
    lookups = [(terms, ["item_id"]), (terms.toDF("viewed", "viewed_terms"), ["viewed"])]
    views = join_lookups(
        join_lookup(impression_items, history, ["impression_id"]),
        lookups,
        parts_of=terms,
    )

    # Each view explodes to one row per shared term, or one null-term row; count only its first row as a view.
    is_same_article = F.col("viewed") == F.col("item_id")
    shared_terms = F.posexplode_outer(
        F.when(~is_same_article, F.array_intersect("terms", "viewed_terms"))
    ).alias("place", "term")
    counts_by_term = (
        views.select(*SHOWING, "viewed", shared_terms)
        .groupBy(*SHOWING, "term")
        .agg(
            F.count_if(
                F.col("viewed").isNotNull() & (F.coalesce("place", F.lit(0)) == 0)
            ).alias("views"),
            F.count_if(is_same_article).alias("own_views"),
            F.count_if(F.col("place") == 0).alias("related"),
        )
    )

    def count_shared_terms(kind: str) -> Column:
        return (
            F.count_if(F.col("term").startswith(f"{kind}:"))
            .cast("int")
            .alias(f"shared_{TERM_LISTS[kind]}")
        )

    return counts_by_term.groupBy(*SHOWING).agg(
        F.sum("views").cast("int").alias("n_history"),
        (F.sum("own_views") > 0).alias("seen_before"),
        *map(count_shared_terms, TERM_LISTS),
        F.sum("related").cast("int").alias("n_related"),
    )
