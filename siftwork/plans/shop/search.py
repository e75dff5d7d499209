"""Retrieval and ranking of catalog products for a table of search phrases."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.numbers import to_indicator
from siftwork.functions.similarity import lcs_ratio
from siftwork.operators.best_pairs import find_top_pair_candidates
from siftwork.operators.joins import join_lookup
from siftwork.operators.ordering import with_row_number, top_k
from siftwork.plans.shop import intents
from siftwork.plans.shop.catalog import (
    AMOUNT_FIELDS,
    build_catalog,
    load_or_update_catalog,
)
from siftwork.plans.shop.groups import (
    TOPIC_MODEL_PASSES,
    cluster_products,
    assign_topics,
)
from siftwork.session import run_concurrently
from siftwork.sizing import repartition_by_key
from siftwork.sources.workspace import Workspace, checkpoint

WILDCARD = "*"
POSTING_TYPE = "struct<facet: string, value: string, amount: bigint>"
MAX_AMOUNT_BUCKET = 60
SCORE_BOOST = 10
# Larger than any score, so strict matches always rank above relaxed ones.
STRICT_TIER_OFFSET = 1_000
MAX_PUSHDOWN_KEYS = 1_000
BOOSTED_FACETS = ("l2_category", "custom_label_2")


def _amount_bucket(amount: Column) -> Column:
    """Return the amount's log2 bucket, so a range becomes a few equi-join keys. Null maps to the highest bucket."""
    return F.floor(F.least(F.log2(amount + 1), F.lit(MAX_AMOUNT_BUCKET)))


def _ranking_order(score_col: str) -> list[Column]:
    return [F.col("tier") != "strict", F.desc(score_col), F.col("id")]


def _build_inverted_index(catalog: DataFrame) -> DataFrame:
    """Return one posting per product `id` and (`facet`, `value`) key, with the exact `amount` for bucketed fields."""

    def build_posting(
        facet: str, value: Column, amount: Column | None = None
    ) -> Column:
        return F.struct(F.lit(facet), value, F.lit(amount)).cast(POSTING_TYPE)

    postings = F.array(
        build_posting(WILDCARD, F.lit(WILDCARD)),
        *[build_posting(name, F.lower(name)) for name in intents.FACETS],
        *[
            build_posting(name, _amount_bucket(F.col(name)), F.col(name))
            for name in AMOUNT_FIELDS
        ],
    )
    return catalog.select("id", F.inline(postings))


@dataclass(frozen=True)
class Search:
    """Runs search queries against a catalog, which should be a saved or checkpointed table."""

    catalog: DataFrame
    values: DataFrame
    postings: DataFrame | None = None

    @classmethod
    def over(cls, catalog: DataFrame) -> "Search":
        return cls(catalog, intents.get_facet_values(catalog))

    def indexed(self) -> "Search":
        """Persist the inverted index sorted by key, so repeated small query batches read only the postings they need."""
        sorted_postings = _build_inverted_index(self.catalog).orderBy(
            "value", "facet", "id"
        )
        return replace(
            self,
            postings=Workspace(self.catalog.sparkSession).save(
                "postings", sorted_postings
            ),
        )

    def _postings_for(self, conditions: DataFrame) -> DataFrame:
        if self.postings is None:
            return _build_inverted_index(repartition_by_key(self.catalog, "id"))
        keys = [
            row.value
            for row in conditions.select("value")
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        return (
            self.postings.where(F.col("value").isin(keys))
            if len(keys) <= MAX_PUSHDOWN_KEYS
            else self.postings
        )

    def detect(self, phrase_queries: DataFrame) -> DataFrame:
        """Detect each product query's intents: a `facet` with a `value`, or an amount facet with `low` and `high`.

        `n_conditions` counts a query's distinct facets. A query with no intents yields one row with a null facet.
        """
        queries = checkpoint(intents.get_product_queries(phrase_queries))
        facet_matches = intents.match_exact_facets(queries, self.values).unionByName(
            intents.match_fuzzy_facets(queries, self.values).drop("similarity")
        )
        ranges = intents.with_amount_range(queries).withColumnRenamed(
            "measure", "facet"
        )
        query_intents = queries.join(
            facet_matches.unionByName(ranges, allowMissingColumns=True), "query", "left"
        )
        n_conditions = F.size(F.collect_set("facet").over(Window.partitionBy("query")))
        return checkpoint(query_intents.withColumn("n_conditions", n_conditions))

    def retrieve(self, query_intents: DataFrame) -> DataFrame:
        """Return the products (`id`) that meet all ('strict') or some ('relaxed') conditions of each `query`.

        Products and conditions are equi-joined on (`facet`, `value`) keys, so a product is compared
        only with the queries it can match. Products are pre-partitioned by id, so when the conditions
        are broadcast, the much larger join output is aggregated without a shuffle.
        """
        facet, amount = F.col("facet"), F.col("amount")
        buckets = F.sequence(
            _amount_bucket(F.coalesce("low", F.lit(0.0))), _amount_bucket(F.col("high"))
        )
        join_keys = F.when(
            facet.isin(*AMOUNT_FIELDS), buckets.cast("array<string>")
        ).otherwise(F.array("value"))
        conditions = query_intents.fillna(WILDCARD, ["facet", "value"]).withColumn(
            "value", F.explode(join_keys)
        )
        within_bounds = amount.between(
            F.coalesce("low", amount), F.coalesce("high", amount)
        )
        return (
            join_lookup(
                self._postings_for(conditions), conditions, ["facet", "value"], "inner"
            )
            .where(~facet.isin(*AMOUNT_FIELDS) | within_bounds)
            .groupBy("id", "query", "n_conditions")
            .agg(
                F.count_if(facet != WILDCARD).cast("int").alias("n_met"),
                (SCORE_BOOST * F.count_if(facet.isin(*BOOSTED_FACETS)))
                .cast("int")
                .alias("facet_bonus"),
            )
            .withColumn(
                "tier",
                F.when(F.col("n_met") == F.col("n_conditions"), "strict").otherwise(
                    "relaxed"
                ),
            )
        )

    def score(self, matches: DataFrame, *product_columns: str) -> DataFrame:
        """Compute `base_score` for retrieved products: text similarity plus the category and label boosts."""
        partitioned_catalog = repartition_by_key(self.catalog, "id")
        texts = partitioned_catalog.select(
            "id", F.lower("search_text").alias("text"), *product_columns
        )
        base_score = lcs_ratio("query", "text") + F.col("facet_bonus")
        return matches.join(texts, "id").select(
            "query", "id", "tier", base_score.alias("base_score"), *product_columns
        )

    def best_products(self, phrases: DataFrame, k: int) -> DataFrame:
        """Return the top `k` products for each phrase, ranked by tier and base score.

        Matches whose score upper bound cannot reach the current top `k` are pruned before computing text similarity.
        """
        phrase_queries = intents.with_query(phrases)
        tier_offset = STRICT_TIER_OFFSET * to_indicator(F.col("tier") == "strict")
        matches = checkpoint(self.retrieve(self.detect(phrase_queries)))
        pairs = join_lookup(
            self.catalog.select("id", F.lower("search_text").alias("text")),
            matches,
            ["id"],
            "inner",
        )
        sorted_pairs = pairs.sortWithinPartitions("query")
        score_offset = tier_offset + F.col("facet_bonus")
        scored = find_top_pair_candidates(
            sorted_pairs,
            "query",
            "id",
            [("query", "text")],
            F.lit(k),
            score_offset,
            carried=["tier"],
        )
        ranked = top_k(scored, ["query"], [F.desc("score"), "id"], k)
        top_products = checkpoint(
            ranked.withColumn("score", F.col("score") - tier_offset)
        )
        return join_lookup(phrase_queries, top_products, ["query"], "inner").select(
            "phrase_id", "place", "id", "tier", "score"
        )


def search_product_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the products that meet all (strict) or only some (relaxed) conditions of each search phrase."""
    search = Search.over(
        checkpoint(
            build_catalog(spark, data_dir).select(*intents.FACETS, *AMOUNT_FIELDS)
        )
    )
    phrase_queries = intents.read_phrases(spark, data_dir)
    matches = join_lookup(
        search.retrieve(search.detect(phrase_queries)),
        phrase_queries,
        ["query"],
        "inner",
    )
    return matches.select("phrase_id", "id", "tier", "n_met", "n_conditions")


def _with_group_boosts(scored: DataFrame) -> DataFrame:
    """Add `score`: `base_score` plus a boost each for sharing a topic or a cluster with a top strict match."""
    top_groups = (
        scored.where(F.col("tier") == "strict")
        .groupBy("query", "base_score")
        .agg(
            F.struct(
                F.collect_set("topic").alias("topic"),
                F.collect_set("cluster").alias("cluster"),
            ).alias("best")
        )
        .groupBy("query")
        .agg(F.max_by("best", "base_score").alias("best"))
    )
    match_flags = [
        to_indicator(F.array_contains(F.col("best")[group], F.col(group)))
        for group in ("topic", "cluster")
    ]
    joined = join_lookup(scored, checkpoint(top_groups), ["query"])
    return joined.withColumn(
        "score", F.col("base_score") + SCORE_BOOST * sum(match_flags)
    ).drop("best")


def product_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    passes: int = TOPIC_MODEL_PASSES,
) -> DataFrame:
    """Run product search end to end from the raw feed: detect intents, then retrieve and rank every match.

    Persists `catalog`, `clusters` and `topics`, so later runs with the same `out_dir` reuse them
    without reading the feed. Exports each phrase's page or conditions as `intents`.
    """
    workspace = Workspace(spark, out_dir)
    catalog = load_or_update_catalog(workspace, data_dir)
    phrase_queries = intents.read_phrases(spark, data_dir)
    search = Search.over(catalog)
    clusters, topics, query_intents = run_concurrently(
        spark,
        lambda: workspace.keep(
            "clusters", lambda: cluster_products(catalog).select("id", "cluster")
        ),
        lambda: workspace.keep("topics", lambda: assign_topics(catalog, passes)).select(
            "id", "topic"
        ),
        lambda: search.detect(phrase_queries),
    )
    workspace.export(
        "intents",
        join_lookup(
            phrase_queries.select("*", intents.classify_page()),
            query_intents,
            ["query"],
        ),
    )

    enriched_catalog = checkpoint(
        catalog.join(clusters, "id", "left").join(topics, "id", "left")
    )
    scored = checkpoint(
        Search(enriched_catalog, search.values).score(
            search.retrieve(query_intents), "cluster", "topic"
        )
    )
    ranked = with_row_number(
        _with_group_boosts(scored), _ranking_order("score"), by=["query"]
    )
    results = join_lookup(ranked, phrase_queries, ["query"], "inner")
    return results.select(
        "phrase_id", "id", "tier", "base_score", "cluster", "topic", "score", "place"
    )
