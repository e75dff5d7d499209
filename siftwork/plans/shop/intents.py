"""Intent detection for search phrases: site pages, amount ranges and product attribute values (facets).

Phrases are normalised and deduplicated into queries first, so a repeated search is analysed only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.strings import (
    KeywordRule,
    contains_any,
    label_by_first_match,
    or_empty,
    strip,
    tokens,
)
from siftwork.operators.joins import join_lookup
from siftwork.operators.matching import closest_terms
from siftwork.plans.shop.catalog import build_catalog
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import checkpoint

# Keyword rules for site pages and amount measures, each in order of precedence.
PAGE_RULES = (
    KeywordRule(["change"], "Exchange"),
    KeywordRule(["deliver", "status", "bring", "hand over"], "Delivery"),
    KeywordRule(["wish"], "Wishlist"),
)
MEASURE_RULES = (
    KeywordRule(["sale"], "sale_price"),
    KeywordRule(["price", "cost", "fare", "rate", "value"], "price"),
    KeywordRule(["discount", "rebate", "concession"], "totaldiscount"),
    KeywordRule(["net"], "sale_price"),
)
LOWER_BOUND_KEYWORDS = ("greater", "more", "above")
UPPER_BOUND_KEYWORDS = ("less", "under", "below", "within")
BUDGET_LOWER_BOUND_RATIO = 0.8

# Exact-match keywords for each gender.
GENDER_RULES = (
    KeywordRule(
        ["male", "man", "gents", "he", "him", "mens", "men", "men's"],
        "male",
        exact=True,
    ),
    KeywordRule(
        [
            "female",
            "woman",
            "ladies",
            "lady",
            "she",
            "her",
            "women",
            "womens",
            "women's",
        ],
        "female",
        exact=True,
    ),
)
EXACT_FACETS = (
    "size",
    "color",
    "availability",
    "brand",
    "pattern",
    "custom_label_2",
    "material",
)
FUZZY_FACET_CUTOFFS = {"l2_category": 0.6, "product_type": 0.8}
FUZZY_MATCHES_PER_TOKEN = 5
FACETS = ("id", "condition", "gender", *EXACT_FACETS, *FUZZY_FACET_CUTOFFS)


def with_query(phrases: DataFrame) -> DataFrame:
    """Return `phrase_id` and the normalised `query`: the phrase lower-cased and trimmed, or '' if null."""
    return phrases.select(
        "phrase_id", strip(F.lower(or_empty("phrase"))).alias("query")
    )


def classify_page() -> Column:
    return label_by_first_match("query", PAGE_RULES).alias("page")


def get_product_queries(phrase_queries: DataFrame) -> DataFrame:
    """Return the distinct product queries, i.e. those that do not route to a site page."""
    return phrase_queries.where(classify_page().isNull()).select("query").distinct()


def with_amount_range(queries: DataFrame) -> DataFrame:
    """Keep queries containing an amount, adding `measure` and inclusive `low` and `high` bounds (null if unbounded).

    Two amounts define a closed range, and a comparison keyword defines an open-ended one. Otherwise the amounts
    are treated as a budget: a price range from slightly below the minimum amount up to the maximum.
    """
    amounts = F.filter(tokens("query"), lambda token: token.rlike(r"\A[0-9]+\z")).cast(
        "array<double>"
    )
    min_amount = F.array_min("_amounts")
    max_amount = F.array_max("_amounts")
    has_lower_bound = contains_any("query", LOWER_BOUND_KEYWORDS)
    has_upper_bound = contains_any("query", UPPER_BOUND_KEYWORDS)
    measure = label_by_first_match("query", MEASURE_RULES, "price")
    unbounded = F.lit(None).cast("double")

    def build_range(measure_col: Column, low: Column, high: Column) -> Column:
        return F.struct(
            measure_col.alias("measure"), low.alias("low"), high.alias("high")
        )

    amount_range = (
        F.when(F.size("_amounts") == 2, build_range(measure, min_amount, max_amount))
        .when(
            has_lower_bound & ~has_upper_bound,
            build_range(measure, min_amount, unbounded),
        )
        .when(
            has_upper_bound & ~has_lower_bound,
            build_range(measure, unbounded, max_amount),
        )
        .otherwise(
            build_range(
                F.lit("price"), BUDGET_LOWER_BOUND_RATIO * min_amount, max_amount
            )
        )
    )
    ranges = (
        queries.withColumn("_amounts", amounts)
        .where(F.size("_amounts") > 0)
        .withColumn("_range", amount_range)
    )
    return ranges.select(*queries.columns, "_range.*")


def get_facet_values(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct, non-empty, lower-cased (`facet`, `value`) pairs for matching query tokens."""
    facet_columns = [
        F.lower(facet).alias(facet) for facet in (*EXACT_FACETS, *FUZZY_FACET_CUTOFFS)
    ]
    return checkpoint(
        catalog.unpivot([], facet_columns, "facet", "value")
        .where(F.col("value") != "")
        .distinct()
    )


def _explode_query_terms(queries: DataFrame) -> DataFrame:
    return queries.select(
        "query", F.explode(F.array_distinct(tokens("query"))).alias("term")
    )


def _extract_product_id() -> Column:
    prefixed_id, numeric_id = (
        F.regexp_substr("query", F.lit(pattern))
        for pattern in ("p-[0-9]{5,9}", "[0-9]{5,9}")
    )
    # A trailing 00 is more likely to be part of an amount than of a product id.
    return F.coalesce(
        prefixed_id,
        F.when(~F.col("query").endswith("00"), F.concat(F.lit("p-"), numeric_id)),
    )


def match_exact_facets(queries: DataFrame, facet_values: DataFrame) -> DataFrame:
    """Return (`query`, `facet`, `value`) for product id, condition and gender rules and for exact token matches."""
    genders = F.array_compact(
        F.transform(
            tokens("query"), lambda token: label_by_first_match(token, GENDER_RULES)
        )
    )
    rule_columns = [
        _extract_product_id().alias("id"),
        F.when(F.col("query").contains("new"), "new").alias("condition"),
        F.get(genders, 0).alias("gender"),
    ]
    rule_matches = queries.unpivot("query", rule_columns, "facet", "value").where(
        F.col("value").isNotNull()
    )
    exact_values = facet_values.where(F.col("facet").isin(*EXACT_FACETS))
    return rule_matches.unionByName(
        join_lookup(
            _explode_query_terms(queries).toDF("query", "value"),
            exact_values,
            ["value"],
            "inner",
        )
    )


def match_fuzzy_facets(queries: DataFrame, facet_values: DataFrame) -> DataFrame:
    """Fuzzy-match query tokens to categories and product types, returning (`query`, `facet`, `value`, `similarity`)."""
    query_terms = _explode_query_terms(queries)
    cutoffs = F.map_from_arrays(
        F.lit(list(FUZZY_FACET_CUTOFFS)), F.lit(list(FUZZY_FACET_CUTOFFS.values()))
    )
    terms = (
        query_terms.select("term")
        .distinct()
        .select("term", F.explode(cutoffs).alias("facet", "cutoff"))
    )
    candidates = facet_values.where(F.col("facet").isin(*FUZZY_FACET_CUTOFFS)).toDF(
        "facet", "candidate"
    )
    exact_matches = candidates.withColumns(
        {"term": F.col("candidate"), "similarity": F.lit(1.0)}
    )
    unmatched_terms = checkpoint(
        terms.join(exact_matches, ["facet", "term"], "left_anti")
    )
    matches = checkpoint(
        closest_terms(
            unmatched_terms, candidates, "facet", FUZZY_MATCHES_PER_TOKEN
        ).unionByName(exact_matches)
    )
    return (
        join_lookup(query_terms, matches, ["term"], "inner")
        .groupBy("query", "facet", F.col("candidate").alias("value"))
        .agg(F.max("similarity").alias("similarity"))
    )


def read_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_query(read_table(spark, data_dir, "search_phrases"))


def search_page_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route search phrases to the exchange, delivery or wishlist page by keyword."""
    return read_phrases(spark, data_dir).select("phrase_id", classify_page())


def search_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a price, sale price or discount range from each search phrase that contains an amount."""
    return with_amount_range(read_phrases(spark, data_dir)).drop("query")


def search_facet_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the product id, condition, gender and catalog attributes mentioned in each search phrase."""
    phrase_queries = read_phrases(spark, data_dir)
    matches = match_exact_facets(
        get_product_queries(phrase_queries),
        get_facet_values(build_catalog(spark, data_dir)),
    )
    return join_lookup(phrase_queries, checkpoint(matches), ["query"], "inner").drop(
        "query"
    )


def search_category_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match search tokens to the closest catalog categories and product types, tolerating typos."""
    phrase_queries = read_phrases(spark, data_dir)
    matches = match_fuzzy_facets(
        get_product_queries(phrase_queries),
        get_facet_values(build_catalog(spark, data_dir)),
    )
    return join_lookup(phrase_queries, checkpoint(matches), ["query"], "inner").drop(
        "query"
    )
