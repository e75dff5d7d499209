import re
from collections import defaultdict
from itertools import groupby
from xml.etree import ElementTree

import numpy as np
import pytest

from siftwork.functions.strings import KeywordRule
from siftwork.plans import shop
from siftwork.sources.workspace import Workspace
from tests import plain
from tests.support import (
    assert_rows,
    read_latest_export,
    read_feed_lines,
    read_rows,
    collect_tuples,
    write_tables,
)

MODEL_JOBS = (shop.product_clusters, shop.product_topics)

# The feed fields and search vocabulary are defined independently of the library so that tests catch mistakes there.
FEED_TAGS = (
    "id",
    "g:item_group_id",
    "title",
    "link",
    "description",
    "g:google_product_category",
    "g:l2_category",
    "g:product_type",
    "g:image_link",
    "g:condition",
    "g:size",
    "g:color",
    "g:availability",
    "g:price",
    "g:brand",
    "g:gender",
    "g:shipping",
    "g:sale_price",
    "g:totaldiscount",
    "g:pattern",
    "g:adult",
    "g:custom_label_3",
    "g:gtin",
    "g:custom_label_2",
    "g:custom_label_4",
    "g:material",
)
AMOUNTS = ("price", "sale_price", "totaldiscount")
SEARCH_FIELDS = (
    "title",
    "description",
    "product_type",
    "size",
    "color",
    "brand",
    "gender",
    "pattern",
    "material",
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
GENDER_RULES = (
    KeywordRule(["male", "man", "gents", "he", "him", "mens", "men", "men's"], "male"),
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
    ),
)


def get_element_text(element):
    return "" if element is None else "".join(element.itertext()).strip()


def parse_feed_rows(data_dir):
    for line_id, line in read_feed_lines(data_dir, "product_feed").items():
        try:
            root = ElementTree.fromstring(f'<root xmlns:g="g">{line.strip()}</root>')
        except ElementTree.ParseError:
            continue
        if (
            [child.tag for child in root] == ["item"]
            and not root.text
            and not root[0].tail
        ):
            fields = {
                tag.removeprefix("g:"): get_element_text(root[0].find(tag, {"g": "g"}))
                for tag in FEED_TAGS
            }
            yield {"line_id": line_id, **fields}


def catalog(data_dir):
    products = {
        row["id"]: row
        for row in sorted(parse_feed_rows(data_dir), key=lambda row: row["line_id"])
        if row["id"]
    }
    for product in products.values():
        product["search_text"] = " ".join(product[field] for field in SEARCH_FIELDS)
        for field in AMOUNTS:
            product[field] = (
                int(product[field][:-4])
                if re.fullmatch("[0-9]{1,18}", product[field][:-4])
                else None
            )
    return products


class ReferenceSearch:
    """Brute-force search of every phrase against every product. Page routing and amount ranges come from jobs tested against SQL."""

    def __init__(self, spark, data_dir):
        self.products = catalog(data_dir)
        pages = dict(collect_tuples(shop.search_page_routing(spark, data_dir)))
        self.ranges = {
            phrase_id: rest
            for phrase_id, *rest in collect_tuples(
                shop.search_amount_ranges(spark, data_dir)
            )
        }
        phrases = [
            row
            for row in read_rows(data_dir, "search_phrases")
            if not pages[row["phrase_id"]]
        ]
        self.queries = {
            row["phrase_id"]: (row["phrase"] or "").lower().strip() for row in phrases
        }

    def values(self, facet):
        return {product[facet].lower() for product in self.products.values()} - {""}

    def facets(self, query):
        matches = {
            (facet, token)
            for facet in EXACT_FACETS
            for token in self.values(facet) & set(query.split())
        }
        if prefixed_id := re.search("p-[0-9]{5,9}", query):
            matches.add(("id", prefixed_id[0]))
        elif (numeric_id := re.search("[0-9]{5,9}", query)) and not query.endswith(
            "00"
        ):
            matches.add(("id", "p-" + numeric_id[0]))
        if "new" in query:
            matches.add(("condition", "new"))
        genders = [
            rule.label
            for token in query.split()
            for rule in GENDER_RULES
            if token in rule.keywords
        ]
        return matches | {("gender", gender) for gender in genders[:1]}

    def categories(self, query):
        best_scores = defaultdict(float)
        for facet, cutoff in FUZZY_FACET_CUTOFFS.items():
            candidates = self.values(facet)
            for token in query.split():
                for value, score in (
                    [(token, 1.0)]
                    if token in candidates
                    else plain.find_closest_matches(token, candidates, cutoff, 5)
                ):
                    best_scores[facet, value] = max(best_scores[facet, value], score)
        return best_scores

    def matches(self):
        for phrase_id, query in self.queries.items():
            facet_filters = self.facets(query) | set(self.categories(query))
            n_conditions = len({facet for facet, _ in facet_filters}) + (
                phrase_id in self.ranges
            )
            for product in self.products.values():
                matched = {
                    facet
                    for facet, value in facet_filters
                    if product[facet].lower() == value
                }
                if phrase_id in self.ranges:
                    amount_field, low, high = self.ranges[phrase_id]
                    amount = product[amount_field]
                    if (
                        amount is not None
                        and (low is None or amount >= low)
                        and (high is None or amount <= high)
                    ):
                        matched.add("range")
                if matched or not n_conditions:
                    yield phrase_id, product["id"], (
                        "strict" if len(matched) == n_conditions else "relaxed"
                    ), matched, n_conditions

    def scored(self):
        for phrase_id, product_id, tier, matched, _ in self.matches():
            similarity = plain.ratio(
                self.queries[phrase_id],
                self.products[product_id]["search_text"].lower(),
            )
            yield phrase_id, product_id, tier, similarity + 10 * len(
                matched & {"l2_category", "custom_label_2"}
            )

    def best(self, limit):
        ranked = sorted(
            self.scored(),
            key=lambda match: (match[0], match[2] != "strict", -match[3], match[1]),
        )
        for phrase_id, matches in groupby(ranked, key=lambda match: match[0]):
            yield from (
                (phrase_id, rank, *match[1:])
                for rank, match in zip(range(1, limit + 1), matches)
            )


def test_feed_ingest_flattens_xml_lines(spark, data_dir, tmp_path):
    expected = [row.values() for row in parse_feed_rows(data_dir)]
    assert_rows(shop.product_feed_ingest(spark, data_dir, tmp_path), expected)
    assert read_latest_export(tmp_path, "products").shape == (len(expected), 27)


def test_incremental_catalog_load_matches_full_load(spark, data_dir, tmp_path):
    columns = ["id", "line_id", "l2_category", *AMOUNTS, "search_text"]
    expected = [
        [product[column] for column in columns]
        for product in catalog(data_dir).values()
    ]
    assert_rows(shop.product_catalog(spark, data_dir), expected)

    lines = read_rows(data_dir, "source_lines")
    for i, batch in enumerate([lines[1::2], lines[::2], lines[1::2]]):
        batch_dir = write_tables(tmp_path / str(i), source_lines=batch)
        merged_df = shop.product_catalog(spark, batch_dir, tmp_path / "out")
    assert_rows(merged_df, expected)


def test_term_flags(spark, data_dir, tmp_path, any_size):
    products = catalog(data_dir).values()
    terms = sorted(
        {product[field] for product in products for field in ("material", "pattern")}
        - {""}
    )
    expected = [
        (p["id"], [term for term in terms if term in p["title"]], len(terms))
        for p in products
    ]
    assert_rows(shop.product_term_flags(spark, data_dir, tmp_path), expected)
    expected_wide = [
        (product_id, *[int(term in matched_terms) for term in terms])
        for product_id, matched_terms, _ in expected
    ]
    assert_rows(Workspace(spark, tmp_path).load("term_flags"), expected_wide)


def test_facet_matches(spark, data_dir):
    search = ReferenceSearch(spark, data_dir)
    expected = [
        (phrase_id, *match)
        for phrase_id, query in search.queries.items()
        for match in search.facets(query)
    ]
    assert_rows(shop.search_facet_matches(spark, data_dir), expected)


def test_category_matches(spark, data_dir):
    search = ReferenceSearch(spark, data_dir)
    expected = [
        (phrase_id, *match, s)
        for phrase_id, q in search.queries.items()
        for match, s in search.categories(q).items()
    ]
    assert_rows(shop.search_category_matches(spark, data_dir), expected)


def test_retrieval(spark, data_dir, any_size):
    expected = [
        (*match, len(matched), n_conditions)
        for *match, matched, n_conditions in ReferenceSearch(spark, data_dir).matches()
    ]
    assert_rows(shop.search_product_retrieval(spark, data_dir), expected)


def test_search_ranks_with_boosts_and_resumes_from_saved_stages(
    spark, small_dir, tmp_path, any_size
):
    result = shop.product_search(spark, small_dir, tmp_path / "out", passes=3)
    groups = {
        product_id: (cluster, topic)
        for product_id, cluster, topic in collect_tuples(
            result.select("id", "cluster", "topic")
        )
    }
    matches_by_phrase = defaultdict(list)
    expected = []
    for phrase_id, *match in ReferenceSearch(spark, small_dir).scored():
        matches_by_phrase[phrase_id].append(match)
    for phrase_id, matches in matches_by_phrase.items():
        top_score = max(
            (base_score for _, tier, base_score in matches if tier == "strict"),
            default=None,
        )
        top_groups = [
            groups[product_id]
            for product_id, tier, base_score in matches
            if tier == "strict" and base_score == top_score
        ]
        rows = []
        for product_id, tier, base_score in matches:
            n_shared_groups = sum(
                any(top_group[i] == groups[product_id][i] for top_group in top_groups)
                for i in (0, 1)
            )
            rows.append(
                (
                    phrase_id,
                    product_id,
                    tier,
                    base_score,
                    *groups[product_id],
                    base_score + 10 * n_shared_groups,
                )
            )
        rows.sort(key=lambda row: (row[2] != "strict", -row[-1], row[1]))
        expected += [(*row, rank) for rank, row in enumerate(rows, start=1)]
    assert_rows(result, expected)

    phrases = read_rows(small_dir, "search_phrases")
    assert set(read_latest_export(tmp_path / "out", "intents").phrase_id) == {
        row["phrase_id"] for row in phrases
    }
    phrases_only_dir = write_tables(tmp_path / "phrases", search_phrases=phrases)
    assert_rows(
        shop.product_search(spark, phrases_only_dir, tmp_path / "out"), expected
    )


def compute_category_lift(pdf, group_col, products):
    """Return the probability that two products in the same group share a category, relative to any two products."""

    def count_pairs(*columns):
        sizes = labeled_pdf.groupby(list(columns)).size()
        return (sizes * (sizes - 1)).sum()

    labeled_pdf = pdf.assign(
        category=[products[product_id]["l2_category"] for product_id in pdf.id],
        everything=0,
    )
    return (count_pairs(group_col, "category") / count_pairs(group_col)) / (
        count_pairs("category") / count_pairs("everything")
    )


def test_clusters_are_compact_and_align_with_categories(trained, large_dir):
    result, _ = trained(shop.product_clusters)
    products = catalog(large_dir)
    vectors = np.stack(result.vector)
    clusters = np.sort(result.cluster.unique())
    centroids = np.stack(
        [vectors[result.cluster == cluster].mean(axis=0) for cluster in clusters]
    )
    nearest_clusters = clusters[
        np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1)
    ]
    assert sorted(result.id) == sorted(products)
    assert vectors.shape[1] == 40
    assert 20 <= len(clusters) <= 30
    assert (nearest_clusters == result.cluster).mean() >= 0.9
    assert compute_category_lift(result, "cluster", products) > 1.5


def test_topics_align_with_categories(trained, large_dir):
    result, _ = trained(shop.product_topics)
    products = catalog(large_dir)
    weights = np.stack(result.weights)
    assert weights.shape == (len(products), 50)
    assert (weights >= 0).all()
    assert weights.sum(axis=1) == pytest.approx(1)
    assert (weights.argmax(axis=1) == result.topic).all()
    assert result.topic.nunique() >= 5
    assert compute_category_lift(result, "topic", products) > 1.5


def test_assigns_clusters_and_topics_when_catalog_has_no_text(spark, tmp_path):
    line = {
        "line_id": 1,
        "feed": "product_feed",
        "raw_line": "<item><id>p-1</id></item>",
    }
    input_dir = write_tables(tmp_path, source_lines=[line])
    assert_rows(shop.product_clusters(spark, input_dir), [("p-1", 0, [0.0] * 40)])
    assert_rows(
        shop.product_topics(spark, input_dir, passes=3), [("p-1", 0, [0.02] * 50)]
    )
