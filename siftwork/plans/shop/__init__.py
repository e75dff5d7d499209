"""E-commerce jobs: product feed ingestion, catalog clustering and topic modelling, and product search."""

from siftwork.plans.shop.catalog import (
    product_catalog,
    product_feed_ingest,
    product_term_flags,
)
from siftwork.plans.shop.groups import product_clusters, product_topics
from siftwork.plans.shop.history import track_product_changes
from siftwork.plans.shop.intents import (
    search_amount_ranges,
    search_category_matches,
    search_facet_matches,
    search_page_routing,
)
from siftwork.plans.shop.search import product_search, search_product_retrieval

__all__ = [
    "product_catalog",
    "product_clusters",
    "product_feed_ingest",
    "product_search",
    "product_term_flags",
    "product_topics",
    "search_amount_ranges",
    "search_category_matches",
    "search_facet_matches",
    "search_page_routing",
    "search_product_retrieval",
    "track_product_changes",
]
