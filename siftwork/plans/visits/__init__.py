"""Web store visit jobs: JSON flattening, traffic grouping and revenue prediction."""

from siftwork.plans.visits.categories import (
    visit_category_crosses,
    visit_traffic_buckets,
)
from siftwork.plans.visits.revenue import (
    visitor_log_revenue,
    visitor_overlap,
    visitor_revenue_prediction,
)

__all__ = [
    "visit_category_crosses",
    "visit_traffic_buckets",
    "visitor_log_revenue",
    "visitor_overlap",
    "visitor_revenue_prediction",
]
