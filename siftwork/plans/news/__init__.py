"""News recommendation jobs: article keywords, click logs and click prediction."""

from siftwork.plans.news.history import click_history_affinity

__all__ = [
    "click_history_affinity",
]
