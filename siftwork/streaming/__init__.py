"""Incremental Structured Streaming jobs. Each can be safely stopped at any point and restarted."""

from siftwork.streaming.comments import ingest_arriving_dumps, update_daily_figures
from siftwork.streaming.scoring import score_arriving_machines
from siftwork.streaming.search import answer_arriving_phrases

__all__ = [
    "answer_arriving_phrases",
    "ingest_arriving_dumps",
    "score_arriving_machines",
    "update_daily_figures",
]
