"""Forum comments: ingesting monthly dumps, scoring sentiment and reporting on authors, threads and days."""

from siftwork.plans.comments.ingest import convert_comment_dump, load_comment_csv
from siftwork.plans.comments.paragraphs import author_screen_lines

__all__ = [
    "author_screen_lines",
    "convert_comment_dump",
    "load_comment_csv",
]
