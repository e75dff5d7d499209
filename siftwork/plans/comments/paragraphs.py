"""Paragraph layout statistics for forum comments. Also serves as an example of using pandas functions in a job."""

import re
from unicodedata import east_asian_width

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from siftwork.operators.hooks import apply_aggregate, apply_scalar, apply_table
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.tables import read_table

SCREEN_WIDTH = 80
NON_ASCII = re.compile(r"[^\x00-\x7f]")


def _split_paragraphs(comments: pd.DataFrame) -> pd.DataFrame:
    with_paragraphs = comments.assign(
        paragraph=comments["body"].fillna("").map(str.splitlines)
    )
    return with_paragraphs[["author", "paragraph"]].explode("paragraph")


def _display_width(text: str) -> int:
    """Return the display width, counting East Asian characters and emoji as two cells. Spark has no built-in for this."""
    return len(text) + sum(
        east_asian_width(character) in "WF" for character in NON_ASCII.findall(text)
    )


def _count_wrapped_lines(paragraphs: pd.Series) -> pd.Series:
    return (
        paragraphs.fillna("").map(_display_width) + SCREEN_WIDTH - 1
    ) // SCREEN_WIDTH


def author_screen_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wrapped screen lines in each author's comments.

    Uses all three kinds of UDF: table (several rows per comment), scalar (one value per row) and aggregate
    (one value per author).
    """
    comments = repartition_for_parallelism(
        read_table(spark, data_dir, "forum_comments").select("author", "body")
    )
    paragraphs = apply_table(
        comments, _split_paragraphs, "author string, paragraph string"
    )
    line_counts = apply_scalar(
        paragraphs, ["paragraph"], _count_wrapped_lines, "bigint", "lines"
    )
    return apply_aggregate(
        line_counts,
        ["author"],
        "lines",
        pd.Series.sum,
        pd.Series.sum,
        "bigint",
        "screen_lines",
    )
