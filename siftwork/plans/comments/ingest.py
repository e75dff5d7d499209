"""Ingestion of monthly comment dumps: convert JSON Lines to CSV, and load that CSV as a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import with_columns_evaluated_once
from siftwork.functions.json_text import json_fields
from siftwork.functions.numbers import parse_integer
from siftwork.session import run_concurrently
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.delimited import read_lines, read_well_formed_csv
from siftwork.sources.workspace import Workspace, checkpoint

COMMENT_FIELDS = {
    "author": "string",
    "body": "string",
    "created_utc": "bigint",
    "controversiality": "int",
    "edited": "string",
    "author_flair_css_class": "string",
    "author_flair_text": "string",
    "link_id": "string",
    "parent_id": "string",
    "score": "int",
}
FREE_TEXT_FIELDS = (
    "author",
    "body",
    "author_flair_css_class",
    "author_flair_text",
    "link_id",
    "parent_id",
)

# Fields whose handling depends on their JSON type are read as variants; all others are read as strings.
VARIANT_FIELDS = ("author", "body", "link_id", "edited")
DUMP_SCHEMA = {
    name: "variant" if name in VARIANT_FIELDS else "string" for name in COMMENT_FIELDS
}
EDIT_TIME_PATTERN = r'("edited"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def _has_json_type(value: Column, json_type: str) -> Column:
    return F.schema_of_variant(value).eqNullSafe(json_type)


def _extract_field(record: Column, name: str, dtype: str) -> Column:
    value = record[name]
    text = value.cast("string")
    if name == "edited":
        # The parser reformats fractional numbers, so re-parse with edit times quoted to preserve the original text.
        is_fractional = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE)")
        quoted_line = F.regexp_replace("raw_line", EDIT_TIME_PATTERN, '$1"$2"')
        raw_value = F.when(
            is_fractional, F.from_json(quoted_line, "edited string")["edited"]
        )
        return F.when(_has_json_type(value, "BOOLEAN"), F.initcap(text)).otherwise(
            F.coalesce(raw_value, text)
        )
    return text if dtype == "string" else parse_integer(text, dtype)


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse dump lines into the comment fields and an `accepted` flag; `raw_line` is kept for rejected lines only.

    A line is accepted if it is one complete JSON object whose author, body and link_id are strings.
    A number that is not a valid integer of its column's type becomes null without rejecting the line.
    """
    record = F.col("_record")
    is_valid = (
        _has_json_type(record["author"], "STRING")
        & _has_json_type(record["body"], "STRING")
        & _has_json_type(record["link_id"], "STRING")
    )
    fields = {
        name: _extract_field(record, name, dtype)
        for name, dtype in COMMENT_FIELDS.items()
    }
    return (
        with_columns_evaluated_once(lines, _record=json_fields("raw_line", DUMP_SCHEMA))
        .withColumns(
            {
                **fields,
                "accepted": is_valid,
                "raw_line": F.when(~is_valid, F.col("raw_line")),
            }
        )
        .drop("_record")
    )


def strip_delimiters(comments: DataFrame) -> DataFrame:
    """Remove commas and line feeds from free-text fields, so that naive CSV parsers still see ten fields."""
    return comments.withColumns(
        {name: F.regexp_replace(name, "[,\n]", "") for name in FREE_TEXT_FIELDS}
    )


def convert_comment_dump(
    spark: SparkSession, dump_path: str, out_dir: str | None = None
) -> DataFrame:
    """Convert a JSON Lines comment dump to ten-column CSV, quarantining malformed lines unchanged.

    Writes `comments` and `rejected`, and returns the comments. Each line is parsed only once for all three outputs.
    """
    workspace = Workspace(spark, out_dir)
    parsed = checkpoint(
        parse_dump(repartition_for_parallelism(read_lines(spark, dump_path)))
    )
    rejected = parsed.where(~F.col("accepted")).select("raw_line")
    comments = strip_delimiters(parsed.where("accepted").select(*COMMENT_FIELDS))
    run_concurrently(
        spark,
        lambda: workspace.write("rejected", rejected.write.text),
        lambda: workspace.export("comments", comments),
    )
    return comments


def load_comment_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load unquoted comment CSV as a typed table, dropping headers, partial records and other malformed lines."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in COMMENT_FIELDS.items())
    return read_well_formed_csv(spark, csv_path, schema)
