"""Parser for XML feeds with one record per line, a splittable format that can be read in parallel."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from siftwork.functions.columns import named, with_columns_evaluated_once
from siftwork.functions.strings import strip

PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}


def parse_xml_lines(
    lines_df: DataFrame, row_tag: str, tags: Sequence[str]
) -> DataFrame:
    """Replace `raw_line` with one string column per tag, named without the tag's namespace prefix.

    Only lines that are exactly one well-formed `row_tag` element are kept. Each column holds the
    trimmed text of the first child with that name, without any nested tags, or '' if there is none.
    """
    record_schema = StructType(
        [StructField(tag, ArrayType(StringType())) for tag in tags]
    )
    document_schema = (
        StructType()
        .add(row_tag, ArrayType(record_schema))
        .add("_malformed", StringType())
    )
    escaped_tag = re.escape(row_tag)
    line = F.col("raw_line")
    spans_line = line.rlike(
        rf"(?s)\A\s*<{escaped_tag}(?:(?:\s[^<>]*)?/|[\s>].*</{escaped_tag}\s*)>\s*\z"
    )

    # The parser stops at the end of the root element, so wrap the line to validate all of it.
    wrapped_xml = F.when(spans_line, F.concat(F.lit("<line>"), line, F.lit("</line>")))
    parsed_df = with_columns_evaluated_once(
        lines_df, _document=F.from_xml(wrapped_xml, document_schema, PARSER_OPTIONS)
    )
    records = F.col("_document")[row_tag]
    valid_df = parsed_df.where(
        F.col("_document._malformed").isNull() & (F.array_size(records) == 1)
    )

    def extract_text(tag: str) -> Column:
        # `from_xml` leaves nested markup in strings. XPath is much slower, so use it only if markup may be present.
        value = F.coalesce(F.get(records[0][tag], 0), F.lit(""))
        xpath_text = F.xpath_string(line, F.lit(f"/*/*[name() = '{tag}']"))
        return strip(F.when(value.contains("<"), xpath_text).otherwise(value)).alias(
            tag.rpartition(":")[2]
        )

    return valid_df.select(
        *[named(column) for column in lines_df.columns if column != "raw_line"],
        *map(extract_text, tags),
    )
