"""Text ingestion from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftwork.sources.multiline import read_records

TEXT_SCHEMA = "text_id bigint, corpus string, body string"


def load_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV files with multiline quoted fields, preserving each record's position in its file.

    Files of any size are read in parallel. `record_no` and `first_line` are 1-based record and line numbers per file.
    An unclosed quote or a record with the wrong number of fields raises an error, so no record is silently dropped.
    """
    records = read_records(spark, [path], StructType.fromDDL(TEXT_SCHEMA))
    return records.select(
        "record.text_id", "record.corpus", "record_no", "first_line", "record.body"
    )
