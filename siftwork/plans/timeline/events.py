"""Timestamp normalization for comments, visits, impressions and leads, whose source formats differ."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.dates import (
    epoch_to_local_timestamp,
    parse_epoch_seconds,
    valid_epoch_or_null,
)
from siftwork.sources.tables import read_table

# Maps each source to its table name, ID column and timestamp column.
EVENT_SOURCES = {
    "comment": ("forum_comments", "comment_id", "created_utc"),
    "visit": ("visits", "row_id", "visit_start_time"),
    "impression": ("impressions", "impression_id", "timestamp_impression"),
    "lead": ("loan_leads", "lead_id", "lead_creation_date"),
}


def event_local_times(
    spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Return the epoch seconds, and the local time and date in `zone`, of every comment, visit, impression and lead.

    Numeric values are epoch seconds. Strings without a UTC offset are interpreted as local times in `zone`. All three
    results are null for a timestamp that is missing, unparseable or outside the UTC years 1970 to 9999.
    """

    def read_event_times(source: str) -> DataFrame:
        table_name, id_col, time_col = EVENT_SOURCES[source]
        df = read_table(spark, data_dir, table_name)
        seconds = (
            parse_epoch_seconds(time_col, zone)
            if dict(df.dtypes)[time_col] == "string"
            else F.col(time_col)
        )
        return df.select(F.lit(source), F.col(id_col).cast("string"), seconds).toDF(
            "source", "record_id", "seconds"
        )

    local_time = epoch_to_local_timestamp("seconds", zone)
    return reduce(DataFrame.union, map(read_event_times, EVENT_SOURCES)).select(
        "source",
        "record_id",
        valid_epoch_or_null("seconds").alias("epoch_seconds"),
        local_time.alias("local_time"),
        local_time.cast("date").alias("local_date"),
    )
