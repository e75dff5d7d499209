"""Date and local timestamp expressions. All results are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, evaluate_once, named

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799

# All log timestamps use the same time zone, so the optional offset can be ignored.
LOG_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(?:\+5:30)?\z"
)
ZONED_TIMESTAMP_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(Z|GMT|([+-])([0-9]{1,2}):([0-5][0-9]))?\z"
MAX_OFFSET_SECONDS = 18 * 3_600
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{2}\z"

TIME_PART_EXTRACTORS = {
    "weekday": F.weekday,
    "day": F.dayofmonth,
    "month": F.month,
    "hour": F.hour,
    "minute": F.minute,
    "second": F.second,
}


def valid_epoch_or_null(seconds: ColumnOrName) -> Column:
    """Return the epoch seconds, or null if they fall outside the UTC years 1970 to 9999."""
    return F.when(named(seconds).between(0, MAX_EPOCH_SECONDS), named(seconds))


def epoch_to_date(column: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in `zone`; null outside the UTC years 1970 to 9999."""
    if zone != "UTC":
        return epoch_to_local_timestamp(column, zone).cast("date")
    return F.date_from_unix_date(
        (valid_epoch_or_null(column) / SECONDS_PER_DAY).cast("int")
    )


def epoch_to_local_timestamp(column: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a local timestamp in `zone`; null outside the UTC years 1970 to 9999."""
    utc_ts = epoch_to_date(column).cast("timestamp_ntz") + F.make_dt_interval(
        secs=named(column) % SECONDS_PER_DAY
    )
    return (
        utc_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    )


def parse_epoch_seconds(
    column: ColumnOrName, zone: str = "UTC", formats: Sequence[str] = ()
) -> Column:
    """Parse a string to epoch seconds after trimming spaces; null if it cannot be parsed.

    Accepts `dd/MM/yy`, `yyyy-MM-dd HH:mm:ss` (separated by `T` or a space, with an optional `Z`, `GMT` or offset
    up to 18:00), or any Spark datetime pattern in `formats`. Values without an offset are read as local time in
    `zone`. Ambiguous or nonexistent local times (e.g. at a DST change) use the offset from before the transition.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def to_epoch_seconds(text: Column) -> Column:
        ts_text, suffix, sign, hours, minutes = (
            F.regexp_extract(text, ZONED_TIMESTAMP_PATTERN, group)
            for group in range(1, 6)
        )
        fallbacks = [
            F.to_timestamp_ntz(_parseable_or_null(text, pattern), F.lit(pattern))
            for pattern in formats
        ]
        local_ts = F.coalesce(
            ts_text.try_cast("timestamp_ntz"),
            parse_day_first_date(text).cast("timestamp_ntz"),
            *fallbacks,
        )
        abs_offset = F.coalesce(
            3_600 * hours.try_cast("int") + 60 * minutes.try_cast("int"), F.lit(0)
        )
        offset = F.when(
            abs_offset <= MAX_OFFSET_SECONDS,
            F.when(sign == "-", -abs_offset).otherwise(abs_offset),
        )
        zoned_seconds = seconds_between(
            epoch, F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)
        )
        return F.when(suffix == "", zoned_seconds).otherwise(
            seconds_between(epoch, local_ts) - offset
        )

    return evaluate_once(F.trim(named(column)), to_epoch_seconds)


def _parseable_or_null(text: Column, pattern: str) -> Column:
    return F.when(F.try_to_timestamp(text, F.lit(pattern)).isNotNull(), text)


def parse_log_timestamp(column: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, separated by `T` or a space and with an optional `+5:30`; null if invalid."""
    return F.regexp_extract(named(column), LOG_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def parse_day_first_date(column: ColumnOrName, first_year: int = 1969) -> Column:
    """Parse `dd/MM/yy` to a date in the 100-year window starting at `first_year`; null if invalid."""
    text = named(column)
    day, month, short_year = (F.substring(text, start, 2) for start in (1, 4, 7))
    year = first_year + F.pmod(short_year.try_cast("int") - first_year, F.lit(100))
    iso_date = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(text.rlike(DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))


def extract_time_parts(column: ColumnOrName, parts: Sequence[str]) -> Column:
    """Extract the given timestamp parts as an array (Monday is weekday 0); null for a null timestamp."""
    timestamp = named(column)
    return F.when(
        timestamp.isNotNull(),
        F.array(*[TIME_PART_EXTRACTORS[part](timestamp) for part in parts]),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two local timestamps."""
    return (named(end) - named(start)).cast("bigint")
