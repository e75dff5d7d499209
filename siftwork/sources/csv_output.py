"""CSV writer and dialect options for job output."""

from pyspark.sql import DataFrame

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim values on write.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files with a header to a new directory. Nulls become empty fields; empty strings are quoted."""
    table.write.options(**CSV_WRITE_OPTIONS, sep=sep, lineSep="\n").csv(path)
