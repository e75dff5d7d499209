"""Readers for CSV, TSV and line-delimited text files."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from siftwork.functions.columns import named
from siftwork.functions.numbers import parse_integer
from siftwork.session import map_concurrently
from siftwork.sources.csv_output import CSV_WRITE_OPTIONS
from siftwork.sources.multiline import read_records

Paths = str | Sequence[str]

# A Unicode noncharacter, used for reader options that cannot be disabled and must never match real data.
SENTINEL_CHAR = chr(0xFFFF)
INFERRED_TYPES = ("int", "bigint", "double", "timestamp")


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read_multiline(
    spark: SparkSession, paths: list[str], schema: StructType | str | None, sep: str
) -> DataFrame:
    if schema is not None:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return read_records(spark, paths, struct_type, sep).select("record.*")
    raw_df = _read_multiline(
        spark,
        paths,
        spark.read.options(**CSV_WRITE_OPTIONS, sep=sep).csv(paths).schema,
        sep,
    )

    def infer_narrowest_type(column: Column) -> Column:
        cast_checks = [
            F.bool_and(F.when(column != "", column.try_cast(dtype).isNotNull()))
            for dtype in INFERRED_TYPES
        ]
        return F.coalesce(*map(F.when, cast_checks, INFERRED_TYPES), F.lit("string"))

    dtypes = raw_df.agg(
        *[infer_narrowest_type(named(name)) for name in raw_df.columns]
    ).first()
    return raw_df.select(
        *[
            named(name).try_cast(dtype).alias(name)
            for name, dtype in zip(raw_df.columns, dtypes)
        ]
    )


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files or shards with a header into one DataFrame, inferring types if no `schema` is given.

    Each line is a record, regardless of line ending. Set `multiline` if quoted values may contain line breaks; the
    files are then parsed eagerly by `read_records`. In both modes, large files are split across tasks, and a malformed
    record or a header that does not match the schema raises an error regardless of which columns are selected.
    """
    if multiline:
        return _read_multiline(spark, _as_list(paths), schema, sep)
    strict_options = {
        "mode": "FAILFAST",
        "columnPruning": False,
        "enforceSchema": False,
    }
    reader = spark.read.options(
        **CSV_WRITE_OPTIONS, **strict_options, sep=sep, nullValue=SENTINEL_CHAR
    )
    return reader.csv(_as_list(paths), schema=schema, inferSchema=schema is None)


def read_csv_tables(
    spark: SparkSession,
    *table_specs: tuple[Paths, StructType | str],
    multiline: bool = False
) -> list[DataFrame]:
    """Read several tables concurrently with `read_csv`, each specified as a (paths, schema) pair."""
    return map_concurrently(
        spark, lambda spec: read_csv(spark, *spec, multiline=multiline), table_specs
    )


def read_well_formed_csv(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read unquoted CSV, dropping records with the wrong field count or a value that cannot be cast to its type.

    Spark's built-in check validates only the columns that a query uses, so `count()` can disagree
    with the rows returned. This reader validates every field, regardless of what is selected later.
    """
    fields = StructType.fromDDL(schema).fields
    raw_df = (
        spark.read.schema(
            StructType([StructField(field.name, StringType()) for field in fields])
        )
        .options(
            mode="DROPMALFORMED", columnPruning=False, quote=SENTINEL_CHAR, lineSep="\n"
        )
        .csv(_as_list(paths))
    )
    typed_columns = {
        field.name: (
            parse_integer(field.name, field.dataType)
            if isinstance(field.dataType, IntegralType)
            else named(field.name).try_cast(field.dataType)
        )
        for field in fields
        if field.dataType != StringType()
    }
    cast_checks = [
        named(name).isNull() | column.isNotNull()
        for name, column in typed_columns.items()
    ]
    return raw_df.where(reduce(and_, cast_checks, F.lit(True))).withColumns(
        typed_columns
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each line into a `raw_line` column, including blank lines. Only a line feed terminates a line."""
    return spark.read.text(_as_list(paths), lineSep="\n").select(
        F.col("value").alias("raw_line")
    )
