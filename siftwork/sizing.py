"""Size estimation for deciding what can be broadcast or collected and how many partitions to use."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from siftwork.functions.columns import named

BROADCAST_LIMIT_KEY = "spark.siftwork.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 << 20
MIN_BYTES_PER_TASK = 32 << 10
TARGET_BYTES_PER_TASK = 16 << 20
MIN_SPLIT_BYTES = 8 << 20
MAX_SPLIT_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 16
WORD_BYTES = 8
SPARSE_ENTRY_BYTES = 12


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate the bytes a value uses beyond its fixed-width slot in the row; return None for fixed-width types."""
    column, dtype = named(field.name), field.dataType
    if isinstance(dtype, StringType):
        return F.octet_length(column)
    if isinstance(dtype, AtomicType):
        return None
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return F.array_size(column).cast("long") * WORD_BYTES
    if isinstance(dtype, VectorUDT):
        return (
            F.array_size(F.unwrap_udt(column)["values"]).cast("long")
            * SPARSE_ENTRY_BYTES
        )
    return F.octet_length(column.cast("string"))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression for the approximate in-memory size of each row."""
    variable_sizes = [
        F.coalesce(size, F.lit(0))
        for size in map(_variable_length_bytes, df.schema)
        if size is not None
    ]
    return sum(
        variable_sizes,
        F.lit(ROW_OVERHEAD_BYTES + WORD_BYTES * len(df.columns)).cast("long"),
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES)))


def _is_plain_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"


def fits_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Check whether `df` fits within the session's broadcast limit, measuring it with one aggregation.

    `growth_factor` is the size of the structure that executors will build from `df`, as a multiple of its size.
    Unfiltered file scans whose file sizes already exceed the limit are rejected without being read.
    """
    limit = get_broadcast_limit(df.sparkSession)
    if _is_plain_scan(df) and estimate_table_bytes(df) > limit:
        return False
    return (
        growth_factor * (df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0)
        <= limit
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect small fitted state, such as column names; raise rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count: up to one per core with at least `min_per_task` each, or more to respect `max_per_task`."""
    return max(
        1,
        min(total_work // min_per_task, spark.sparkContext.defaultParallelism),
        -(-total_work // max_per_task),
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is adequate for choosing a task count but not for broadcasting."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a moderately sized scan to use idle cores before expensive per-row work.

    Skips the shuffle if the scan already uses most cores or is too small to benefit from a second task.
    Size alone does not determine parallelism, because Parquet files split only at row group boundaries.
    """
    size_bytes = estimate_table_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // MIN_BYTES_PER_TASK, num_cores)
    if num_partitions <= 1 or size_bytes >= num_cores * MAX_SPLIT_BYTES:
        return df
    if (
        size_bytes > MIN_SPLIT_BYTES
        and df.select(F.spark_partition_id()).distinct().count() > num_cores // 2
    ):
        return df
    return df.repartition(num_partitions)


def repartition_by_key(df: DataFrame, *key: str, at_least: int = 1) -> DataFrame:
    """Repartition by a unique key, so that later aggregations, windows and joins on it need no shuffle.

    The partition count is explicit because rows fan out afterwards: adaptive query execution would
    otherwise coalesce partitions based on their size before the fan-out. Callers that have measured the fan-out
    can set a minimum partition count with `at_least`.
    """
    size_bytes = estimate_table_bytes(df)
    spark = df.sparkSession
    partitions_for_cores = min(
        size_bytes // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    partitions_for_size = min(
        size_bytes // TARGET_BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return df.repartition(
        max(at_least, partitions_for_cores, partitions_for_size), *map(named, key)
    )
