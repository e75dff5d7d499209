"""Column profiling and feature selection for wide security telemetry tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators.profiling import (
    count_levels_by_class,
    describe,
    estimate_quartiles,
    profile_columns,
    drop_uninformative_columns,
)
from siftwork.operators.reshaping import numeric_columns, text_columns
from siftwork.operators.statistics import (
    anova_f_scores,
    chi_squared_scores,
    correlations,
    select_k_best,
)
from siftwork.plans.machines.features import (
    KEY,
    LABEL,
    is_labelled,
    numeric_features,
    read_machines,
)
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.workspace import Workspace, checkpoint


def machine_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per numeric column, for train and test."""
    machines = read_machines(spark, data_dir)
    dataset = F.when(F.col(LABEL).isNull(), "test").otherwise("train")
    return describe(
        machines.withColumn("dataset", dataset),
        numeric_features(machines),
        by=["dataset"],
    )


def machine_quartile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column in one pass, for a quick look at a very large table."""
    machines = read_machines(spark, data_dir)
    return estimate_quartiles(
        repartition_for_parallelism(machines), numeric_features(machines)
    )


def machine_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every column and write `pruned`, the table without its constant and mostly missing columns."""
    machines = read_machines(spark, data_dir)
    profile = checkpoint(profile_columns(machines, exclude=[KEY, LABEL]))
    Workspace(spark, out_dir).save(
        "pruned", drop_uninformative_columns(machines, profile)
    )
    return profile


def machine_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each string column's categorical levels between train and test, flagging those found in only one."""
    machines = read_machines(spark, data_dir)
    split_filters = {
        "n_train": F.col(LABEL).isNotNull(),
        "n_test": F.col(LABEL).isNull(),
    }
    train_count, test_count = machines.agg(
        *map(F.count_if, split_filters.values())
    ).collect()[0]
    side = (
        F.when(F.col("n_test") == 0, "train_only")
        .when(F.col("n_train") == 0, "test_only")
        .otherwise("both")
    )
    return count_levels_by_class(
        machines, text_columns(machines, exclude=[KEY]), split_filters
    ).withColumns(
        {
            "side": side,
            "train_share": F.try_divide("n_train", F.lit(train_count)),
            "test_share": F.try_divide("n_test", F.lit(test_count)),
        }
    )


def machine_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric columns, flagging those redundant with an earlier column."""
    machines = read_machines(spark, data_dir)
    return correlations(
        repartition_for_parallelism(machines), numeric_columns(machines)
    )


def machine_k_best_features(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank numeric features by ANOVA F-score against the label and select the top `k`."""
    labelled = read_machines(spark, data_dir).where(is_labelled())
    return select_k_best(
        anova_f_scores(labelled, numeric_features(labelled), LABEL), "f_score", k
    )


def machine_chi_squared_features(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank non-negative features by a chi-squared test against the label and select the top `k`."""
    labelled = read_machines(spark, data_dir).where(is_labelled())
    return select_k_best(
        chi_squared_scores(labelled, numeric_features(labelled), LABEL),
        "chi_squared",
        k,
    )
