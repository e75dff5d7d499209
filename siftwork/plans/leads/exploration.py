"""Exploratory analysis of loan leads: chart data, frequency tables and multicollinearity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators import charts
from siftwork.operators.metrics import roc_curve
from siftwork.operators.profiling import count_levels_by_class, crosstab
from siftwork.operators.splits import bernoulli_holdout, exact_holdout
from siftwork.operators.statistics import variance_inflation_factors
from siftwork.plans.leads.features import (
    AMOUNT_COLUMNS,
    ORDINAL_COLUMNS,
    ONE_HOT_COLUMNS,
    is_labelled,
    read_leads,
)
from siftwork.sources.workspace import Workspace


def lead_rate_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram of interest rates."""
    return charts.histogram(read_leads(spark, data_dir), "interest_rate", bins)


def lead_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) of loan amounts per source category."""
    return charts.box_stats(
        read_leads(spark, data_dir), "loan_amount", by="source_category"
    )


def lead_amount_density(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Estimate the kernel density of loan amounts per source category, for violin and facet plots."""
    curves = charts.density(
        read_leads(spark, data_dir), ["loan_amount"], "source_category", points
    )
    return curves.toDF("source_category", "point", "bandwidth", "x", "density")


def lead_joint_density(
    spark: SparkSession, data_dir: str, points: int = 25
) -> DataFrame:
    """Estimate the joint density of loan amount and interest rate per source category, for contour plots."""
    return charts.density(
        read_leads(spark, data_dir),
        ["loan_amount", "interest_rate"],
        "source_category",
        points,
    )


def lead_hexbin(spark: SparkSession, data_dir: str, grid_size: int = 15) -> DataFrame:
    """Count leads per hexagonal bin of loan amount against monthly instalment (EMI)."""
    return charts.hexbin(read_leads(spark, data_dir), "loan_amount", "emi", grid_size)


def lead_pair_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute 2D histograms for pairs of amount columns per source category, as a substitute for scatter plots."""
    columns = ["existing_emi", "loan_amount", "monthly_income"]
    return charts.pair_grid(
        read_leads(spark, data_dir), columns, "source_category", bins
    )


def lead_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declined and approved leads per category level, and compute each level's approval rate."""
    class_conditions = {
        "n_declined": F.col("approved") == 0,
        "n_approved": F.col("approved") == 1,
    }
    labelled = read_leads(spark, data_dir).where(is_labelled())
    counts = count_levels_by_class(
        labelled, [*ONE_HOT_COLUMNS, *ORDINAL_COLUMNS], class_conditions
    )
    return counts.withColumn(
        "approval_rate",
        F.col("n_approved") / (F.col("n_declined") + F.col("n_approved")),
    )


def lead_source_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate bank type against source category with mean amounts; writes the wide CSV `counts`."""
    mean_columns = ["loan_amount", "existing_emi", "emi"]
    cells, wide_counts = crosstab(
        read_leads(spark, data_dir),
        "primary_bank_type",
        "source_category",
        mean_columns,
    )
    Workspace(spark, out_dir).export_wide("counts", wide_counts)
    return cells


def lead_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each amount column to measure multicollinearity."""
    return variance_inflation_factors(read_leads(spark, data_dir), AMOUNT_COLUMNS)


def lead_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for approval, using monthly income as the score."""
    curve = roc_curve(read_leads(spark, data_dir), "approved", "monthly_income")
    return curve.select("threshold", "tp", "fp", "tpr", "fpr")


def lead_holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled leads to deterministic train/validation splits, by exact fraction and by Bernoulli sampling."""
    labelled = read_leads(spark, data_dir).where(is_labelled())
    exact_split = exact_holdout(labelled, ["lead_id"])
    bernoulli_split = bernoulli_holdout(["lead_id"])
    return labelled.select(
        "lead_id",
        exact_split.alias("exact_subset"),
        bernoulli_split.alias("chance_subset"),
    )
