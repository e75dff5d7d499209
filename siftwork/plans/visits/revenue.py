"""Revenue aggregation and prediction per store visitor."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwork.functions.columns import with_columns_evaluated_once
from siftwork.functions.json_text import json_fields
from siftwork.functions.numbers import log_or_zero, parse_number
from siftwork.operators.boosting import Boosting, Squared, boost_on_train
from siftwork.operators.encoding import OrdinalEncoder, with_encoded_fields
from siftwork.operators.metrics import regression_errors
from siftwork.operators.models import with_features
from siftwork.operators.splits import with_subsets
from siftwork.plans.visits.categories import start_time_columns, traffic_group_columns
from siftwork.plans.visits.fields import (
    REVENUE_FIELD,
    entries,
    field,
    field_routes,
    parse_visits,
)
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import Workspace, checkpoint


def _read_visits_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = repartition_for_parallelism(read_table(spark, data_dir, "visits"))
    parsed = with_columns_evaluated_once(
        visits, totals=json_fields("totals", {"transactionRevenue": "string"})
    )
    return parsed.withColumn(
        "revenue", parse_number(F.col("totals.transactionRevenue"))
    )


def _sum_non_negative(column: str) -> Column:
    return F.sum(F.greatest(F.col(column), F.lit(0.0)))


def visitor_log_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and log revenue per store visitor, with zero for visitors who made no purchases."""
    return (
        _read_visits_with_revenue(spark, data_dir)
        .groupBy("full_visitor_id")
        .agg(
            F.count("*").alias("n_visits"),
            F.count("revenue").alias("n_paid"),
            _sum_non_negative("revenue").alias("total_revenue"),
        )
        .withColumn("log_revenue", log_or_zero("total_revenue"))
    )


def visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each visit dataset: size, date range, buyers, and visitors shared with other datasets."""
    session_counts = (
        read_table(spark, data_dir, "visits")
        .groupBy("dataset")
        .agg(F.count_distinct("session_id").alias("n_sessions"))
    )
    visitor_stats = (
        _read_visits_with_revenue(spark, data_dir)
        .groupBy("full_visitor_id", "dataset")
        .agg(
            F.count("*").alias("n_visits"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            (F.count("revenue") > 0).alias("bought"),
        )
        .withColumn(
            "shared", F.count("*").over(Window.partitionBy("full_visitor_id")) > 1
        )
    )
    dataset_stats = visitor_stats.groupBy("dataset").agg(
        F.sum("n_visits").alias("n_visits"),
        F.count("*").alias("n_visitors"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_if("bought").alias("n_buyers"),
        F.count_if("shared").alias("n_shared_visitors"),
        F.count_if(F.col("bought") & F.col("shared")).alias("n_shared_buyers"),
    )
    return dataset_stats.join(session_counts, "dataset").select(
        *dataset_stats.columns[:3], "n_sessions", *dataset_stats.columns[3:]
    )


def _encode_visits(
    parsed: DataFrame, workspace: Workspace
) -> tuple[DataFrame, list[str]]:
    """Encode training visits that have `revenue` and all test visits; return them with the feature column names."""
    routes = checkpoint(field_routes(parsed).select("column_name", "route"))
    if not routes.where(
        (F.col("column_name") == REVENUE_FIELD) & (F.col("route") != "target")
    ).isEmpty():
        raise ValueError("revenue must not be a feature")

    group_columns = traffic_group_columns(
        field("device_browser"),
        field("traffic_source_adContent"),
        field("traffic_source_source"),
    )
    derived_columns = {
        **group_columns,
        **start_time_columns(),
        "revenue": parse_number(field(REVENUE_FIELD)),
    }
    is_train_purchase = (F.col("dataset") == "train") & F.col("revenue").isNotNull()
    visits = workspace.save(
        "flat_visits",
        parsed.withColumns(derived_columns).where(
            is_train_purchase | (F.col("dataset") == "test")
        ),
    )

    categorical_cols = ["channel_grouping", *group_columns]
    encoded_cols = [f"{name}_code" for name in categorical_cols]
    fields = visits.select("row_id", F.inline(entries()))
    encoded = with_encoded_fields(
        OrdinalEncoder(visits, categorical_cols).apply(visits, encoded_cols),
        "row_id",
        fields,
        routes,
        "fields",
    )
    return encoded, ["visit_number", *start_time_columns(), *encoded_cols, "fields"]


def visitor_revenue_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rounds: int = 6_000
) -> DataFrame:
    """Predict each store visitor's log total revenue, from raw visits to a submission file.

    The model is trained on the untransformed revenue of visits with a purchase, so that per-visitor sums are unbiased.
    Writes `flat_visits`, `model`, `validation` and `submission`.
    """
    workspace = Workspace(spark, out_dir)
    parsed = checkpoint(
        parse_visits(repartition_for_parallelism(read_table(spark, data_dir, "visits")))
    )
    encoded, feature_cols = _encode_visits(parsed, workspace)
    features_df = with_features(encoded, feature_cols).select(
        "row_id", "dataset", "full_visitor_id", "revenue", "features"
    )
    visits = with_subsets(
        checkpoint(features_df), ["row_id"], F.col("dataset") == "train"
    )

    model = boost_on_train(
        visits,
        ["row_id"],
        "revenue",
        Squared(),
        Boosting(depth=5, rate=0.05, rounds=rounds),
    )
    workspace.write("model", partial(model.save, spark))

    is_validation = F.col("subset") == "valid"
    predictions = checkpoint(
        model.score(visits.where(F.col("subset") != "train"), "predicted")
        .groupBy("subset", "full_visitor_id")
        .agg(
            F.count("*").alias("n_visits"),
            log_or_zero(_sum_non_negative("predicted")).alias("predicted_log_revenue"),
            F.when(is_validation, log_or_zero(_sum_non_negative("revenue"))).alias(
                "actual_log_revenue"
            ),
        )
    )
    workspace.export_all(
        validation=regression_errors(
            predictions.where(is_validation),
            "actual_log_revenue",
            "predicted_log_revenue",
        ),
        submission=predictions.where(~is_validation).select(
            "full_visitor_id", "predicted_log_revenue"
        ),
    )
    return predictions
