"""Feature engineering for loan leads, with the same encoding for labelled and unlabelled rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.functions.dates import parse_day_first_date
from siftwork.functions.numbers import finite, to_indicator
from siftwork.operators.encoding import (
    LevelOneHotEncoder,
    OrdinalEncoder,
    active_one_hot_names,
)
from siftwork.session import run_concurrently
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.delimited import read_csv_tables
from siftwork.sources.tables import SCHEMAS, read_table
from siftwork.sources.workspace import Workspace

AMOUNT_COLUMNS = (
    "monthly_income",
    "existing_emi",
    "loan_amount",
    "loan_period",
    "interest_rate",
    "emi",
)
ORDINAL_COLUMNS = {"city_code": "city_encoded", "employer_code": "employer_encoded"}
ONE_HOT_COLUMNS = (
    "gender",
    "city_category",
    "employer_category1",
    "employer_category2",
    "primary_bank_code",
    "primary_bank_type",
    "contacted",
    "lead_source",
    "source_category",
    "var1",
)

# Compute ages against a fixed date rather than the current date so that features are reproducible across runs.
AS_OF_DATE = "2018-01-20"


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_leads")


def is_labelled() -> Column:
    return F.col("approved").isin(0, 1)


def _derive_features(as_of: str) -> dict[str, Column]:
    as_of_date = F.lit(date.fromisoformat(as_of).isoformat()).cast("date")
    income, existing_emi, loan_amount, emi = map(
        finite, ("monthly_income", "existing_emi", "loan_amount", "emi")
    )
    return {
        "age": F.datediff(as_of_date, parse_day_first_date("dob")),
        "lead_age": F.datediff(as_of_date, parse_day_first_date("lead_creation_date")),
        "loan_emi_ratio": F.try_divide(loan_amount, emi),
        "loan_income_ratio": F.try_divide(loan_amount, income),
        "savings": income - existing_emi - emi,
        "is_new_emi_more": to_indicator(emi > existing_emi),
        "is_emi_missing": to_indicator(emi.isNull()),
    }


def lead_features(
    leads: DataFrame, workspace: Workspace, as_of: str = AS_OF_DATE
) -> tuple[DataFrame, list[str]]:
    """Save the wide table `features` and return the encoded leads (with a one-hot vector) and the feature names."""
    one_hot_encoder, ordinal_encoder = run_concurrently(
        leads.sparkSession,
        lambda: LevelOneHotEncoder(leads, ONE_HOT_COLUMNS),
        lambda: OrdinalEncoder(leads, list(ORDINAL_COLUMNS)),
    )
    numeric_exprs = {
        **_derive_features(as_of),
        **{column: finite(column) for column in AMOUNT_COLUMNS},
    }
    encoded = ordinal_encoder.apply(
        repartition_for_parallelism(leads), list(ORDINAL_COLUMNS.values())
    )
    features_df = encoded.withColumns(
        {**numeric_exprs, "hot_levels": active_one_hot_names(ONE_HOT_COLUMNS)}
    )
    feature_columns = [*ORDINAL_COLUMNS.values(), *numeric_exprs]
    workspace.save_wide(
        "features",
        one_hot_encoder.wide(
            features_df, ["lead_id", *feature_columns, "hot_levels", "approved"]
        ),
    )
    return one_hot_encoder.with_vector(features_df), [*feature_columns, "levels"]


def build_lead_features(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_DATE,
    multiline: bool = False,
) -> DataFrame:
    """Build ordinal, age, ratio and one-hot features from train and test CSV files of loan leads; writes `features`.

    The test file has no label column. The result lists the active one-hot features by name in `hot_levels`.
    """
    workspace = Workspace(spark, out_dir)
    schema = StructType.fromDDL(SCHEMAS["loan_leads"])
    test_schema = StructType([field for field in schema if field.name != "approved"])
    train, test = read_csv_tables(
        spark, (train_path, schema), (test_path, test_schema), multiline=multiline
    )
    lead_features(train.unionByName(test, allowMissingColumns=True), workspace, as_of)
    return workspace.load("features").select(
        "lead_id", *ORDINAL_COLUMNS.values(), *_derive_features(as_of), "hot_levels"
    )
