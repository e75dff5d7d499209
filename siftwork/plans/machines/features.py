"""Feature engineering for wide security telemetry: one-hot encoding, z-scores and stratified splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.operators.encoding import (
    LevelOneHotEncoder,
    Scaler,
    collapse_levels,
    active_one_hot_names,
)
from siftwork.operators.reshaping import numeric_columns
from siftwork.operators.splits import with_stratified_folds, with_subsets
from siftwork.session import map_concurrently
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import Workspace

KEY = "machine_identifier"
LABEL = "has_detections"
VALID_SHARE = 0.33
NUM_FOLDS = 3

# Frequent levels to keep for categorical columns with a long tail of rare values.
KEPT_LEVELS = {
    "os_ver": ("10.0.0.0", "6.3.0.0", "6.1.1.0"),
    "chassis_type": (
        "Notebook",
        "Desktop",
        "Laptop",
        "Portable",
        "AllinOne",
        "MiniTower",
    ),
    "smart_screen": ("RequireAdmin", "ExistsNotSet", "Off", "Warn", "Prompt", "Block"),
    "form_factor": (
        "Notebook",
        "Desktop",
        "Convertible",
        "AllInOne",
        "Detachable",
        "PCOther",
        "LargeTablet",
    ),
    "os_edition": ("Core", "Professional", "CoreSingleLanguage", "CoreCountrySpecific"),
    "flight_ring": ("Retail", "NOT_SET", "Unknown"),
}
CATEGORICAL_COLUMNS = (
    *KEPT_LEVELS,
    "product_name",
    "platform",
    "processor",
    "os_branch",
    "disk_type",
    "activation_channel",
)

# Numeric columns that are mostly null or redundant with another column.
DROPPED_NUMERIC_COLUMNS = (
    "s_mode",
    "threshold_opt_in",
    "default_browser_code",
    "ui_locale_code",
    "os_build_number",
    "resolution_vertical",
)


def read_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machines")


def is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def numeric_features(machines: DataFrame) -> list[str]:
    return numeric_columns(machines, exclude=[LABEL])


def selected_numeric_features(machines: DataFrame) -> list[str]:
    return numeric_columns(machines, exclude=[LABEL, *DROPPED_NUMERIC_COLUMNS])


def with_collapsed_levels(machines: DataFrame) -> DataFrame:
    """Collapse the rare levels of each column in `KEPT_LEVELS`."""
    return machines.withColumns(
        {name: collapse_levels(name, levels) for name, levels in KEPT_LEVELS.items()}
    )


def validate_feature_schema(train: DataFrame, test: DataFrame) -> None:
    """Raise ValueError unless both DataFrames have the same feature columns in the same order, all of them numeric."""
    feature_columns = [
        [column for column in df.columns if column not in (KEY, LABEL)]
        for df in (train, test)
    ]
    if (
        not feature_columns[0]
        == feature_columns[1]
        == numeric_features(train)
        == numeric_features(test)
    ):
        raise ValueError(
            f"train and test need the same numeric features: {train.dtypes} and {test.dtypes}"
        )


def machine_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the selected numeric and one-hot features from the telemetry; writes the wide tables `train` and `test`."""
    workspace = Workspace(spark, out_dir)
    machines = with_collapsed_levels(read_machines(spark, data_dir))
    encoder = LevelOneHotEncoder(machines, CATEGORICAL_COLUMNS)
    base_columns = [KEY, *selected_numeric_features(machines)]
    has_label = F.col(LABEL).isNotNull()

    def move_label_last(df: DataFrame) -> DataFrame:
        return df.select(
            *map(named, sorted(df.columns, key=lambda column: column == LABEL))
        )

    def save_subset(name: str) -> DataFrame:
        condition, columns = (
            (has_label, [*base_columns, LABEL])
            if name == "train"
            else (~has_label, base_columns)
        )
        workspace.save_wide(
            name,
            map(
                move_label_last,
                encoder.wide(
                    repartition_for_parallelism(machines.where(condition)), columns
                ),
            ),
        )
        return workspace.load(name)

    validate_feature_schema(*map_concurrently(spark, save_subset, ["train", "test"]))
    return machines.select(
        KEY,
        active_one_hot_names(CATEGORICAL_COLUMNS).alias("hot_levels"),
        F.lit(encoder.count).alias("n_flags"),
        LABEL,
    )


def machine_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise numeric columns to z-scores using training set statistics, imputing and flagging missing values."""
    machines = read_machines(spark, data_dir)
    scaler = Scaler.fit(
        machines.where(F.col(LABEL).isNotNull()), numeric_features(machines)
    )
    return machines.select(
        KEY,
        scaler.scaled().alias("scaled"),
        scaler.missing_flags().alias("missing_flags"),
    )


def machine_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled machine a train/validation subset and a cross-validation fold, both stratified by label."""
    labelled = read_machines(spark, data_dir).where(F.col(LABEL).isNotNull())
    split_df = with_subsets(
        labelled.select(KEY, LABEL), [KEY], F.lit(True), VALID_SHARE, by=LABEL
    )
    return with_stratified_folds(split_df, [KEY], NUM_FOLDS, by=LABEL)
