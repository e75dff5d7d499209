"""Streaming inference on machine telemetry with a saved detection model."""

from pyspark.sql import DataFrame, SparkSession

from siftwork.operators.models import Predictor
from siftwork.plans.machines.features import KEY
from siftwork.sources.tables import SCHEMAS
from siftwork.sources.workspace import Workspace
from siftwork.streaming.runner import read_file_stream, catch_up


def score_arriving_machines(
    spark: SparkSession,
    inbox: str,
    model_path: str,
    out_dir: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append the detection probability of each incoming machine to the `scores` table exactly once.

    `model_path` is a `model` version saved by `train_detection_model`.
    """
    workspace = Workspace(spark, out_dir)
    machines_df = read_file_stream(spark, inbox, SCHEMAS["machines"], files_per_batch)
    scores_df = Predictor.load(model_path).score(machines_df).select(KEY, "probability")
    catch_up(
        scores_df.writeStream.format("parquet").option(
            "path", workspace.path("scores")
        ),
        workspace,
    )
    return spark.read.schema(scores_df.schema).parquet(workspace.path("scores"))
