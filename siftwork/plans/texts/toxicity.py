"""Multi-label toxicity classification of discussion comments, with six independent labels."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.strings import words
from siftwork.operators.metrics import log_loss_by_class
from siftwork.operators.models import (
    TERM_BUCKETS,
    Examples,
    with_hashed_terms,
    with_scores,
)
from siftwork.operators.multilabel import fit_logistic_per_label
from siftwork.operators.splits import with_subsets
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.delimited import read_csv_tables
from siftwork.sources.workspace import Workspace, checkpoint

TOXICITY_LABELS = (
    "toxic",
    "severe_toxic",
    "obscene",
    "threat",
    "insult",
    "identity_hate",
)
TEST_SCHEMA = "text_id bigint, body string"
TRAIN_SCHEMA = ", ".join([TEST_SCHEMA, *(f"{label} int" for label in TOXICITY_LABELS)])


def predict_toxicity(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    out_dir: str | None = None,
    iterations: int = 100,
    buckets: int = TERM_BUCKETS,
    multiline: bool = True,
) -> DataFrame:
    """Predict the probability of each of the six toxicity labels for every comment in the train and test CSVs.

    Labels are not mutually exclusive, so each has its own logistic regression model. All six use the
    same term features, hashed into `buckets` dimensions. Writes `validation` and `submission`.
    """
    train, test = read_csv_tables(
        spark, (train_path, TRAIN_SCHEMA), (test_path, TEST_SCHEMA), multiline=multiline
    )
    comments = repartition_for_parallelism(
        train.unionByName(test, allowMissingColumns=True)
    )
    features = checkpoint(
        with_hashed_terms(comments, words("body"), buckets).drop("body")
    )
    has_valid_labels = reduce(
        and_, [F.col(label).isin(0, 1) for label in TOXICITY_LABELS]
    )
    dataset = with_subsets(features, ["text_id"], has_valid_labels, valid_share=0.1)

    examples = Examples.of(
        dataset.where(F.col("subset") == "train"),
        TOXICITY_LABELS[0],
        keep=TOXICITY_LABELS,
    )
    predictors = fit_logistic_per_label(examples, TOXICITY_LABELS, 0.003, iterations)
    prob_cols = {label: f"p_{label}" for label in TOXICITY_LABELS}
    scored = checkpoint(
        with_scores(dataset, dict(zip(prob_cols.values(), predictors))).drop("features")
    )

    true_class_probs = [
        F.abs(1 - F.col(label) - F.col(prob_col)).alias(label)
        for label, prob_col in prob_cols.items()
    ]
    validation_probs = scored.where(F.col("subset") == "valid").unpivot(
        [], true_class_probs, "kind", "probability"
    )
    predictions = scored.select(
        "text_id",
        "subset",
        *[F.col(prob_col).alias(label) for label, prob_col in prob_cols.items()],
    )
    Workspace(spark, out_dir).export_all(
        validation=log_loss_by_class(validation_probs, "probability", "kind"),
        submission=predictions.where(F.col("subset") == "test").drop("subset"),
    )
    return predictions
