"""Citation link prediction with a classifier trained on labelled paper pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.numbers import to_indicator, ratio_or_zero
from siftwork.functions.strings import tokens
from siftwork.operators.metrics import (
    find_best_f1_cutoff,
    classification_report,
    roc_curve,
)
from siftwork.operators.models import (
    Predictor,
    fit_on_train,
    make_logistic_regression,
    with_features,
)
from siftwork.operators.splits import exact_holdout
from siftwork.plans.citations.pairs import PAIR_KEYS, build_labelled_pairs
from siftwork.plans.citations.similarity import (
    TEXT_FIELDS,
    format_list_literal,
    read_stemmed_papers,
)
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import Workspace, checkpoint


def _stem_cosine_similarity(field: str) -> Column:
    """Return the cosine similarity of two papers' stem sets. Unlike sequence alignment, this takes linear time."""
    left_col = f"{field}_stems"
    right_col = f"other_{field}_stems"
    return ratio_or_zero(
        F.size(F.array_intersect(left_col, right_col)),
        F.sqrt(F.size(left_col)) * F.sqrt(F.size(right_col)),
    )


def _build_pair_examples(papers: DataFrame) -> DataFrame:
    stem_sets = {
        f"{field}_stems": F.array_distinct(tokens(f"{field}_stems"))
        for field in TEXT_FIELDS
    }
    features = {
        "log_shared_authors": F.log1p("shared_authors"),
        "log_days_apart": F.log1p(F.greatest("date_diff", F.lit(0))),
        **{f"{field}_overlap": _stem_cosine_similarity(field) for field in TEXT_FIELDS},
    }
    pairs = build_labelled_pairs(papers.withColumns(stem_sets)).withColumns(features)
    examples = checkpoint(
        with_features(pairs, list(features)).select(*PAIR_KEYS, "label", "features")
    )
    is_labelled = F.col("label").isNotNull()
    split_by_paper = exact_holdout(
        examples.where(is_labelled).select("pmid").distinct(), ["pmid"]
    )
    return examples.withColumn(
        "subset", F.when(is_labelled, split_by_paper).otherwise("test")
    )


def citation_link_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every paper pair with the probability that the first paper cites the second.

    The train/validation split is grouped by citing paper. Citations are rare, so the decision threshold maximises
    F1 on the training pairs instead of being 0.5. Writes `validation` and, for the test papers, `submission`.
    """
    examples = _build_pair_examples(read_stemmed_papers(spark, data_dir))
    predictor = fit_on_train(examples, "label", make_logistic_regression())
    if predictor.is_constant:
        predictor = Predictor.constant(0.5)
    scored = checkpoint(predictor.score(examples).drop("features"))

    cutoff = find_best_f1_cutoff(
        roc_curve(scored.where(F.col("subset") == "train"), "label", "probability")
    )
    predictions = scored.withColumn(
        "predicted", to_indicator(F.col("probability") >= F.lit(cutoff).cast("double"))
    )
    ref_lists = (
        predictions.where((F.col("subset") == "test") & (F.col("predicted") == 1))
        .groupBy("pmid")
        .agg(F.sort_array(F.collect_list("other_pmid")).alias("cited"))
    )
    test_papers = (
        read_table(spark, data_dir, "papers")
        .where(F.col("ref_list").isNull())
        .select("pmid")
    )
    all_ref_lists = test_papers.join(ref_lists, "pmid", "left").withColumn(
        "cited", F.coalesce("cited", F.array())
    )
    Workspace(spark, out_dir).export_all(
        validation=classification_report(
            predictions.where(F.col("subset") == "valid"),
            "label",
            "predicted",
            ["subset"],
        ),
        submission=all_ref_lists.select("pmid", format_list_literal("cited")),
    )
    return scored
