"""The citation graph built from reference lists, its integrity checks, and labelled paper pairs for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.functions.lists import extract_digit_sequences, split_delimited
from siftwork.functions.strings import normalize_text
from siftwork.operators.joins import (
    with_other_prefix,
    join_lookup,
    pair_with_earlier_records,
)
from siftwork.sizing import repartition_for_parallelism
from siftwork.sources.tables import read_table
from siftwork.sources.workspace import Workspace, checkpoint

PAIR_KEYS = ("pmid", "other_pmid")


def _parse_cited_ids() -> Column:
    """Parse the distinct ids in `ref_list`, dropping digit sequences that overflow a bigint."""
    return F.array_distinct(
        F.array_compact(
            F.transform(
                extract_digit_sequences("ref_list"),
                lambda digits: digits.try_cast("bigint"),
            )
        )
    )


def _parse_author_names() -> Column:
    return F.array_remove(
        F.transform(split_delimited("author_str"), lambda name: normalize_text(name)),
        "",
    )


def build_labelled_pairs(papers: DataFrame) -> DataFrame:
    """Build paper pairs with the columns of both papers, plus `label`, `date_diff` and `shared_authors`.

    Training papers (those with a reference list) are paired with the papers they cite (label 1) and with the other
    earlier papers in their set (label 0). Test papers are paired with the earlier test papers in their set.
    """
    derived_cols = {
        "is_training": F.col("ref_list").isNotNull(),
        "cited": _parse_cited_ids(),
        "names": _parse_author_names(),
    }
    prepared = checkpoint(papers.withColumns(derived_cols).drop("ref_list"))

    training = prepared.where("is_training")
    edges = training.withColumn("other_pmid", F.explode("cited"))
    cited_pairs = join_lookup(
        edges,
        with_other_prefix(training.drop("is_training", "cited")),
        ["other_pmid"],
        "inner",
    )
    other_pairs = (
        pair_with_earlier_records(prepared, ["paper_set", "is_training"], "pub_date")
        .where(~F.array_contains("cited", F.col("other_pmid")))
        .withColumns(
            {
                "label": F.when(F.col("is_training"), 0),
                "other_paper_set": F.col("paper_set"),
            }
        )
        .drop("other_cited")
    )
    pair_features = {
        "date_diff": F.datediff("pub_date", "other_pub_date"),
        "shared_authors": F.size(F.array_intersect("names", "other_names")),
    }
    pairs = other_pairs.unionByName(cited_pairs.withColumn("label", F.lit(1)))
    return pairs.withColumns(pair_features).drop(*derived_cols, "other_names")


def citation_pair_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the labelled paper pairs. Writes training and test pairs, with both papers' attributes, to `pairs`."""
    pairs = Workspace(spark, out_dir).save(
        "pairs",
        build_labelled_pairs(
            repartition_for_parallelism(read_table(spark, data_dir, "papers"))
        ),
    )
    return pairs.select(*PAIR_KEYS, "label", "date_diff", "shared_authors")


def citation_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reference lists: find cited papers that are unknown or belong to another set."""
    training = read_table(spark, data_dir, "papers").where(
        F.col("ref_list").isNotNull()
    )
    edges = training.select(
        "pmid", "paper_set", F.explode(_parse_cited_ids()).alias("cited_id")
    )
    targets = training.select("pmid", "paper_set", F.lit(True)).toDF(
        "cited_id", "cited_set", "known"
    )
    is_same_set = (F.col("paper_set") == F.col("cited_set")).eqNullSafe(True)
    problem = F.when(F.col("known"), "other_set").otherwise("unknown")
    return (
        join_lookup(edges, targets, ["cited_id"])
        .where(~is_same_set)
        .select("pmid", "cited_id", problem.alias("problem"))
    )


def citation_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution and mean of the number of references per paper."""
    training = read_table(spark, data_dir, "papers").where(
        F.col("ref_list").isNotNull()
    )
    histogram = training.groupBy(
        F.size(extract_digit_sequences("ref_list")).alias("list_length")
    ).agg(F.count("*").alias("n_papers"))
    mean = histogram.agg(
        F.sum(F.col("list_length") * F.col("n_papers")) / F.sum("n_papers")
    )
    return histogram.withColumn("mean_length", mean.scalar())
