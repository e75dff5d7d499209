"""Pipeline that turns raw documents into the token ids of a clean training corpus.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input tables.
Every stage except the last returns a subset of its input rows with all columns unchanged, including extra ones.
Null text is treated as empty, null ids sort last, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftwork.llm.decontamination import drop_contaminated
from siftwork.llm.documents import read_corpus
from siftwork.llm.exact_dedup import drop_exact_duplicates
from siftwork.llm.jobs import encode_with_digests, fit_quality_model
from siftwork.llm.near_dedup import drop_near_duplicates
from siftwork.sources.workspace import Workspace


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on the labelled documents in `sf_dir`."""
    return fit_quality_model(spark, sf_dir).accepted(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts (including repeated rows) ignoring whitespace; keep the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of texts with five-word shingle similarity >= 0.8."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item in `sf_dir`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to `token_ids`, decode it back, and compute digests of both results."""
    return encode_with_digests(docs)


PIPELINE_STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet.

    Rerunning with the same `out_dir` resumes after the last completed stage, so use a new directory for new input.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = workspace.keep(name, partial(stage, spark, docs, sf_dir))
    return docs
