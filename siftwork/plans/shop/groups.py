"""Clustering and topic modelling of catalog products based on their search text."""

from pyspark.sql import Column, DataFrame, SparkSession

from siftwork.functions.strings import words
from siftwork.operators.clustering import with_clusters
from siftwork.operators.embeddings import WORD_VECTOR_SIZE, train_word_vectors
from siftwork.operators.pooling import VectorTable
from siftwork.operators.topics import with_topics
from siftwork.plans.shop.catalog import build_catalog
from siftwork.sizing import repartition_by_key
from siftwork.sources.workspace import Workspace, checkpoint

NUM_CLUSTERS = 30
NUM_TOPICS = 50
TOPIC_MODEL_PASSES = 50


def _words() -> Column:
    return words("search_text", keep_case=True)


def _texts(catalog: DataFrame) -> DataFrame:
    return checkpoint(repartition_by_key(catalog.select("id", "search_text"), "id"))


def cluster_products(catalog: DataFrame) -> DataFrame:
    """Return each product's `id`, k-means `cluster` and mean word `vector`."""
    texts = _texts(catalog)
    vectors = VectorTable(train_word_vectors(texts, _words()), WORD_VECTOR_SIZE)
    pooled = vectors.mean(texts, _words(), "vector").drop("search_text")
    return with_clusters(pooled, "vector", NUM_CLUSTERS).select(
        "id", "cluster", "vector"
    )


def assign_topics(catalog: DataFrame, passes: int = TOPIC_MODEL_PASSES) -> DataFrame:
    """Return each product's `id`, most probable `topic` and topic `weights`."""
    return with_topics(_texts(catalog), ["id"], _words(), NUM_TOPICS, passes).select(
        "id", "topic", "weights"
    )


def product_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group products into 30 clusters by mean word vector and write `product_vectors` and `clusters`."""
    workspace = Workspace(spark, out_dir)
    clustered = workspace.save(
        "product_vectors", cluster_products(build_catalog(spark, data_dir))
    )
    workspace.save("clusters", clustered.select("id", "cluster"))
    return clustered


def product_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    passes: int = TOPIC_MODEL_PASSES,
) -> DataFrame:
    """Fit a 50-topic model on the catalog, assign each product its most probable topic and write `topics`."""
    return Workspace(spark, out_dir).save(
        "topics", assign_topics(build_catalog(spark, data_dir), passes)
    )
