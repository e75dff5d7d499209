"""K-means clustering of documents represented as dense vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.operators.models import SEED
from siftwork.sources.workspace import checkpoint


def with_clusters(
    df: DataFrame, vector_col: str, n_clusters: int, max_iter: int = 20
) -> DataFrame:
    """Run k-means on an array column and add each row's `cluster`.

    Produces fewer than `n_clusters` clusters if there are not enough distinct vectors.
    """
    checkpointed_df = checkpoint(df)
    if checkpointed_df.isEmpty():
        return checkpointed_df.withColumn("cluster", F.lit(0))
    features_df = checkpointed_df.withColumn("_point", array_to_vector(vector_col))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=n_clusters,
        maxIter=max_iter,
        solver="row",
        seed=SEED,
    )
    return kmeans.fit(features_df).transform(features_df).drop("_point")
