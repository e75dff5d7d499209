"""Integer quantization of embeddings, so that scores, distances and sums are exact regardless of evaluation order."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantize_embeddings(
    embeddings: DataFrame, scale: int, *extra_cols: Column | str
) -> DataFrame:
    """Return `vec_id`, `extra_cols` and a `vector` column holding floor(`scale` * x) for each x in `embedding`.

    Rows whose embedding is null, or has a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(scale * x))
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"), *extra_cols, vector.alias("vector")
    )
