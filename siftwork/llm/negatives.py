"""Hard negative mining for embedding training: find rows with a different label that score close to a positive.

Anchors are clustered by cosine similarity and split into blocks in cluster order; all rows are hash-partitioned into
shards. Each task processes one block and one shard, both bounded in size regardless of label skew or duplicates,
and searches them using candidate lists shared per cluster. It emits only its local top k per query, and Spark
merges the partial results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.matrices import flatten_to_numpy, lengths
from siftwork.llm.arrays import get_ragged_indices
from siftwork.llm.shared_lists import (
    SCORE_LIMIT,
    Points,
    find_top_k_in_bands,
    fit_spherical_kmeans,
)
from siftwork.operators.ordering import with_row_number, top_k
from siftwork.sizing import compute_num_tasks
from siftwork.sources.workspace import Scratch, checkpoint

ANCHORS_PER_CLUSTER, MAX_CLUSTERS = 64, 512
MIN_SHARD_ROWS = 200
MAX_ELEMENTS_PER_TILE = 1 << 22
SEARCH_RESULT_SCHEMA = "anchor long, band int, found_id long, score long"


def _to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, size: int, filler: int = 0
) -> np.ndarray:
    matrix = np.full((len(list_array), size), filler, np.int64)
    matrix[get_ragged_indices(lengths(list_array))] = flatten_to_numpy(list_array)
    return matrix


def _cluster_anchors(
    anchors_df: DataFrame, n_anchors: int, size: int, max_fit_rows: int
) -> DataFrame:
    """Add each anchor's `cluster` and a zero-based row number, `anchor`, ordered by cluster."""
    sample = (
        anchors_df.orderBy(F.xxhash64("vec_id"), "vector")
        .limit(max_fit_rows)
        .toArrow()["vector"]
    )
    n_clusters = min(math.ceil(n_anchors / ANCHORS_PER_CLUSTER), MAX_CLUSTERS)
    centroids = (
        fit_spherical_kmeans(_to_padded_matrix(sample, size), n_clusters)
        if n_anchors
        else None
    )

    @F.arrow_udf("long")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array((_to_padded_matrix(vectors, size) @ centroids.T).argmax(axis=1))

    return with_row_number(
        anchors_df.withColumn("cluster", assign_cluster("vector")),
        ["cluster", "vec_id"],
        into="anchor",
        start=0,
    )


class _TileGrid:
    """The cross product of anchor blocks and shards of `rows`, with one tile per pair."""

    def __init__(
        self, rows: DataFrame, n_rows: int, n_anchors: int, size: int, tile_rows: int
    ):
        self.rows = rows
        self.size = size
        self.block_rows = tile_rows
        self.blocks = max(1, math.ceil(n_anchors / tile_rows))
        self.shards = compute_num_tasks(
            rows.sparkSession, n_rows, MIN_SHARD_ROWS, tile_rows
        )

    def search(self, anchors_df: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top `k` rows per `anchor` and score `band`, with their rank in `place`.

        The array columns `least` and `most` hold each band's lower and upper bound.
        """
        size = self.size

        def search_tile(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id").combine_chunks()
            labels = pc.index_in(table["label"], pc.unique(table["label"])).to_numpy()
            points = Points(
                table["vec_id"].to_numpy(),
                labels,
                _to_padded_matrix(table["vector"], size),
            )
            is_anchor = table["anchor"].is_valid().to_numpy()
            queries = table.drop_columns("vector").filter(is_anchor)
            candidates = points.take(~is_anchor)
            n_bands = lengths(queries["least"]).max(initial=0)
            bands = np.stack(
                [
                    _to_padded_matrix(queries["least"], n_bands, filler=1),
                    _to_padded_matrix(queries["most"], n_bands),
                ],
                axis=2,
            )
            clusters = queries["cluster"].to_numpy()
            matches = find_top_k_in_bands(
                points.take(is_anchor), clusters, bands, candidates, same_label, k
            )
            key_columns = {
                "anchor": queries["anchor"].take(matches.anchor),
                "band": matches.band.astype(np.int32),
            }
            return pa.table(
                {
                    **key_columns,
                    "found_id": candidates.ids[matches.candidate],
                    "score": matches.score,
                }
            )

        def explode_range(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        block = F.floor(F.col("anchor") / self.block_rows)
        shard = F.pmod(F.xxhash64("vec_id", "dealt_from"), F.lit(self.shards))
        queries_df = anchors_df.select(
            "*", block.alias("block"), explode_range(self.shards).alias("shard")
        )
        candidates_df = self.rows.select(
            "*", explode_range(self.blocks).alias("block"), shard.alias("shard")
        )
        tile_id = (
            (F.col("block") * self.shards + F.col("shard")).cast("int").alias("tile")
        )
        tiled_df = queries_df.unionByName(
            candidates_df, allowMissingColumns=True
        ).select(
            tile_id, "vec_id", "label", "vector", "anchor", "cluster", "least", "most"
        )
        partitioned_df = tiled_df.repartitionById(self.blocks * self.shards, "tile")
        matches_df = partitioned_df.groupBy("tile").applyInArrow(
            search_tile, SEARCH_RESULT_SCHEMA
        )
        return top_k(matches_df, ["anchor", "band"], [F.desc("score"), "found_id"], k)


def _percent_of(score: Column, percent: int) -> Column:
    return score.cast("decimal(19, 0)") * percent / 100


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    max_fit_rows: int = 10_000,
    tile_rows: int | None = None,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows with `vec_id`, `label` and an integer `vector`.

    Rows are ranked by inner product with the anchor, descending, with ties going to the smaller id. An anchor's
    positives are the top `positives` rows with the same label. Each is paired with the top `negatives` rows that
    have a different label and score between `min_percent` and `max_percent` of the positive's score. The upper
    bound excludes mislabelled positives. Returns `anchor_id`, `positive_id`, `rank`, `negative_id`,
    `positive_score` and `negative_score`.

    The result is exact; `max_fit_rows` only limits the sample used to fit the centroids. Rows with a null id, label
    or vector are dropped, and shorter vectors are zero-padded. Duplicate rows count separately, but a row never
    matches its own id. Values too large for exact 64-bit scores raise an error.
    """
    flagged_df = vectors.select(
        "vec_id", "label", "vector", is_anchor.alias("is_anchor")
    )
    with Scratch(vectors.sparkSession) as scratch:
        valid_df = flagged_df.dropna(subset=["vec_id", "label", "vector"])
        rows = scratch.save(valid_df.withColumn("dealt_from", F.spark_partition_id()))
        agg_exprs = (
            F.count("*"),
            F.count_if("is_anchor"),
            F.greatest(F.max(F.size("vector")), F.lit(1)),
        )
        n_rows, n_anchors, n_dims = rows.agg(*agg_exprs).first()
        grid = _TileGrid(
            rows,
            n_rows,
            n_anchors,
            n_dims,
            tile_rows or max(1, MAX_ELEMENTS_PER_TILE // n_dims),
        )
        anchors_df = _cluster_anchors(
            rows.where("is_anchor").select("vec_id", "label", "vector"),
            n_anchors,
            n_dims,
            max_fit_rows,
        )

        unbounded_band = {"least": F.lit([-SCORE_LIMIT]), "most": F.lit([SCORE_LIMIT])}
        positives_df = grid.search(
            anchors_df.withColumns(unbounded_band), True, positives
        )
        sorted_positives = F.sort_array(
            F.collect_list(F.struct("place", "found_id", "score"))
        ).alias("positives")
        anchor_positives_df = scratch.save(
            anchors_df.join(
                positives_df.groupBy("anchor").agg(sorted_positives), "anchor"
            )
        )

        negative_bands = {
            "least": F.transform(
                "positives.score",
                lambda score: F.ceil(_percent_of(score, min_percent)).cast("long"),
            ),
            "most": F.transform(
                "positives.score",
                lambda score: F.floor(_percent_of(score, max_percent)).cast("long"),
            ),
        }
        negatives_df = grid.search(
            anchor_positives_df.withColumns(negative_bands), False, negatives
        )
        positive = F.col("positives")[F.col("band")]
        triplets_df = negatives_df.join(
            anchor_positives_df.select("anchor", "vec_id", "positives"), "anchor"
        ).select(
            F.col("vec_id").alias("anchor_id"),
            positive["found_id"].alias("positive_id"),
            F.col("place").alias("rank"),
            F.col("found_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
        return checkpoint(triplets_df)
