"""Compute the connected components of an edge list by iterative graph contraction."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwork.llm.groups import skew_aware_join
from siftwork.operators.joins import join_lookup
from siftwork.sources.workspace import Scratch

LINKS_PER_TASK = 500_000


class DisjointSets:
    """Union-find over integers. `parents` maps each non-root node to its parent."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while node in self.parents:
            parent = self.parents[node]
            self.parents[node] = self.parents.get(parent, parent)
            node = parent
        return node

    def unite(self, left: int, right: int) -> bool:
        """Merge the sets containing the two nodes. Return False if they are already in the same set."""
        min_root, max_root = sorted((self.root(left), self.root(right)))
        if min_root != max_root:
            self.parents[max_root] = min_root
        return min_root != max_root


def _union_remaining_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    union_find = DisjointSets()
    for batch in batches:
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            union_find.unite(node, other)
    if nodes := list(union_find.parents):
        yield pa.record_batch(
            {"node": nodes, "component": [union_find.root(node) for node in nodes]}
        )


def with_component_labels(
    df: DataFrame, labels_df: DataFrame, node_col: str
) -> DataFrame:
    """Set `component` by looking up `node_col` in `labels_df`, falling back to the node id if there is no match."""
    labelled_df = join_lookup(df, labels_df.toDF(node_col, "_label"), [node_col])
    return labelled_df.withColumn("component", F.coalesce("_label", node_col)).drop(
        "_label"
    )


def connected_components(
    edges_df: DataFrame,
    scratch: Scratch,
    max_edges_per_task: int = LINKS_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return `node` and `component` for every endpoint in the materialised `edges_df` (`node`, `other`).

    Each component is identified by one of its nodes. In each iteration, every node is relabelled with the
    lowest-ranked of itself and its neighbours under a random ordering, and nodes with the same label are merged.
    This shrinks any graph by a constant factor in expectation. Once at most `max_edges_per_task` edges remain
    between merged nodes, a single task resolves them with union-find.
    """
    ranks = [
        F.struct(
            F.xxhash64(endpoint, F.lit(depth)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in edges_df.columns
    ]
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("end"), F.least(*ranks).alias("first")
    )
    parents_df = scratch.save(
        endpoints_df.groupBy("end").agg(
            F.count("*").alias("size"), F.min("first")["node"].alias("hook")
        )
    )
    for endpoint in ("node", "other"):
        edges_df = skew_aware_join(
            edges_df,
            parents_df.withColumnRenamed("end", endpoint),
            [endpoint],
            ["node", "other"],
        )
        edges_df = edges_df.withColumn(endpoint, F.col("hook")).select("node", "other")
    contracted_df = edges_df.where(F.col("node") != F.col("other"))
    contracted_df = contracted_df.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    remaining_df = scratch.save(contracted_df.distinct())
    if remaining_df.count() <= max_edges_per_task:
        labels_df = scratch.save(
            remaining_df.coalesce(1).mapInArrow(
                _union_remaining_edges, "node long, component long"
            )
        )
    else:
        labels_df = connected_components(
            remaining_df, scratch, max_edges_per_task, depth + 1
        )
    return scratch.save(
        with_component_labels(parents_df, labels_df, "hook").select(
            F.col("end").alias("node"), "component"
        )
    )
