"""Store trees as rows of the ``bundle_trees`` table and score with ensembles too large for one process."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import FeatureRoles
from forecourt.functions.reshape import projection_barrier
from forecourt.models.ensemble import LEAF, Tree, TreeEnsemble
from forecourt.operators.one_hot import STORED_NULL, Layout
from forecourt.runtime import checkpointed

# Maximum nodes a task holds at once, at about 40 bytes each. A tree is never split across groups.
MAX_GROUP_NODES = 2_000_000

_NODE_FIELDS = (
    "feature",
    "threshold",
    "left_child",
    "right_child",
    "leaf_value",
    "row_count",
)


@dataclass(frozen=True)
class StoredEnsemble:
    """An ensemble backed by ``table``. ``groups`` holds the first and last ``tree_no`` of each size-limited group."""

    layout: Layout
    base_score: float
    table: DataFrame
    groups: list[tuple[int, int]]

    @property
    def roles(self) -> FeatureRoles:
        return self.layout.roles

    def pinned(self) -> "StoredEnsemble":
        return replace(self, table=checkpointed(self.table))

    def with_one_hot(self, df: DataFrame) -> DataFrame:
        return self.layout.with_positions(df)

    def with_score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the predicted ln(1 + price), using one stage per tree group. Also supports streaming DataFrames.

        Groups are collected one at a time and passed to Spark, which keeps each on disk until its stage runs.
        Rows accumulate their score across stages, so a task only loads one group's trees.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.withColumn(output_col, F.lit(self.base_score))
        for i, bounds in enumerate(self.groups):
            group = _collect_ensemble(
                self.table.filter(F.col("tree_no").between(*bounds)), self.layout, 0.0
            )
            df = (df.repartition(n_partitions) if i else df).withColumn(
                output_col, F.col(output_col) + group.score(features)
            )
            df = df.select(projection_barrier("*"))
        return df

    def whole(self) -> TreeEnsemble:
        """Collect all trees into an in-memory ensemble."""
        return _collect_ensemble(self.table, self.layout, self.base_score)


def group_trees_by_size(
    tree_sizes: Iterable[tuple[int, int]], max_group_nodes: int
) -> list[tuple[int, int]]:
    """Group ``(tree_no, n_nodes)`` pairs into consecutive ranges of at most ``max_group_nodes`` nodes.

    A tree that exceeds the limit gets its own group.
    """
    groups, capacity = [], 0
    for tree_no, n_nodes in sorted(tree_sizes):
        if n_nodes > capacity:
            groups.append((tree_no, tree_no))
            capacity = max_group_nodes
        groups[-1], capacity = (groups[-1][0], tree_no), capacity - n_nodes
    return groups


def ensemble_to_dataframe(spark: SparkSession, ensemble: TreeEnsemble) -> DataFrame:
    """Convert a non-empty ensemble to a DataFrame of ``tree_no``, ``weight`` and ``nodes``."""
    feature, *numeric_fields = (
        np.concatenate(arrays) for arrays in zip(*ensemble.trees)
    )
    node_features = pa.array(ensemble.layout.names(STORED_NULL)).take(feature)
    offsets = np.cumsum(
        [0, *(len(tree.left) for tree in ensemble.trees)], dtype=np.int32
    )
    nodes = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([node_features, *numeric_fields], _NODE_FIELDS),
    )
    table = pa.table(
        {"tree_no": np.arange(len(nodes)), "weight": ensemble.weights, "nodes": nodes}
    )
    return spark.createDataFrame(table)


def _collect_ensemble(
    trees_df: DataFrame, layout: Layout, base_score: float
) -> TreeEnsemble:
    table = trees_df.toArrow().sort_by("tree_no")
    feature_names = pa.array(layout.names(STORED_NULL))

    def to_tree(nodes: pa.StructArray) -> Tree:
        node_features, *numeric_fields = (nodes.field(name) for name in _NODE_FIELDS)
        feature = pc.if_else(
            pc.equal(nodes.field("left_child"), LEAF),
            0,
            pc.index_in(node_features, feature_names),
        )
        if feature.null_count:
            raise ValueError(
                "a saved tree tests a feature that its bundle does not list"
            )
        return Tree(*(np.array(array) for array in (feature, *numeric_fields)))

    trees = [to_tree(nodes.values) for nodes in table["nodes"]]
    return TreeEnsemble(
        layout,
        base_score,
        trees,
        table["weight"].to_pylist(),
        table["tree_no"].to_pylist(),
    )
