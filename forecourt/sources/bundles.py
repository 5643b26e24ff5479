"""Model persistence in the ``model_bundles``, ``bundle_encodings`` and ``bundle_trees`` tables.

A model folder contains these three tables, either directly or in published versions. A linear model's
one-hot coefficients are stored in ``bundle_encodings``, like all other per-category values.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import SERVED, FeatureRoles
from forecourt.functions.literals import create_small_dataframe
from forecourt.models.bundle import Bundle
from forecourt.models.ridge import LinearModel
from forecourt.models.stored_trees import (
    MAX_GROUP_NODES,
    StoredEnsemble,
    group_trees_by_size,
    ensemble_to_dataframe,
)
from forecourt.operators.lookup import estimate_table_bytes
from forecourt.operators.one_hot import STORED_NULL, Layout
from forecourt.operators.target_encoding import Encodings
from forecourt.runtime import concurrently
from forecourt.sources.folders import current_version_path, exists, new_version
from forecourt.sources.tables import SCHEMAS, read_table, table_path, write_table

TABLES = ("model_bundles", "bundle_encodings", "bundle_trees")


class ModelNotLoaded(FileNotFoundError):
    """Raised when a saved model required for scoring cannot be found."""


def save_bundle(bundle: Bundle, folder: str) -> str:
    """Publish ``bundle`` as the folder's current version and return that version's path.

    Readers see the previous bundle until the write completes.
    """
    spark = bundle.encodings.table.sparkSession
    regressor = bundle.regressor
    header = {
        "kind": bundle.kind,
        "base_score": regressor.base_score,
        "unseen_encoding": bundle.encodings.unseen,
        "metadata": json.dumps(bundle.metadata),
        "roles": asdict(regressor.roles),
    }
    encodings = bundle.encodings.table.select("feature", "category", "encoding")
    trees = create_small_dataframe(spark, [], SCHEMAS["bundle_trees"])
    if isinstance(regressor, LinearModel):
        header |= {
            "feature_names": regressor.roles.fields,
            "coefficients": regressor.weights,
        }
        encodings = encodings.union(regressor.indicators)
    else:
        header["feature_names"] = regressor.layout.names(STORED_NULL)
        if isinstance(regressor, StoredEnsemble):
            trees = regressor.table
        elif regressor.trees:
            trees = ensemble_to_dataframe(spark, regressor)

    dfs = [
        create_small_dataframe(spark, [header], SCHEMAS["model_bundles"]),
        encodings,
        trees,
    ]
    bundle_name = F.lit(bundle.name)
    tables = {
        name: df.drop("bundle").select(bundle_name.alias("bundle"), "*")
        for name, df in zip(TABLES, dfs)
    }
    with new_version(spark, folder) as path:
        concurrently(
            spark,
            *(partial(write_table, df, path, name) for name, df in tables.items()),
        )
    return path


def load_bundle(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_group_nodes: int = MAX_GROUP_NODES,
) -> Bundle:
    """Load the bundle called ``name``, defaulting to the folder's only bundle, or otherwise the served one.

    Bundles of any size can be loaded. Ensembles over ``max_group_nodes`` nodes stay in their table and score in groups.
    """
    if name is None and (source := _find_tables_folder(spark, folder)):
        first_rows = read_table(spark, source, "model_bundles").select("bundle").take(2)
        name = first_rows[0].bundle if len(first_rows) == 1 else None
    return load_bundles(spark, folder, [name or SERVED], max_group_nodes)[0]


def load_bundles(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    max_group_nodes: int = MAX_GROUP_NODES,
) -> list[Bundle]:
    """Load the named bundles, or all by default. Raise ``ModelNotLoaded`` if any is missing or none are found."""
    bundles = find_bundles(spark, folder, names, max_group_nodes)
    missing = sorted(set(names or ()) - {bundle.name for bundle in bundles})
    if missing or not bundles:
        raise ModelNotLoaded(
            f"model not loaded: {folder} holds no bundle {', '.join(missing)}".rstrip()
        )
    return bundles


def find_bundles(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    max_group_nodes: int = MAX_GROUP_NODES,
) -> list[Bundle]:
    """Load the requested bundles in name order, skipping any that do not exist."""
    source = _find_tables_folder(spark, folder)
    if source is None:
        return []
    headers, encodings, trees = (read_table(spark, source, table) for table in TABLES)
    if names is not None:
        headers, encodings, trees = (
            table.filter(F.col("bundle").isin(*names))
            for table in (headers, encodings, trees)
        )

    header_rows, encoding_sizes, node_counts = concurrently(
        spark,
        headers.collect,
        encodings.groupBy("bundle", "feature")
        .agg(estimate_table_bytes(1, "category"))
        .collect,
        trees.select("bundle", "tree_no", F.size("nodes")).collect,
    )

    def load(header: Row) -> Bundle:
        feature_sizes, tree_sizes = (
            [row[1:] for row in rows if row.bundle == header.bundle]
            for rows in (encoding_sizes, node_counts)
        )
        bundle_tables = (
            table.filter(F.col("bundle") == header.bundle).drop("bundle")
            for table in (encodings, trees)
        )
        return _build_bundle(
            header,
            *bundle_tables,
            dict(feature_sizes),
            group_trees_by_size(tree_sizes, max_group_nodes),
        )

    return concurrently(
        spark, *(partial(load, header) for header in sorted(header_rows))
    )


def _find_tables_folder(spark: SparkSession, folder: str) -> str | None:
    source = current_version_path(spark, folder) or folder
    return (
        source
        if all(exists(spark, table_path(source, table)) for table in TABLES)
        else None
    )


def _build_bundle(
    header: Row,
    encodings_df: DataFrame,
    trees: DataFrame,
    sizes: dict[str, int],
    tree_groups: list[tuple],
) -> Bundle:
    roles = FeatureRoles(*map(tuple, header.roles or ()))
    if header.coefficients is None:
        layout = Layout(
            {
                field: _parse_vocabulary(field, header.feature_names)
                for field in roles.one_hot
            },
            roles,
        )
        feature_names = layout.names(STORED_NULL)
        regressor = StoredEnsemble(layout, header.base_score, trees, tree_groups)
    else:
        indicators = encodings_df.filter(
            F.col("feature").isin(*roles.one_hot)
        ).withColumn("fit", F.lit(0))
        feature_names = list(roles.fields)
        regressor = LinearModel(
            roles, header.base_score, header.coefficients, indicators, sizes
        )
    if feature_names != header.feature_names:
        raise ValueError(
            f"bundle '{header.bundle}' has features that this library does not build"
        )
    if isinstance(regressor, StoredEnsemble) and len(tree_groups) <= 1:
        regressor = regressor.whole()

    target_means = encodings_df.filter(F.col("feature").isin(*roles.target_encoded))
    encodings = Encodings(
        target_means, header.unseen_encoding, sizes, roles.target_encoded
    )
    return Bundle(
        header.kind, encodings, regressor, header.bundle, json.loads(header.metadata)
    )


def _parse_vocabulary(field: str, feature_names: list[str]) -> tuple[str | None, ...]:
    indicator_names = [
        name
        for name in feature_names
        if name.startswith(f"{field}_") or name == field + STORED_NULL
    ]
    return tuple(
        name.removeprefix(f"{field}_") if name != field + STORED_NULL else None
        for name in indicator_names
    )
