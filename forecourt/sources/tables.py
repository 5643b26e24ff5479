"""Parquet table schemas, readers and writers. Table ``t`` is stored at ``t.parquet`` within its folder."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import current_version_path

ADVERT_COLUMNS = {
    "mark": "string",
    "model": "string",
    "generation_name": "string",
    "year": "bigint",
    "mileage": "bigint",
    "vol_engine": "bigint",
    "fuel": "string",
    "city": "string",
    "province": "string",
    "price": "double",
}
_ADVERT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ADVERT_COLUMNS.items()
)
_NODE_SCHEMA = "feature string, threshold double, left_child int, right_child int, leaf_value double, row_count bigint"

# Timestamps are stored in UTC without a time zone, matching how Spark reads them as ``timestamp``.
SCHEMAS = {
    "adverts": f"advert_id bigint, {_ADVERT_SCHEMA}",
    "advert_lines": "line_id bigint, file_name string, line string",
    "ingested_records": f"file_name string, line string, defect string, {_ADVERT_SCHEMA}, age bigint, outcome string",
    "advert_updates": f"update_id bigint, advert_id bigint, updated_at timestamp, {_ADVERT_SCHEMA}",
    "valuation_requests": "request_id bigint, received_at timestamp, body string",
    "streamed_answers": (
        "request_id bigint, received_at timestamp, bundle string, status int, predicted_price_pln double, errors string"
    ),
    "form_submissions": (
        "submission_id bigint, submitted_at timestamp, mark string, model string, fuel string, province string, "
        "year string, mileage string, vol_engine string, service_up boolean"
    ),
    "model_bundles": (
        "bundle string, kind string, base_score double, unseen_encoding double, feature_names array<string>, "
        "metadata string, coefficients array<double>, "
        "roles struct<target_encoded array<string>, one_hot array<string>, numeric array<string>>"
    ),
    "bundle_encodings": "bundle string, feature string, category string, encoding double",
    "bundle_trees": f"bundle string, tree_no bigint, weight double, nodes array<struct<{_NODE_SCHEMA}>>",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a folder, inferring the schema if none is declared, as with job outputs."""
    path = table_path(folder, name)
    return (
        read_with_schema(spark, path, name)
        if name in SCHEMAS
        else spark.read.parquet(path)
    )


def read_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder's latest published version."""
    version = current_version_path(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return read_table(spark, version, name)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
