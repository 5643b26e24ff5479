"""Fit, publish and load a custom ``pyspark.ml`` pipeline that ends with the valuation stage."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.bundles import ModelNotLoaded
from forecourt.sources.folders import current_version_path, new_version


def publish_pipeline(
    pipeline: Pipeline, train_df: DataFrame, model_folder: str
) -> PipelineModel:
    """Fit ``pipeline`` on ``train_df`` and save it as a new version, which becomes current once fully written."""
    model = pipeline.fit(train_df)
    with new_version(train_df.sparkSession, model_folder) as path:
        model.write().session(train_df.sparkSession).save(f"{path}/chain")
    return model


def load_pipeline(spark: SparkSession, model_folder: str) -> PipelineModel:
    """Load the latest published pipeline model. The model folder is self-contained."""
    version_path = current_version_path(spark, model_folder)
    if version_path is None:
        raise ModelNotLoaded(f"model not loaded: {model_folder} holds no chain")
    return PipelineModel.read().session(spark).load(f"{version_path}/chain")
