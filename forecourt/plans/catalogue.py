"""Registry of analyses by name, used by the CLI."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import (
    accuracy,
    depreciation,
    encoding,
    ensembles,
    explanation,
    linear,
    market,
    preparation,
    serving,
    traffic,
)
from forecourt.sources.tables import write_table

_ANALYSIS_MODULES = (
    preparation,
    market,
    depreciation,
    encoding,
    linear,
    ensembles,
    serving,
    accuracy,
    traffic,
    explanation,
)

ANALYSES = {
    name: analysis
    for module in _ANALYSIS_MODULES
    for name, analysis in inspect.getmembers(module, inspect.isfunction)
    if analysis.__module__ == module.__name__ and not name.startswith("_")
}


def run_analysis(
    spark: SparkSession, analysis: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the named analysis on the tables in ``data_dir`` and write the result to ``output``, if given."""
    if analysis not in ANALYSES:
        raise KeyError(
            f"unknown analysis '{analysis}': choose from {', '.join(ANALYSES)}"
        )
    result_df = ANALYSES[analysis](spark, data_dir)
    return write_table(result_df, output, analysis) if output else result_df
