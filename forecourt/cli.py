"""Command-line interface: ``forecourt COMMAND ...`` or ``spark-submit forecourt/__main__.py COMMAND ...``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs import (
    explain,
    explore,
    ingest,
    merge,
    refresh_encodings,
    report,
    serve,
    study,
    train,
)
from forecourt.operators.cleaning import select_required_columns
from forecourt.plans import catalogue
from forecourt.runtime import build_session
from forecourt.sources.bundles import ModelNotLoaded
from forecourt.sources.tables import read_with_schema
from forecourt.streaming import adverts, monitors, service
from forecourt.streaming.feed import Feed

# A job's parameters are exposed as CLI arguments if they are listed in _ARGUMENTS.
COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_exports,
    "ingest-mixed": ingest.ingest_mixed_exports,
    "merge": merge.merge_updates,
    "refresh-encodings": refresh_encodings.refresh_encodings,
    "explore": explore.explore,
    "compare": train.compare_models,
    "train": train.train_from_exports,
    "fit": train.train_model,
    "study": study.study_exports,
    "retrain": train.challenge_served_model,
    "deploy": serve.deploy_bundle,
    "explain": explain.explain_prices,
    "answer": serve.answer_all_requests,
    "value-forms": serve.value_all_submissions,
    "revalue": serve.revalue_stock,
    "report": report.publish_report,
    "serve": service.serve_requests,
    "follow-exports": adverts.follow_exports,
    "follow-valuations": adverts.follow_valuations,
    "follow-encodings": adverts.follow_encodings,
    "monitor-requests": monitors.monitor_requests,
    "monitor-fallbacks": monitors.monitor_fallbacks,
    "monitor-errors": monitors.monitor_errors,
    "analyse": catalogue.run_analysis,
}

_TABLE_ARGUMENTS = {
    "adverts": "adverts",
    "stock": "adverts",
    "updates": "advert_updates",
    "requests": "valuation_requests",
    "submissions": "form_submissions",
}
_ARGUMENTS = {
    name: f"Parquet file or folder of {table}"
    for name, table in _TABLE_ARGUMENTS.items()
} | {
    "exports": "folder of CSV exports",
    "feed": "folder in which files land",
    "model_folder": "folder of saved models",
    "output": "folder to write to",
    "bundle": "name of the saved model; by default the folder's only one, or 'served'",
    "model_name": "ridge, random_forest or boosted_trees (default: %(default)s)",
    "folds": "number of cross-validation folds (default: %(default)s)",
    "seed": "seed of the folds and the bootstrap samples (default: %(default)s)",
    "compact_every": "write the whole table again once in so many merges (default: %(default)s)",
    "metadata": "JSON object to save with the model",
    "multiline": "quoted fields may hold line breaks, and every file starts with its header",
    "analysis": f"one of: {', '.join(catalogue.ANALYSES)}",
    "data_dir": "folder that holds the tables",
}
_TYPES = {"folds": int, "seed": int, "compact_every": int, "metadata": json.loads}
_OPTIONAL_COLUMNS = ("generation_name", "city", "service_up")


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"forecourt {args.command}")
    try:
        run_command(spark, args)
    except ModelNotLoaded as error:
        raise SystemExit(str(error)) from None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car price modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        parameters = inspect.signature(job).parameters
        for arg_name in filter(_ARGUMENTS.__contains__, parameters):
            default = parameters[arg_name].default
            flag = f"--{arg_name.replace('_', '-')}"
            if default is inspect.Parameter.empty:
                subparser.add_argument(arg_name, help=_ARGUMENTS[arg_name])
            elif default is False:
                subparser.add_argument(
                    flag, action="store_true", help=_ARGUMENTS[arg_name]
                )
            else:
                subparser.add_argument(
                    flag,
                    default=default,
                    type=_TYPES.get(arg_name),
                    help=_ARGUMENTS[arg_name],
                )
        if "feed" in parameters:
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 minute'",
            )
    return parser


def _read_input_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table and check for missing required columns, which the declared schema would fill with nulls."""
    df = read_with_schema(spark, path, table)
    select_required_columns(
        spark.read.parquet(path), df.drop(*_OPTIONAL_COLUMNS).columns
    )
    return df


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the command's inputs, run its job and wait for it to finish."""
    job_kwargs = dict(vars(args))
    job = COMMANDS[job_kwargs.pop("command")]
    for name in job_kwargs.keys() & _TABLE_ARGUMENTS.keys():
        job_kwargs[name] = _read_input_table(
            spark, job_kwargs[name], _TABLE_ARGUMENTS[name]
        )
    if "feed" in job_kwargs:
        job_kwargs["feed"] = Feed(spark, job_kwargs["feed"], job_kwargs.pop("every"))
    if "spark" in inspect.signature(job).parameters:
        job_kwargs["spark"] = spark

    result = job(**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
