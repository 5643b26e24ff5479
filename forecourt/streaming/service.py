"""The streaming valuation service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.answers import answer_requests
from forecourt.operators.requests import check_requests
from forecourt.sources.bundles import load_bundle
from forecourt.sources.tables import read_table, table_path
from forecourt.streaming.feed import Feed, deduplicate_stream

TABLE = "streamed_answers"


def serve_requests(
    feed: Feed, model_folder: str, output: str, bundle: str | None = None
) -> StreamingQuery:
    """Answer each request once with a predicted price or validation errors, plus the serving bundle's name.

    The model is loaded at startup. To roll out a new one, stop the query, publish the new bundle
    to ``model_folder`` and restart. Existing answers are not recomputed.
    """
    model = load_bundle(feed.spark, model_folder, bundle).pinned()
    checked_df = check_requests(
        deduplicate_stream(feed.rows("valuation_requests"), "request_id")
    )
    answers_df = answer_requests(checked_df, model).select(
        "request_id",
        "received_at",
        F.lit(model.name).alias("bundle"),
        "status",
        "predicted_price_pln",
        "errors",
    )
    return feed.start(
        answers_df.writeStream.format("parquet").option(
            "path", table_path(output, TABLE)
        ),
        output,
    )


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read all answers written so far."""
    return read_table(spark, output, TABLE)
