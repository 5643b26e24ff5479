"""Pass documents to Python workers in size-limited Arrow batches."""

import ctypes
import inspect
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Processing a batch needs about 20x its size in memory for word position and hash arrays.
BATCH_BYTES = 4 * 2**20


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))


def releasing_memory(step: Callable) -> Callable:
    """Wrap ``step`` to call :func:`release_memory` after it returns and its temporary arrays are freed."""

    @wraps(step)
    def wrapper(*args):
        result = step(*args)
        release_memory()
        return result

    wrapper.__signature__ = inspect.signature(step)
    return wrapper


def map_batches(
    df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``step`` to each non-empty Arrow batch of ``df``. A document is never split across batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (step(batch) for batch in batches if batch.num_rows)
        release_memory()

    limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns cannot conflict with an operator's own."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
