"""Hadoop file system helpers and atomic, versioned publishing that is safe for concurrent readers."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_VERSION = re.compile(r"version-(\d+)")
_COMPLETE_MARKER = "_COMPLETE"


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_file_opener(spark: SparkSession) -> Callable:
    """Return a function that opens a file URI as a JVM input stream, decompressing it as Spark's readers would."""
    conf = spark._jsc.hadoopConfiguration()
    hadoop = spark._jvm.org.apache.hadoop
    to_uri = spark._jvm.java.net.URI
    to_path = hadoop.fs.Path
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)

    def open_file(uri: str):
        hadoop_path = to_path(to_uri(uri))
        stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
        codec = codecs.getCodec(hadoop_path)
        return stream if codec is None else codec.createInputStream(stream)

    return open_file


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def version_path(folder: str, number: int) -> str:
    return f"{folder}/version-{number:06d}"


def is_published(spark: SparkSession, folder: str, number: int) -> bool:
    """Check whether a version has its completion marker."""
    return exists(spark, f"{version_path(folder, number)}/{_COMPLETE_MARKER}")


def latest_published_version(spark: SparkSession, folder: str) -> int | None:
    """Return the latest published version number, or None if there is none."""
    return next(
        (
            number
            for number in _list_versions(spark, folder)
            if is_published(spark, folder, number)
        ),
        None,
    )


def published_version_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of published versions, latest first."""
    return (
        version_path(folder, number)
        for number in _list_versions(spark, folder)
        if is_published(spark, folder, number)
    )


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version, or None if there is none."""
    return next(published_version_paths(spark, folder), None)


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[str]:
    """Yield a path to write tables into; it becomes the current version only if the block succeeds.

    Earlier versions are retained for active readers and for rollback.
    Assumes a single writer per folder at a time.
    """
    path = version_path(
        folder,
        max(_list_versions(spark, folder), default=0) + 1 if number is None else number,
    )
    yield path
    fs, marker = get_file_system(spark, f"{path}/{_COMPLETE_MARKER}")
    fs.create(marker, False).close()


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    """List all version numbers, including incomplete versions, latest first."""
    return sorted(
        (
            int(match[1])
            for match in map(_VERSION.fullmatch, list_folder(spark, folder))
            if match
        ),
        reverse=True,
    )
