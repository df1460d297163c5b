"""Hadoop file system helpers for operations that Spark has no API for."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a location such as ``s3a://...`` or ``/data``."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI that resolves the same way in any session."""
    fs, path = resolve_filesystem(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_filesystem(spark, location)
    return fs.exists(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_filesystem(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, content: str) -> None:
    create(spark, location, content.encode())


def create(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, path = resolve_filesystem(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)
