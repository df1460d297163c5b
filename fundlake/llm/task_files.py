"""Direct file I/O from Spark tasks, in a directory shared by all executors.

A location is a path or ``file:`` URI on a mounted file system, or any URI that PyArrow can open,
such as ``hdfs://`` or ``s3a://``.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fundlake.storage import files
from fundlake.storage.scratch import Scratch


def resolve_output_dir(spark: SparkSession, location: str | None) -> str:
    """Return the absolute URI of an output directory, which must not exist. Defaults to scratch space."""
    if location is not None and files.exists(spark, location):
        raise FileExistsError(location)
    return files.to_absolute_uri(spark, location or Scratch(spark).folder)


@contextmanager
def created(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or repeated tasks are safe."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_{uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_input_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def is_mounted(location: str) -> bool:
    """Return whether the file is on a mounted file system and can therefore be memory-mapped."""
    return location.startswith(("file:", "/"))


def read_buffer(location: str) -> pa.Buffer:
    """Return the file's contents, memory-mapped if it is mounted and read into memory otherwise."""
    source = (
        pa.memory_map(_resolve_filesystem(location)[1])
        if is_mounted(location)
        else open_input_file(location)
    )
    with source:
        return source.read_buffer()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(location):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
