"""Helpers for running batch functions in Spark's Python workers with bounded memory."""

import ctypes
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from fundlake.storage import files
from fundlake.storage.scratch import Scratch

SLICE_SIZE = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_UPLOAD_LOCK = Lock()


def quoted_column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return all columns not named in ``excluded``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in excluded}
    return [quoted_column(name) for name in df.columns if name.lower() not in excluded]


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of whole rows, each totalling about ``size`` string bytes or list elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to ``inputs`` as Arrow arrays.

    Only the inputs are serialized to Python. The first must be a string or list column. Batches are
    sliced by its size, so working memory scales with ``slice_size`` or the largest row.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_size):
                columns = batch_fn(*batch[row_slice].flatten())
                yield pa.StructArray.from_arrays(
                    _cast_columns(columns, fields), fields=fields
                )
        _release_memory()

    udf_input = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(inputs))
    )
    result = F.arrow_udf(process_batches, spark_schema)(udf_input)
    # The inline generator stops predicate pushdown from evaluating the UDF a second time.
    return df.select(*columns_except(df, spark_schema.names), F.inline(F.array(result)))


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a sequence of columns."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        for columns in batch_fn(batches):
            yield pa.record_batch(
                _cast_columns(columns, arrow_schema), schema=arrow_schema
            )
        _release_memory()

    return df.mapInArrow(process_batches, spark_schema)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy rows into a fixed partition count to stop AQE coalescing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _prepare_session(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed.

    Also set a small Arrow batch size unless one is already configured. Several copies of each batch
    are held off-heap, and Spark's default is suited to short rows rather than long texts.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * SLICE_SIZE)
    with _PACKAGE_UPLOAD_LOCK:
        _upload_package(spark.sparkContext)


@cache
def _upload_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from a spark-submit archive, which the executors already have.
        return
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    archive_path = f"{Scratch(spark).folder}/{package_dir.name}-{uuid4().hex}.zip"
    files.create(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)


def _release_memory() -> None:
    """Return unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _cast_columns(columns: Sequence, fields: Iterable[pa.Field]) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, fields, strict=True)
    ]
