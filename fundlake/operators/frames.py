"""Helpers for building DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def replicate(df: DataFrame, num_copies: int, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times, with a zero-based copy index in ``index_col``.

    Catalyst's size estimate accounts for rows added by an unpivot, but not by an explode. Using
    unpivot ensures that the result is broadcast only if its total size is below the threshold.
    """
    index_exprs = [F.expr(f"{index} AS _{index}") for index in range(num_copies)]
    return df.unpivot(df.columns, index_exprs, "_label", index_col).drop("_label")


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, such as a run summary, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
