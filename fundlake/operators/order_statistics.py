"""Exact ranks and percentiles in groups that are too large for one task.

A window over a whole group sorts it in one task, and Spark's ``percentile`` holds it in one task's
memory. Here equal values are first counted, and values are bucketed into narrow ranges. Each window
partition then holds only one bucket of a group, or one total per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.storage.scratch import materialize

# Inverse of a bucket's approximate relative width.
_SLICE_RESOLUTION = 4096
_MIN_RESOLVED_MAGNITUDE = 1e-9


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Add ``group_weight`` and ``at_or_below``, the group's cumulative weight up to each value."""
    magnitude = f"log1p(abs(double({value_col})) / {_MIN_RESOLVED_MAGNITUDE})"
    bucket_id = f"floor(signum({value_col}) * {magnitude} * {_SLICE_RESOLUTION})"
    # A single struct key makes the join null-safe and lets the window reuse the join's shuffle.
    bucketed = df.selectExpr(
        "*", f"struct({', '.join(keys)}, {bucket_id} AS _position) AS _slice"
    )
    group_window = "PARTITION BY " + ", ".join(f"_slice.{key}" for key in keys)
    bucket_totals = (
        bucketed.groupBy("_slice")
        .agg(F.expr(f"sum({weight}) AS _weight"))
        .selectExpr(
            "_slice",
            f"sum(_weight) OVER ({group_window} ORDER BY _slice._position) - _weight AS _below",
            f"sum(_weight) OVER ({group_window}) AS group_weight",
        )
    )
    running_weight = f"sum({weight}) OVER (PARTITION BY _slice ORDER BY {value_col})"
    return bucketed.join(bucket_totals, "_slice").selectExpr(
        *df.columns, "group_weight", f"_below + {running_weight} AS at_or_below"
    )


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the rank ``place``: 1 plus the number of rows in the group with a greater value."""
    return with_cumulative_weight(df, keys, value_col).selectExpr(
        *df.columns, "int(group_weight - at_or_below + 1) AS place"
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and ``position``, the zero-based row number in the group by ``order``.

    The ordering may span several columns of any type, so the buckets here are range partitions.
    Their bounds are sampled, so they are materialized to give both consumers the same buckets.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    bucketed = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _range")
    )
    bucketed = bucketed.selectExpr(
        *df.columns, f"struct({', '.join(keys)}, _range) AS _slice"
    )
    group_window = "PARTITION BY " + ", ".join(f"_slice.{key}" for key in keys)
    bucket_totals = (
        bucketed.groupBy("_slice")
        .count()
        .selectExpr(
            "_slice",
            f"sum(count) OVER ({group_window} ORDER BY _slice._range) - count AS _before",
            f"sum(count) OVER ({group_window}) AS group_size",
        )
    )
    bucket_row_number = (
        f"row_number() OVER (PARTITION BY _slice ORDER BY {', '.join(order)})"
    )
    return bucketed.join(bucket_totals, "_slice").selectExpr(
        *df.columns, "group_size", f"_before + {bucket_row_number} - 1 AS position"
    )


def percentile(value_col: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile, computed from cumulative weights."""
    return (
        f"min({value_col}) FILTER (WHERE at_or_below * 100 >= group_weight * {percent})"
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``value_count`` and the exact ``median`` per group, after dropping null values."""
    value_counts = (
        df.where(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count()
    )
    upper_median = f"min({value_col}) FILTER (WHERE at_or_below * 2 > group_weight)"
    return (
        with_cumulative_weight(value_counts, keys, value_col, weight="count")
        .groupBy(*keys)
        .agg(
            F.expr("max(group_weight) AS value_count"),
            F.expr(f"({percentile(value_col, 50)} + {upper_median}) / 2 AS median"),
        )
    )
