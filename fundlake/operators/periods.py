"""Utilities for merging date periods and matching days to them with an equi-join.

A period runs from ``first_day`` to ``last_day`` inclusive, both encoded with ``to_day_number``.

A range join compares every day of a key with every period of that key. To avoid this, the calendar
is divided into aligned blocks of 1, 2, 4, ... days (dyadic intervals). A day belongs to one block
of each size, and a period decomposes into at most two of each size. A day and a period share
exactly one block if the day is in the period, and none otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.frames import replicate

# Enough bits for the day numbers of years 1 to 9999, plus the two sentinels for open-ended periods.
_DAY_BITS = 22
OPEN_START = 1
OPEN_END = 2**_DAY_BITS - 2
_DAY_ZERO = "date_sub(DATE '0001-01-01', 2)"


def to_day_number(date_expr: str) -> str:
    """Return SQL that converts a date to a number between ``OPEN_START`` and ``OPEN_END``."""
    return f"datediff({date_expr}, {_DAY_ZERO})"


def from_day_number(day_num: str) -> str:
    """Return SQL that converts a day number to a date, or to null for an open-ended bound."""
    return f"if({day_num} IN ({OPEN_START}, {OPEN_END}), NULL, date_add({_DAY_ZERO}, {day_num}))"


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent periods for each key."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    preceding_rows = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prev_max_end = f"max(last_day) OVER ({window} {preceding_rows})"
    return (
        periods.groupBy(*keys, "first_day")
        .agg(F.expr("max(last_day) AS last_day"))
        .selectExpr(
            "*", f"if(first_day <= {prev_max_end} + 1, NULL, first_day) AS _opening"
        )
        .selectExpr(*keys, f"max(_opening) OVER ({window}) AS first_day", "last_day")
        .groupBy(*keys, "first_day")
        .agg(F.expr("max(last_day) AS last_day"))
    )


def explode_period_blocks(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``block`` of its dyadic decomposition."""
    # At each level, the blocks inside the period are numbered from _low to _high - 1. Aligned pairs
    # merge into blocks of the next level, leaving at most one unpaired block at each end.
    block_ranges = replicate(periods, _DAY_BITS, "_level").selectExpr(
        "*",
        "shiftright(first_day - 1, _level) + 1 AS _low",
        "shiftright(last_day + 1, _level) AS _high",
    )
    unpaired_blocks = (
        "array(if(_low & 1 = 1, _low, NULL), if(_high & 1 = 1, _high - 1, NULL))"
    )
    return (
        block_ranges.where("_low < _high")
        .selectExpr("*", f"explode({unpaired_blocks}) AS _index")
        .where("_index IS NOT NULL")
        .selectExpr(*periods.columns, _block_id_expr("_index"))
    )


def explode_day_blocks(df: DataFrame, day_num: str) -> DataFrame:
    """Explode each row into one row per ``block`` containing the day number ``day_num``."""
    index = f"shiftright({day_num}, _level)"
    return replicate(df, _DAY_BITS, "_level").selectExpr(
        *df.columns, _block_id_expr(index)
    )


def _block_id_expr(index: str) -> str:
    return f"{index} * {_DAY_BITS} + _level AS block"
