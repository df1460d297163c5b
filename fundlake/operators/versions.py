"""Type 2 slowly changing dimensions (SCD2) built from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundlake.functions.dates import start_of_hour


def build_scd2_history(
    observations: DataFrame, key: str, timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD2 history with one row per key and period of unchanged ``tracked_cols``.

    ``observations`` must have one row per key and ``timestamp_col``, a timestamp without time zone.
    The result adds ``version`` (starting at 1), ``valid_from`` and ``valid_to``, which is exclusive
    and null for the current version.

    A key can have an unbounded number of observations, so no window spans them all. Changes are
    detected and numbered within each hour, then combined using a window over hourly summaries.
    """
    hour_window = f"PARTITION BY {key}, _hour ORDER BY valid_from"
    full_hour_window = (
        f"{hour_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    changes = (
        observations.selectExpr(
            key,
            f"{timestamp_col} AS valid_from",
            f"{start_of_hour(timestamp_col)} AS _hour",
            f"struct({', '.join(tracked_cols)}) AS _state",
        )
        .selectExpr("*", f"_state <=> lag(_state) OVER ({hour_window}) AS _repeats")
        .where("NOT _repeats")
        .selectExpr(
            "*",
            f"row_number() OVER ({hour_window}) AS _position",
            f"lead(valid_from) OVER ({hour_window}) AS _next_in_hour",
            f"count(*) OVER ({full_hour_window}) AS _changes",
            f"last(_state) OVER ({full_hour_window}) AS _closing_state",
        )
    )
    # An hour's first observation is not a change if the previous hour ended in the same state.
    key_window = f"PARTITION BY {key} ORDER BY _hour"
    later_hours = f"{key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    hourly_summary = (
        changes.where("_position = 1")
        .selectExpr(
            "*", f"_state <=> lag(_closing_state) OVER ({key_window}) AS _continues"
        )
        .selectExpr(
            key,
            "_hour",
            "_continues",
            f"sum(_changes - int(_continues)) OVER ({key_window}) - _changes AS _offset",
            f"min(if(_continues, _next_in_hour, valid_from)) OVER ({later_hours}) AS _next_later",
        )
    )
    return (
        changes.join(hourly_summary, [key, "_hour"])
        .where("_position > 1 OR NOT _continues")
        .selectExpr(
            key,
            "int(_offset + _position) AS version",
            "_state.*",
            "valid_from",
            "coalesce(_next_in_hour, _next_later) AS valid_to",
        )
    )
