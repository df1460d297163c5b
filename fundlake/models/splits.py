"""Split adjustment of historical per-share amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import salted_join


def build_split_periods(splits: DataFrame) -> DataFrame:
    """Return one row per fund and split date, with the cumulative factor for the period it ends.

    ``split_date`` is the last pre-split day. Every notice's factor is applied, even a duplicate's.
    """
    daily_splits = splits.groupBy("cnpj", "split_date").agg(
        F.expr("count(*) AS notices"), F.product("split_factor").alias("day_factor")
    )
    desc_window = Window.partitionBy("cnpj").orderBy(F.desc("split_date"))
    return daily_splits.select(
        "*",
        F.lead("split_date").over(desc_window).alias("previous_split_date"),
        F.product("day_factor").over(desc_window).alias("period_factor"),
    )


def with_split_factor(
    df: DataFrame, splits: DataFrame, date_col: str, spread_by: str
) -> DataFrame:
    """Add ``cumulative_split_factor``: the product of the fund's splits on or after ``date_col``.

    Factors are precomputed per split, so each row matches at most one period and no aggregation is
    needed after the join. ``spread_by`` is the column to salt on, and should vary within a fund.
    """
    periods = build_split_periods(splits).drop("notices", "day_factor")
    in_period = (
        f"{date_col} <= split_date AND coalesce({date_col} > previous_split_date, true)"
    )
    return salted_join(df, periods, ["cnpj"], spread_by, "left", in_period).selectExpr(
        *df.columns, "coalesce(period_factor, 1D) AS cumulative_split_factor"
    )


def adjust_for_splits(amount: str, factor: str = "cumulative_split_factor") -> str:
    """Return SQL that split-adjusts a per-share amount. A null factor leaves it unchanged."""
    return f"double({amount}) * coalesce({factor}, 1D)"
