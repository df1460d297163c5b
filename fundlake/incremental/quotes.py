"""Incrementally update daily quotes and look up prices without scanning the full history."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.incremental.upsert import (
    period_partition_expr,
    refresh_derived_table,
    matching,
    upsert_if_newer,
)
from fundlake.models import bronze
from fundlake.models.prices import fact_daily_quotes, month_end_closes
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import empty_raw_frame
from fundlake.storage.table import Table

MONTH_PARTITION_EXPR = period_partition_expr("date", "month")


class QuoteMerge:
    """Maintain ``incremental/fact_daily_quotes``, partitioned by month.

    A stored quote is replaced only by a strictly newer version, so stale and duplicate rows are
    never written. ``inserted_batch`` and ``changed_batch`` record when a row was inserted and
    last changed.
    """

    def __init__(self, warehouse: Warehouse, area: str = "incremental"):
        quotes = fact_daily_quotes(
            bronze.QUOTES.stage(empty_raw_frame(warehouse.spark))
        )
        schema = quotes.selectExpr(
            "*", "0 AS inserted_batch", "0 AS changed_batch"
        ).schema
        self.table = warehouse.table(area, "fact_daily_quotes")
        self.table.create(schema, MONTH_PARTITION_EXPR, bronze.QUOTE_KEY)

    def apply(
        self, raw_quotes: DataFrame, batch_id: int, journal: Table | None = None
    ) -> None:
        """Merge a batch of raw quotes. Previously applied batch IDs are ignored."""
        if self.table.partitions():
            # Incremental loads span few files; rebalance to spread parsing across more tasks.
            raw_quotes = raw_quotes.select("payload").hint("rebalance")
        self.apply_staged(bronze.QUOTES.stage(raw_quotes), batch_id, journal)

    def apply_staged(
        self, staged_quotes: DataFrame, batch_id: int, journal: Table | None = None
    ) -> None:
        """Merge quotes that are already typed, with any number of versions per day."""
        incoming = fact_daily_quotes(bronze.deduplicate_quotes(staged_quotes))
        upsert_if_newer(self.table, incoming, batch_id, bronze.QUOTE_VERSION, journal)


@dataclass(frozen=True)
class ClosingPriceStore:
    """Quotes partitioned by month, plus a summary of each ticker's month-end closes.

    The latest close on or before a date is either in that month or an earlier month-end close.
    Lookups therefore read daily quotes only for the requested months, and the summary for the rest.
    """

    quotes: Table
    month_ends: Table

    def summarise(self, batch_id: int) -> None:
        """Refresh the month-end summary from the quote table."""

        def rebuild(updates, _scratch):
            affected_keys = updates["quotes"].selectExpr(
                "ticker", f"{MONTH_PARTITION_EXPR} AS month_start"
            )
            quotes = _closes(
                self.quotes, affected_keys, self.quotes.partitions_of(updates["quotes"])
            )
            return matching(self.month_ends, affected_keys), month_end_closes(quotes)

        def build(inputs):
            return month_end_closes(inputs["quotes"])

        schema = month_end_closes(self.quotes.read(())).schema
        self.month_ends.create(schema, "month_start", ["ticker", "month_start"])
        refresh_derived_table(
            {"quotes": self.quotes}, self.month_ends, batch_id, build, rebuild
        )

    def at_month_ends(
        self, ticker_months: DataFrame, months: Collection[str]
    ) -> DataFrame:
        """Return the month-end close for each requested ``ticker`` and ``month_start``.

        ``months`` must list every month in ``ticker_months``.
        """
        return _closes(self.month_ends, ticker_months, months)

    def on_any_day(
        self, ticker_months: DataFrame, months: Collection[str]
    ) -> DataFrame:
        """Return the quotes needed to price each ``ticker`` on any day of its requested months.

        A month-end close appears twice if both that month and a later one are requested.
        """
        last_month = max(months, default="")
        cutoffs = ticker_months.groupBy(F.expr("ticker AS symbol")).agg(
            F.expr("max(month_start) AS last_month")
        )
        before_cutoff = F.expr("ticker = symbol AND month_start < last_month")
        prior_closes = self.month_ends.read(
            {month for month in self.month_ends.partitions() if month < last_month},
            lambda df: df.join(cutoffs, before_cutoff, "semi"),
        )
        daily_closes = _closes(self.quotes, ticker_months, months)
        return daily_closes.unionByName(prior_closes.select(*daily_closes.columns))


def _closes(
    table: Table, ticker_months: DataFrame, months: Collection[str]
) -> DataFrame:
    def filter_ticker_months(df: DataFrame) -> DataFrame:
        with_month = df.withColumn("month_start", F.expr(MONTH_PARTITION_EXPR))
        return with_month.join(ticker_months, ["ticker", "month_start"], "semi")

    return table.read(months, filter_ticker_months).select(
        "ticker", "date", "close_price"
    )
