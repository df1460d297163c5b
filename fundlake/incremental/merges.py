"""Incrementally update the distribution fact table and the fund history tables.

Rows in these tables depend on several feeds: a split restates a fund's past amounts, a late quote
reprices a month, and a rename can remove a distribution. Each batch is processed in three steps:

1. Ingest new and changed rows into the shared ``Feeds``, dropping duplicates and stale versions.
2. Compute the *scope* of those updates: the date range they can affect for each fund.
3. Rebuild the rows in scope with the same functions as a full refresh, reading only the relevant
   funds and months, and write the rows that changed.

Every table commits the batch ID together with its rows, so an interrupted batch can safely be
retried.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.incremental.feeds import Feeds
from fundlake.incremental.quotes import ClosingPriceStore
from fundlake.incremental.upsert import (
    DEFAULT_BUCKETS,
    period_partition_expr,
    refresh_derived_table,
    matching,
)
from fundlake.operators.frames import run_in_parallel, union_all
from fundlake.operators.joins import adaptive_join, salted_join
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RawInput
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import Table

_EARLIEST = "DATE '0001-01-01'"
_LATEST = "DATE '9999-12-31'"
# These tables map funds to tickers for quotes and payments, so a change can affect any date.
_LISTING_DATE_RANGES = dict.fromkeys(
    ("current_funds", "stage_ticker_history"), (_EARLIEST, _LATEST)
)


@dataclass(frozen=True)
class MergeRules:
    """Rules for incrementally updating one gold table from its feeds.

    Each row derives from the ``origin`` feed row with the same key, ``cnpj`` and ``day``, and spans
    ``months`` calendar months. ``reach`` maps each feed to the first and last ``day`` that one of
    its new rows can affect. ``quotes`` selects the quotes needed to price a row.
    """

    model: str
    origin: str
    day: str
    reach: Mapping[str, tuple[str, str]]
    quotes: Callable[[ClosingPriceStore, DataFrame, set[str]], DataFrame] | None = None
    months: int = 1


def _single_day_range(date_expr: str) -> tuple[str, str]:
    return date_expr, date_expr


DISTRIBUTION_RULES = MergeRules(
    "fact_distributions",
    origin="stage_distributions",
    day="base_date",
    reach={
        **_LISTING_DATE_RANGES,
        "stage_distributions": _single_day_range("base_date"),
        "stage_splits": (_EARLIEST, "split_date"),
        "stage_quotes": ("first_quote", _LATEST),
    },
    quotes=ClosingPriceStore.on_any_day,
)

MONTHLY_HISTORY_RULES = MergeRules(
    "fund_monthly_history",
    origin="stage_monthly_reports",
    day="month_start",
    reach={
        **_LISTING_DATE_RANGES,
        "stage_monthly_reports": _single_day_range("month_start"),
        "stage_quotes": ("trunc(first_quote, 'month')", "last_quote"),
    },
    quotes=ClosingPriceStore.at_month_ends,
)

QUARTERLY_HISTORY_RULES = MergeRules(
    "fund_quarterly_history",
    origin="stage_quarterly_reports",
    day="quarter_start",
    reach={
        **_LISTING_DATE_RANGES,
        "stage_quarterly_reports": _single_day_range("quarter_start"),
        "stage_monthly_reports": _single_day_range("trunc(month_start, 'quarter')"),
        "stage_distributions": _single_day_range("trunc(base_date, 'quarter')"),
        "stage_splits": (_EARLIEST, "split_date"),
    },
    months=3,
)

MERGE_RULES = {
    rules.model: rules
    for rules in (DISTRIBUTION_RULES, MONTHLY_HISTORY_RULES, QUARTERLY_HISTORY_RULES)
}


class ModelMerge:
    """Maintain ``incremental/<model>``, partitioned by quarter.

    After each batch, the table matches a full refresh over all batches the warehouse has received.
    Merges in the same warehouse share their feeds, so a batch ID must identify the same load for
    all of them. ``inserted_batch`` is the batch that most recently inserted the row.
    """

    def __init__(
        self, warehouse: Warehouse, rules: MergeRules, buckets: int = DEFAULT_BUCKETS
    ):
        self.rules = rules
        self.table = warehouse.table("incremental", rules.model)
        self.feeds = Feeds(warehouse, buckets)

    def apply(
        self, batch: RawInput, batch_id: int, journal: Table | None = None
    ) -> None:
        """Merge new rows from all feeds. Previously applied batch IDs are ignored."""
        if self.table.has_batch(batch_id):
            return
        self.feeds.absorb(batch, batch_id, self.rules.reach)
        sources = {name: self.feeds[name] for name in self.rules.reach}
        if self.table.last_commit() is None:
            empty_df = self._build(
                {name: source.read(()) for name, source in sources.items()}
            )
            self.table.create(
                empty_df.selectExpr("*", "0 AS inserted_batch").schema,
                period_partition_expr(self.rules.day, "quarter"),
                sources[self.rules.origin].state().key,
            )
        refresh_derived_table(
            sources, self.table, batch_id, self._build, self._rebuild, journal
        )

    def in_scope(self, updates: Mapping[str, DataFrame], scratch: Scratch) -> DataFrame:
        """Return the origin feed rows that ``updates`` can affect."""
        scope = scratch.materialize(self._scope(updates))
        date_ranges = scope.groupBy(F.expr("string(trunc(first_day, 'month'))"))
        date_ranges = date_ranges.agg(F.expr("string(max(last_day))")).collect()
        origin = self.feeds[self.rules.origin]
        date_col = self.rules.day
        periods = {
            period
            for period in origin.partitions()
            if any(start <= period <= end for start, end in date_ranges)
        }
        in_range = f"{date_col} BETWEEN first_day AND last_day"
        return origin.read(
            periods,
            lambda df: salted_join(
                df, scope, ["cnpj"], date_col, "semi", in_range, null_safe=True
            ),
        )

    def _scope(self, updates: Mapping[str, DataFrame]) -> DataFrame:
        date_ranges = []
        for name, df in updates.items():
            if name == "stage_quotes":
                quote_ranges = df.groupBy("ticker").agg(
                    F.expr("min(date) AS first_quote"),
                    F.expr("max(date) AS last_quote"),
                )
                listings = (
                    self.feeds[table].read().select("cnpj", "ticker")
                    for table in _LISTING_DATE_RANGES
                )
                df = adaptive_join(union_all(listings), quote_ranges, ["ticker"])
            start, end = self.rules.reach[name]
            date_ranges.append(
                df.selectExpr("cnpj", f"{start} AS first_day", f"{end} AS last_day")
            )
        bounds = F.expr("min(first_day) AS first_day"), F.expr(
            "max(last_day) AS last_day"
        )
        return union_all(date_ranges).groupBy("cnpj").agg(*bounds)

    def _rebuild(
        self, updates: Mapping[str, DataFrame], scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        rules = self.rules
        # Materialize so Spark knows the size and a small result can filter feeds without a shuffle.
        affected = scratch.materialize(self.in_scope(updates, scratch))
        month_exprs = (
            f"add_months(trunc({rules.day}, 'month'), {n})" for n in range(rules.months)
        )
        months = (
            affected.selectExpr(f"explode(array({', '.join(month_exprs)}))")
            .distinct()
            .collect()
        )
        months = {month.isoformat() for (month,) in months}

        fund_keys = affected.select("cnpj").distinct()

        def load_feed(name: str) -> DataFrame:
            # The models read each feed several times; materialize to avoid repeating the lookup.
            return scratch.materialize(self.feeds.of_funds(name, fund_keys, months))

        names = [
            name for name in rules.reach if name not in (rules.origin, "stage_quotes")
        ]
        feed_dfs = run_in_parallel(scratch.spark, load_feed, names)
        inputs = {rules.origin: affected, **dict(zip(names, feed_dfs, strict=True))}
        if rules.quotes:
            listings = union_all(
                inputs[name].select("cnpj", "ticker") for name in _LISTING_DATE_RANGES
            )
            fund_months = affected.selectExpr(
                "cnpj", f"trunc({rules.day}, 'month') AS month_start"
            )
            ticker_months = (
                adaptive_join(listings, fund_months.distinct(), ["cnpj"])
                .drop("cnpj")
                .distinct()
            )
            ticker_months = scratch.materialize(ticker_months)
            inputs["stage_quotes"] = rules.quotes(
                self.feeds.closes, ticker_months, months
            )
        return matching(self.table, affected), self._build(inputs)

    def _build(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        staged = {name: df.drop("distribution_key") for name, df in inputs.items()}
        return Models({}, **staged)[self.rules.model]
