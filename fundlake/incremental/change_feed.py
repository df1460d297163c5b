"""Incrementally update all six gold tables and publish their change data feed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from fundlake.incremental.feeds import Feeds
from fundlake.incremental.funds import LiveFunds
from fundlake.incremental.merges import MERGE_RULES, ModelMerge
from fundlake.incremental.quotes import QuoteMerge
from fundlake.incremental.upsert import (
    DEFAULT_BUCKETS,
    by_hash,
    refresh_derived_table,
    matching,
)
from fundlake.models import bronze
from fundlake.models.indicators import fund_indicators
from fundlake.models.reports import MONTHLY_VERSION
from fundlake.operators.frames import run_in_parallel, union_all
from fundlake.operators.ranking import latest_per_key
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RawInput
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import Table

# (key, period) columns that identify a gold row to consumers. Only history tables have a period.
_ROW_IDENTIFIERS = {
    "dim_funds": ("ticker", None),
    "fact_daily_quotes": ("quote_key", None),
    "fact_distributions": ("distribution_key", None),
    "fund_monthly_history": ("cnpj", "month_start"),
    "fund_quarterly_history": ("cnpj", "quarter_start"),
    "fund_indicators": ("ticker", None),
}

# (key, ordering columns) for feeds where the dashboard needs only the latest record per key.
_LATEST_RECORD_SPECS = {
    "stage_quotes": ("ticker", ("date", *bronze.QUOTE_VERSION)),
    "stage_monthly_reports": ("cnpj", ("month_start", *MONTHLY_VERSION)),
}


class WarehouseMerge:
    """Maintain all gold tables under ``incremental``, each with a journal in ``changes/<model>``.

    After each batch, the tables match a full refresh over all batches so far. A journal records
    every row that a ``batch`` inserted, updated or deleted, with full ``before`` and ``after``
    images. Batches first applied through a single-table merge are missing from the journal.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS):
        self._warehouse = warehouse
        self._buckets = buckets
        self._feeds = Feeds(warehouse, buckets)
        self._quotes = QuoteMerge(warehouse)
        self._funds = LiveFunds(warehouse, buckets, area="incremental")

    def table(self, model: str) -> Table:
        return self._warehouse.table("incremental", model)

    def journal(self, model: str) -> Table:
        return self._warehouse.table("changes", model)

    def apply(self, batch: RawInput, batch_id: int) -> None:
        """Apply one batch of all raw tables. If interrupted, retry it before the next batch."""
        if self.table("fund_indicators").has_batch(batch_id):
            return

        def merge_quotes():
            self._quotes.apply(
                batch["raw_quotes"], batch_id, self.journal("fact_daily_quotes")
            )
            self._feeds.absorb(batch, batch_id, ["stage_quotes"])

        other_feeds = {
            name for rules in MERGE_RULES.values() for name in rules.reach
        } - {"stage_quotes"}
        feed_steps = [
            merge_quotes,
            partial(self._feeds.absorb, batch, batch_id, other_feeds),
            partial(
                self._funds.apply,
                batch["raw_funds"],
                batch_id,
                self.journal("dim_funds"),
            ),
        ]
        model_steps = [
            partial(self._keep_latest, name, batch_id) for name in _LATEST_RECORD_SPECS
        ]
        for model, rules in MERGE_RULES.items():
            merge = ModelMerge(self._warehouse, rules, self._buckets)
            model_steps.append(
                partial(merge.apply, batch, batch_id, self.journal(model))
            )
        for steps in (feed_steps, model_steps):
            run_in_parallel(self._warehouse.spark, lambda step: step(), steps)
        self._update_dashboard(batch_id)

    def changes(self) -> DataFrame:
        """Union all journals, listing each change's batch, row key, type and changed columns."""

        def identifier_expr(column: str | None) -> str:
            return (
                f"coalesce(after.{column}, before.{column})" if column else "date(NULL)"
            )

        change_type = """CASE WHEN before IS NULL THEN 'insert'
                              WHEN after IS NULL THEN 'delete' ELSE 'update' END"""
        return union_all(
            self.journal(model)
            .read()
            .selectExpr(
                "batch",
                f"'{model}' AS model",
                f"{identifier_expr(key)} AS row_key",
                f"{identifier_expr(period)} AS period_start",
                f"{change_type} AS change_type",
                "changed_columns",
            )
            for model, (key, period) in _ROW_IDENTIFIERS.items()
        )

    def _latest(self, feed: str) -> Table:
        return self._feeds[feed.replace("stage_", "latest_")]

    def _keep_latest(self, feed: str, batch_id: int) -> None:
        table, (key, order_by) = self._latest(feed), _LATEST_RECORD_SPECS[feed]

        def build(inputs):
            return latest_per_key(
                inputs[feed].drop("inserted_batch", "changed_batch"), [key], order_by
            )

        def rebuild(updates, _scratch):
            stored = matching(table, updates[feed])
            return stored, latest_per_key(
                stored.unionByName(build(updates)), [key], order_by
            )

        source = self._feeds[feed]
        table.create(
            build({feed: source.read(())}).schema, by_hash(key, self._buckets), [key]
        )
        refresh_derived_table({feed: source}, table, batch_id, build, rebuild)

    def _update_dashboard(self, batch_id: int) -> None:
        table = self.table("fund_indicators")
        sources = {
            "funds": self._funds.table,
            "quotes": self._latest("stage_quotes"),
            "payments": self.table("fact_distributions"),
            "reports": self._latest("stage_monthly_reports"),
            "claims": self._funds.claims,
        }

        def build(inputs: Mapping[str, DataFrame]) -> DataFrame:
            return fund_indicators(
                inputs["funds"], inputs["quotes"], inputs["payments"], inputs["reports"]
            )

        def rebuild(updates: Mapping[str, DataFrame], scratch: Scratch):
            # Deleted claims also cover a renamed fund's old ticker, which loses its payments.
            affected = [
                updates["claims"],
                updates["quotes"],
                matching(self._funds.funds, updates["reports"]),
            ]
            affected.append(updates["payments"].selectExpr("current_ticker AS ticker"))
            tickers = union_all(df.select("ticker") for df in affected).distinct()
            tickers = scratch.materialize(tickers)
            funds, quotes = run_in_parallel(
                scratch.spark,
                lambda name: scratch.materialize(matching(sources[name], tickers)),
                ["funds", "quotes"],
            )
            past_year = quotes.selectExpr("date", "explode(sequence(-12, 0)) AS shift")
            quarters = sources["payments"].partitions_of(
                past_year.selectExpr("add_months(date, shift) AS base_date")
            )
            payment_keys = tickers.selectExpr("ticker AS current_ticker")
            payments = (
                sources["payments"]
                .read(quarters)
                .join(payment_keys, "current_ticker", "semi")
            )
            reports = matching(sources["reports"], funds)
            return matching(table, tickers), fund_indicators(
                funds, quotes, payments, reports
            )

        schema = build(
            {name: source.read(()) for name, source in sources.items()}
        ).schema
        table.create(schema, by_hash("ticker", self._buckets), ["ticker"])
        refresh_derived_table(
            sources, table, batch_id, build, rebuild, self.journal("fund_indicators")
        )
