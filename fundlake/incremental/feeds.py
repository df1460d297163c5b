"""Typed, deduplicated feed tables shared by all incremental merges.

Each payload is parsed once, regardless of how many tables it affects. Rows are partitioned by
period where they have one and by fund otherwise, so merges can prune partitions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundlake.incremental.quotes import ClosingPriceStore, QuoteMerge
from fundlake.incremental.upsert import (
    DEFAULT_BUCKETS,
    by_hash,
    period_partition_expr,
    refresh_derived_table,
    make_dedup_merge,
    matching,
    upsert,
    upsert_if_newer,
)
from fundlake.models import distributions, funds, reports
from fundlake.operators.frames import run_in_parallel
from fundlake.operators.ranking import latest_per_key
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RawInput
from fundlake.storage.table import Table


@dataclass(frozen=True)
class _DedupSpec:
    """Deduplication rules for a bronze model. Without a ``period``, it is partitioned by fund.

    Set ``version`` when ``choose`` keeps the row that ranks highest by those columns.
    """

    choose: Callable[[DataFrame], DataFrame]
    key: list[str]
    period: str | None = None
    version: tuple[str, ...] = ()


_DEDUP_SPECS = {
    "stage_funds": _DedupSpec(funds.current_funds, ["cnpj"]),
    "stage_ticker_history": _DedupSpec(
        lambda df: df.select("cnpj", "ticker").distinct(), ["cnpj", "ticker"]
    ),
    "stage_distributions": _DedupSpec(
        lambda df: distributions.deduplicate_notices(df.drop("distribution_key")),
        ["distribution_key"],
        period_partition_expr("base_date", "month"),
        distributions.NOTICE_VERSION,
    ),
    "stage_monthly_reports": _DedupSpec(
        lambda df: latest_per_key(df, reports.MONTH_KEY, reports.MONTHLY_VERSION),
        reports.MONTH_KEY,
        "month_start",
        reports.MONTHLY_VERSION,
    ),
    "stage_quarterly_reports": _DedupSpec(
        reports.latest_quarterly_reports,
        reports.QUARTER_KEY,
        "quarter_start",
        reports.QUARTERLY_VERSION,
    ),
}


class Feeds:
    """The tables under ``feeds``, each named after the model it can substitute for.

    ``stage_quotes`` maps to the incremental quote fact table. ``current_funds`` holds only the
    columns that prices and payments depend on, so a manager change or a redelivered record
    triggers no recomputation.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS):
        self.warehouse = warehouse
        self.closes = ClosingPriceStore(self["stage_quotes"], self["month_end_closes"])
        self._by_fund = by_hash("cnpj", buckets)

    def __getitem__(self, name: str) -> Table:
        if name == "stage_quotes":
            return self.warehouse.table("incremental", "fact_daily_quotes")
        return self.warehouse.table("feeds", name)

    def absorb(self, batch: RawInput, batch_id: int, names: Iterable[str]) -> None:
        """Ingest a batch into the named tables, skipping any that have already committed it."""
        names = list(names)
        run_in_parallel(
            self.warehouse.spark,
            lambda name: self._absorb(name, batch, batch_id),
            names,
        )

    def of_funds(self, name: str, fund_keys: DataFrame, months: set[str]) -> DataFrame:
        """Read rows matching ``fund_keys`` on ``cnpj``, within ``months`` if they have a period."""
        if name in _DEDUP_SPECS and _DEDUP_SPECS[name].period:
            return self[name].read(
                months, lambda df: df.join(fund_keys, "cnpj", "semi")
            )
        return matching(self[name], fund_keys, ["cnpj"])

    def _absorb(self, name: str, batch: RawInput, batch_id: int) -> None:
        table = self[name]
        if name == "stage_quotes":
            if not table.has_batch(batch_id):
                QuoteMerge(self.warehouse).apply(batch["raw_quotes"], batch_id)
            self.closes.summarise(batch_id)
        elif table.has_batch(batch_id):
            return
        elif name == "current_funds":
            self._absorb("stage_funds", batch, batch_id)
            self._relist_funds(table, batch_id)
        elif name == "stage_splits":
            # Do not deduplicate: a repeated notice applies its split factor again.
            splits = Models(batch)[name]
            table.create(splits.schema, self._by_fund).append(splits, batch_id)
        else:
            spec = _DEDUP_SPECS[name]
            incoming = spec.choose(Models(batch)[name])
            table.create(incoming.schema, spec.period or self._by_fund, spec.key)
            if spec.version:
                upsert_if_newer(table, incoming, batch_id, spec.version)
            else:
                upsert(table, incoming, batch_id, make_dedup_merge(spec.choose))

    def _relist_funds(self, table: Table, batch_id: int) -> None:
        def build(inputs):
            return funds.current_funds(inputs["records"]).select(
                "cnpj", "ticker", "fund_type"
            )

        def rebuild(updates, _scratch):
            return matching(table, updates["records"]), build(updates)

        records = self["stage_funds"]
        table.create(
            build({"records": records.read(())}).schema, self._by_fund, ["cnpj"]
        )
        refresh_derived_table({"records": records}, table, batch_id, build, rebuild)
