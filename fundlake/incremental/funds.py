"""Incrementally update the fund dimension from batches or a stream of master records."""

from pyspark.sql import DataFrame

from fundlake.incremental.upsert import (
    DEFAULT_BUCKETS,
    by_hash,
    refresh_derived_table,
    matching,
    apply_diff,
)
from fundlake.models import bronze
from fundlake.models.funds import current_funds, dim_funds
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import empty_raw_frame
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import Table


class LiveFunds:
    """Maintain ``<area>/dim_funds``, handling renames and ticker reassignments.

    A fund that loses its ticker to another is removed from the dimension, but is restored when
    that fund releases the ticker. To support this, each fund's current record is also stored in
    ``funds`` for lookup by cnpj and in ``claims`` for lookup by ticker.
    """

    def __init__(
        self, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS, area: str = "live"
    ):
        records = bronze.FUNDS.stage(empty_raw_frame(warehouse.spark))
        by_ticker = by_hash("ticker", buckets)
        self.funds = warehouse.table(area, "current_funds")
        self.funds.create(records.schema, by_hash("cnpj", buckets), ["cnpj"])
        self.claims = warehouse.table(area, "ticker_claims")
        self.claims.create(records.schema, by_ticker, ["ticker", "cnpj"])
        self.table = warehouse.table(area, "dim_funds")
        self.table.create(dim_funds(records).schema, by_ticker, ["ticker"])

    def apply(
        self, raw: DataFrame, batch_id: int, journal: Table | None = None
    ) -> None:
        """Merge a batch of master records. Previously applied batch IDs are ignored."""

        def build(inputs):
            return dim_funds(inputs["claims"])

        def reassign_tickers(updates, _scratch):
            affected_tickers = updates["claims"].select("ticker").distinct()
            owners = dim_funds(matching(self.claims, affected_tickers, ["ticker"]))
            return matching(self.table, affected_tickers), owners

        if not self.funds.has_batch(batch_id):
            self._record(raw, batch_id)
        refresh_derived_table(
            {"claims": self.claims},
            self.table,
            batch_id,
            build,
            reassign_tickers,
            journal,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _record(self, raw: DataFrame, batch_id: int) -> None:
        with Scratch(self.table.spark) as scratch:
            incoming = scratch.materialize(current_funds(bronze.FUNDS.stage(raw)))
            stored = matching(self.funds, incoming)
            merged = current_funds(stored.unionByName(incoming))
            # Commit funds last so that a retry can still find the stale claims to delete.
            for table in (self.claims, self.funds):
                apply_diff(table, stored, merged, batch_id)
