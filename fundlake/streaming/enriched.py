"""Live tables that enrich one streaming feed with static data from the other feeds.

The static data is computed once, when the table is opened. It is kept in scratch space, partitioned
so that a micro-batch reads only the months and buckets that it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.incremental.quotes import MONTH_PARTITION_EXPR, ClosingPriceStore
from fundlake.incremental.upsert import (
    DEFAULT_BUCKETS,
    by_hash,
    period_partition_expr,
    matching,
    apply_diff,
    upsert,
)
from fundlake.models import bronze, distributions
from fundlake.models.indicators import fund_indicators
from fundlake.operators.frames import run_in_parallel
from fundlake.operators.joins import adaptive_join
from fundlake.operators.ranking import as_struct, latest_per_key
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import empty_raw_frame
from fundlake.storage.scratch import Scratch, materialize
from fundlake.storage.table import Table


class LiveDistributions:
    """``live/distribution_yields``: notices priced and split-adjusted on arrival.

    Notices that match no current fund are stored with a null ``current_ticker`` and filtered out
    on read.
    """

    def __init__(
        self, warehouse: Warehouse, static: Models, buckets: int = DEFAULT_BUCKETS
    ):
        fund_bucket_expr = by_hash("cnpj", buckets)
        self._listings, self._splits, quotes = _write_lookup_tables(
            (static["listings"], fund_bucket_expr),
            (static["stage_splits"], fund_bucket_expr),
            (
                static["closing_quotes"].select("ticker", "date", "close_price"),
                MONTH_PARTITION_EXPR,
            ),
        )
        self._closes = ClosingPriceStore(
            quotes, Table(warehouse.spark, Scratch(warehouse.spark).folder)
        )
        self._closes.summarise(batch_id=0)
        empty_lookups = (
            table.read(()) for table in (self._listings, self._splits, quotes)
        )
        schema = _enrich_notices(
            _stage_notices(empty_raw_frame(warehouse.spark)), *empty_lookups
        ).schema
        self.table = warehouse.table("live", "distribution_yields")
        self.table.create(
            schema, period_partition_expr("base_date", "month"), ["distribution_key"]
        )

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        with Scratch(self.table.spark) as scratch:
            incoming_df = scratch.materialize(_stage_notices(raw_df))
            existing_df = matching(self.table, incoming_df)
            versions = existing_df.select(*incoming_df.columns).unionByName(incoming_df)
            latest_notices = latest_per_key(
                versions, ["distribution_key"], distributions.NOTICE_VERSION
            )
            fund_keys = incoming_df.select("cnpj").distinct()
            listings, splits = _lookup_by_key(
                [self._listings, self._splits], fund_keys, "cnpj"
            )
            # Materializing provides size statistics, so a small result filters the quotes without
            # a shuffle.
            listings = scratch.materialize(listings)
            fund_months = incoming_df.selectExpr(
                "cnpj", "trunc(base_date, 'month') AS month_start"
            )
            ticker_months = adaptive_join(listings, fund_months.distinct(), ["cnpj"])
            ticker_months = scratch.materialize(
                ticker_months.select("ticker", "month_start").distinct()
            )
            quotes = self._closes.on_any_day(
                ticker_months, self.table.partitions_of(incoming_df)
            )
            apply_diff(
                self.table,
                existing_df,
                _enrich_notices(latest_notices, listings, splits, quotes),
                batch_id,
            )

    def read(self) -> DataFrame:
        matched_df = self.table.read().where("current_ticker IS NOT NULL")
        return distributions.fact_distributions(matched_df)


class LiveIndicators:
    """``live/fund_indicators``: the dashboard, repriced whenever a fund's latest quote changes.

    The table is seeded with every fund in the dimension, without prices. Each row also stores the
    version of its latest quote for comparison with incoming revisions.
    """

    def __init__(
        self, warehouse: Warehouse, static: Models, buckets: int = DEFAULT_BUCKETS
    ):
        funds = materialize(static["dim_funds"])
        payments = static["adjusted_distributions"].selectExpr(
            "current_ticker AS ticker", "current_ticker", "base_date", "adjusted_amount"
        )
        reports = latest_per_key(
            static["monthly_reports"], ["cnpj"], ["month_start"]
        ).drop("ticker")
        reports = reports.join(funds.select("cnpj", "ticker"), "cnpj")
        ticker_bucket_expr = by_hash("ticker", buckets)
        self._static = _write_lookup_tables(
            *((df, ticker_bucket_expr) for df in (funds, payments, reports))
        )
        empty_quotes = _get_latest_quotes(empty_raw_frame(warehouse.spark))
        unpriced_df = _build_dashboard(
            empty_quotes, *(table.read() for table in self._static)
        )
        self.table = warehouse.table("live", "fund_indicators")
        if not self.table.create(
            unpriced_df.schema, ticker_bucket_expr, ["ticker"]
        ).partitions():
            self.table.append(unpriced_df)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        def reprice(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            versions = existing_df.select(*incoming_df.columns).unionByName(incoming_df)
            quotes = versions.groupBy("ticker").agg(
                F.expr("max(last_quote) AS last_quote")
            )
            return _build_dashboard(
                quotes, *_lookup_by_key(self._static, incoming_df, "ticker")
            )

        upsert(self.table, _get_latest_quotes(raw_df), batch_id, reprice)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_quote")


def _write_lookup_tables(*table_specs: tuple[DataFrame, str]) -> list[Table]:
    """Write a scratch table for each (DataFrame, partition expression) pair."""
    spark = table_specs[0][0].sparkSession

    def write_table(table_spec: tuple[DataFrame, str]) -> Table:
        df, partition_by = table_spec
        table = Table(spark, Scratch(spark).folder).create(df.schema, partition_by)
        table.append(df)
        return table

    return run_in_parallel(spark, write_table, table_specs)


def _lookup_by_key(
    tables: Sequence[Table], keys_df: DataFrame, key: str
) -> list[DataFrame]:
    return run_in_parallel(
        keys_df.sparkSession, lambda table: matching(table, keys_df, [key]), tables
    )


def _stage_notices(raw_df: DataFrame) -> DataFrame:
    return distributions.deduplicate_notices(bronze.DISTRIBUTIONS.stage(raw_df))


def _enrich_notices(
    notices: DataFrame, listings: DataFrame, splits: DataFrame, quotes: DataFrame
) -> DataFrame:
    notices_with_fund = distributions.with_owning_fund(notices, listings, "left")
    return distributions.with_yield(
        distributions.with_adjusted_amount(notices_with_fund, splits),
        distributions.get_base_prices(notices, listings, quotes),
    )


def _get_latest_quotes(raw_df: DataFrame) -> DataFrame:
    last_quote_expr = f"max({as_struct('date', *bronze.CLOSE_VERSION)}) AS last_quote"
    return bronze.CLOSES.stage(raw_df).groupBy("ticker").agg(F.expr(last_quote_expr))


def _build_dashboard(
    latest_quotes: DataFrame, funds: DataFrame, payments: DataFrame, reports: DataFrame
) -> DataFrame:
    quotes = latest_quotes.selectExpr("ticker", "last_quote.*")
    indicators = fund_indicators(funds, quotes, payments, reports)
    return indicators.join(latest_quotes, "ticker", "left").select(
        *indicators.columns, "last_quote"
    )
