"""Live tables derived only from raw quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import start_of_hour
from fundlake.functions.numbers import ratio_if_both_positive
from fundlake.incremental.quotes import QuoteMerge
from fundlake.incremental.upsert import DEFAULT_BUCKETS, by_hash, upsert
from fundlake.models import bronze
from fundlake.operators.ranking import top_n_per_key
from fundlake.plans.warehouse import Warehouse
from fundlake.quality.rejects import get_rejected_rows
from fundlake.sources.raw import empty_raw_frame
from fundlake.storage.scratch import Scratch

LATE_AFTER_DAYS = 3


class LiveQuotes:
    """``live/fact_daily_quotes``, with its rejected rows in ``quarantine/live_quotes``."""

    def __init__(self, warehouse: Warehouse):
        self._merge = QuoteMerge(warehouse, area="live")
        self.table = self._merge.table
        self.quarantine = warehouse.table("quarantine", "live_quotes")

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        payload_if_rejected = F.expr("nvl2(reject_reason, payload, NULL)")
        with Scratch(self.table.spark) as scratch:
            validated_df = scratch.materialize(
                bronze.QUOTES.screen(raw_df).withColumn("payload", payload_if_rejected)
            )
            self.quarantine.append(
                get_rejected_rows(validated_df, "raw_quotes"), batch_id
            )
            self._merge.apply_staged(bronze.QUOTES.accepted(validated_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("inserted_batch", "changed_batch")


class PriceBoard:
    """``live/price_board``: each ticker's last two closing prices and the change between them.

    Each row also stores the versions of those two quotes for comparison with incoming revisions.
    Older dates can never re-enter the board, so no other state is needed.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS):
        schema = build_price_board(
            bronze.closing_quotes(empty_raw_frame(warehouse.spark))
        ).schema
        self.table = warehouse.table("live", "price_board")
        self.table.create(schema, by_hash("ticker", buckets), ["ticker"])

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        def merge_quotes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            versions = existing_df.selectExpr("inline(recent_quotes)").unionByName(
                incoming_df
            )
            return build_price_board(
                bronze.deduplicate_quotes(versions, bronze.CLOSE_VERSION)
            )

        recent_quotes = _last_two_days(bronze.closing_quotes(raw_df)).drop("place")
        upsert(self.table, recent_quotes, batch_id, merge_quotes)

    def read(self) -> DataFrame:
        return self.table.read().drop("recent_quotes")


class FeedHealth:
    """``live/feed_health``: received, rejected, late and repaired row counts per ingestion hour."""

    def __init__(self, warehouse: Warehouse):
        schema = compute_hourly_health(empty_raw_frame(warehouse.spark)).schema
        self.table = warehouse.table("live", "feed_health")
        self.table.create(schema, "year(hour_start)", ["hour_start"])

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        def sum_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name)
                for name in existing_df.columns
                if name != "hour_start"
            )
            return existing_df.unionByName(incoming_df).groupBy("hour_start").agg(*sums)

        upsert(self.table, compute_hourly_health(raw_df), batch_id, sum_counts)

    def read(self) -> DataFrame:
        return self.table.read()


def build_price_board(quotes: DataFrame) -> DataFrame:
    """Build the price board from quotes already deduplicated by ticker and date."""
    pivot_columns = (
        F.expr(f"max({column}) FILTER (WHERE place = {rank}) AS {prefix}_{suffix}")
        for rank, prefix in enumerate(("latest", "previous"), start=1)
        for column, suffix in (("date", "date"), ("close_price", "close"))
    )
    return (
        _last_two_days(quotes)
        .groupBy("ticker")
        .agg(
            *pivot_columns,
            F.sort_array(F.collect_list(F.struct(*quotes.columns))).alias(
                "recent_quotes"
            ),
        )
        .selectExpr(
            "*",
            f"{ratio_if_both_positive('latest_close', 'previous_close')} AS price_ratio",
        )
    )


def compute_hourly_health(raw_quotes: DataFrame) -> DataFrame:
    """Compute hourly data quality counts for raw quotes. Counts are additive across batches."""
    is_late = f"datediff(date(loaded_at), date) > {LATE_AFTER_DAYS}"
    has_valid_range = (
        f"high_price <=> {bronze.REPAIRED_HIGH} AND low_price <=> {bronze.REPAIRED_LOW}"
    )
    return (
        bronze.QUOTES.screen(raw_quotes)
        .groupBy(F.expr(f"{start_of_hour('loaded_at')} AS hour_start"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(NOT readable) AS unreadable_rows"),
            F.expr("count_if(readable AND reject_reason IS NOT NULL) AS rejected_rows"),
            F.expr(f"count_if(reject_reason IS NULL AND {is_late}) AS late_rows"),
            F.expr(
                f"count_if(reject_reason IS NULL AND NOT ({has_valid_range})) AS repaired_rows"
            ),
        )
    )


def _last_two_days(quotes: DataFrame) -> DataFrame:
    return top_n_per_key(quotes, ["ticker"], ["date DESC"], 2)
