"""Live table contents must not depend on batch boundaries, arrival order, restarts or replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundlake.incremental.funds import LiveFunds
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.streaming.enriched import LiveDistributions, LiveIndicators
from fundlake.streaming.follow import process_available_files
from fundlake.streaming.quotes import FeedHealth, LiveQuotes, PriceBoard
from tests.messy_market import generate_messy_market
from tests.small_market import ALPHA, BETA, SMALL_MARKET, make_fund, make_quote
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    make_raw_frame,
    make_raw_frames,
    collect_values,
    write_raw_file,
)


class FailAfterWriteSink:
    """Sink that applies a micro-batch, then fails before Spark commits it, forcing a replay."""

    def __init__(self, sink):
        self.live, self.table = sink, sink.table

    def apply(self, raw_df, batch_id):
        self.live.apply(raw_df, batch_id)
        raise ConnectionError


def run_stream_with_failure(input_dir: Path, source: str, sink_factory):
    rows = generate_messy_market(seed=1)[source]
    for file_index in range(3):
        write_raw_file(input_dir / f"{file_index}.parquet", rows[file_index::3])
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        process_available_files(
            str(input_dir), FailAfterWriteSink(sink_factory()), files_per_batch=1
        )
    sink = sink_factory()
    process_available_files(str(input_dir), sink, files_per_batch=1)
    assert sink.table.last_commit().batches == [[0, 2]]
    return sink


@pytest.mark.parametrize(
    ("kind", "source", "expected"),
    [
        (PriceBoard, "raw_quotes", "price_board"),
        (FeedHealth, "raw_quotes", "feed_health"),
        (LiveFunds, "raw_funds", "dim_funds"),
    ],
)
def test_live_table_matches_batch_result(
    spark, tmp_path, messy_dir, kind, source, expected
):
    warehouse = Warehouse(spark)
    sink = run_stream_with_failure(tmp_path, source, lambda: kind(warehouse))
    assert_same_rows(sink.read(), query_reference_rows(messy_dir, expected))


@pytest.mark.parametrize(
    ("kind", "source", "expected"),
    [
        (LiveDistributions, "raw_distributions", "fact_distributions"),
        (LiveIndicators, "raw_quotes", "fund_indicators"),
    ],
)
def test_enriched_table_matches_batch_result(
    spark, tmp_path, messy_dir, kind, source, expected
):
    warehouse = Warehouse(spark)
    static_models = open_models(spark, messy_dir)
    sink = run_stream_with_failure(
        tmp_path, source, lambda: kind(warehouse, static_models)
    )
    assert_same_rows(sink.read(), query_reference_rows(messy_dir, expected))


def test_live_quotes_quarantine_each_rejected_row_once(spark, tmp_path, messy_dir):
    warehouse = Warehouse(spark)
    sink = run_stream_with_failure(
        tmp_path, "raw_quotes", lambda: LiveQuotes(warehouse)
    )
    rejected_rows = query_reference_rows(messy_dir, "staging_rejects")
    assert_same_rows(sink.read(), query_reference_rows(messy_dir, "fact_daily_quotes"))
    assert_same_rows(
        sink.quarantine.read(),
        [row for row in rejected_rows if row["source"] == "raw_quotes"],
    )


def test_released_ticker_reverts_to_previous_fund(spark):
    sink = LiveFunds(Warehouse(spark))

    def apply_and_collect(batch_id, *records):
        sink.apply(make_raw_frame(spark, *records), batch_id)
        return collect_values(sink.read(), "ticker", "cnpj")

    assert apply_and_collect(0, make_fund(ALPHA, "AAAA11", "2024-01-01")) == [
        ("AAAA11", ALPHA)
    ]
    assert apply_and_collect(1, make_fund(BETA, "AAAA11", "2024-02-01")) == [
        ("AAAA11", BETA)
    ]
    assert apply_and_collect(2, make_fund(BETA, "BBBB11", "2024-03-01")) == [
        ("AAAA11", ALPHA),
        ("BBBB11", BETA),
    ]
    assert apply_and_collect(
        3,
        make_fund(ALPHA, "NEWA11", "2024-04-01"),
        make_fund(BETA, "LATE11", "2023-01-01"),
    ) == [
        ("BBBB11", BETA),
        ("NEWA11", ALPHA),
    ]


def test_indicators_start_null_and_trailing_window_advances_with_quotes(spark):
    sink = LiveIndicators(
        Warehouse(spark), Models(make_raw_frames(spark, **SMALL_MARKET))
    )

    def collect_indicators():
        return collect_values(
            sink.read(), "ticker", "round(distributions_per_share_12m, 9)"
        )

    assert collect_indicators() == [("AAAA11", None), ("BBBC11", None)]
    sink.apply(make_raw_frame(spark, make_quote("AAAA11", "2024-03-10", 100)), 0)
    assert collect_indicators() == [("AAAA11", 0.2), ("BBBC11", None)]
    sink.apply(make_raw_frame(spark, *SMALL_MARKET["raw_quotes"]), 1)
    assert collect_indicators() == [("AAAA11", 150.4), ("BBBC11", None)]


@pytest.mark.parametrize("kind", [PriceBoard, LiveQuotes, LiveFunds, LiveIndicators])
def test_micro_batch_writes_only_changed_tickers(spark, kind):
    def make_rows(count, version):
        version_date = f"2024-03-0{version}"
        funds = (
            make_fund(f"{n:014d}", f"T{n:05d}", version_date) for n in range(count)
        )
        return [
            make_quote(record["ticker"], "2024-03-01", version) | record
            for record in funds
        ]

    static_args = (
        [Models(make_raw_frames(spark, raw_funds=make_rows(5000, 1)))]
        if kind is LiveIndicators
        else []
    )
    sink = kind(Warehouse(spark), *static_args)
    sink.apply(make_raw_frame(spark, *make_rows(5000, 1)), 0)
    locations_before = set(sink.table.locations())
    sink.apply(make_raw_frame(spark, *make_rows(40, 2), *make_rows(500, 1)), 1)

    assert (
        spark.read.parquet(*set(sink.table.locations()) - locations_before).count()
        == 40
    )
    assert sink.read().count() == 5000
