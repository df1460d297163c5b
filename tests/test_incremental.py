"""After every batch, an incrementally merged table must match a full refresh of all rows so far."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader

from fundlake.incremental import merges
from fundlake.incremental.change_feed import WarehouseMerge
from fundlake.incremental.quotes import QuoteMerge
from fundlake.incremental.snapshots import backfill
from fundlake.models import bronze
from fundlake.plans.lineage import GOLD, get_layer_models
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RawTables
from fundlake.storage.scratch import Scratch
from tests.small_market import (
    ALPHA,
    BETA,
    SMALL_MARKET,
    filing,
    make_fund,
    make_notice,
    make_quote,
)
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    make_raw_frame,
    make_raw_frames,
    collect_values,
)


@pytest.mark.parametrize(
    "rules",
    [
        merges.DISTRIBUTION_RULES,
        merges.MONTHLY_HISTORY_RULES,
        merges.QUARTERLY_HISTORY_RULES,
    ],
    ids=lambda rules: rules.model,
)
def test_incremental_merge_matches_full_refresh(spark, messy_dir, rules):
    raw = RawTables(spark, messy_dir)
    cutoff = date(2024, 10, 2)
    merge = merges.ModelMerge(Warehouse(spark), rules)
    merge.apply(raw.loaded(before=cutoff), 1)
    assert_same_rows(
        merge.table.read().drop("inserted_batch"),
        query_reference_rows(messy_dir, rules.model, str(cutoff)),
    )
    merge.apply(raw.loaded(since=cutoff), 2)
    last_commit = merge.table.last_commit()
    merge.apply(raw.loaded(since=cutoff), 2)
    assert merge.table.last_commit() == last_commit
    assert_same_rows(
        merge.table.read().drop("inserted_batch"),
        query_reference_rows(messy_dir, rules.model),
    )


def test_upstream_changes_update_delete_and_reinsert_distribution(spark):
    merge = merges.ModelMerge(Warehouse(spark), merges.DISTRIBUTION_RULES)

    def apply_and_collect(batch_id, **batch):
        merge.apply(make_raw_frames(spark, **batch), batch_id)
        stored_df = merge.table.read()
        return collect_values(
            stored_df, "adjusted_amount", "base_close_price", "inserted_batch"
        )

    initial_batch = {
        "raw_funds": [make_fund(ALPHA, "AAAA11")],
        "raw_distributions": [make_notice("a", "2024-03-15", 2)],
    }
    split = {"cnpj": ALPHA, "split_date": "2024-03-15", "factor": 0.5}
    assert apply_and_collect(1, **initial_batch) == [(2, None, 1)]
    assert apply_and_collect(
        2, raw_quotes=[make_quote("AAAA11", "2022-01-03", 90)]
    ) == [(2, 90, 1)]
    assert apply_and_collect(3, raw_splits=[split]) == [(1, 90, 1)]
    assert (
        apply_and_collect(4, raw_funds=[make_fund(ALPHA, "NEWA11", "2024-06-01")]) == []
    )
    assert apply_and_collect(5, raw_ticker_history=[make_fund(ALPHA, "AAAA11")]) == [
        (1, 90, 5)
    ]


def test_quote_merge_scope_is_limited_to_distributions_on_or_after_its_date(spark):
    merge = merges.ModelMerge(Warehouse(spark), merges.DISTRIBUTION_RULES)
    merge.apply(make_raw_frames(spark, **SMALL_MARKET), 1)
    quotes_df = make_raw_frame(
        spark,
        make_quote("AAAA11", "2024-04-20", 105),
        make_quote("BBBC11", "2024-04-20", 9),
    )
    in_scope_df = merge.in_scope(
        {"stage_quotes": bronze.stage_quotes(quotes_df)}, Scratch(spark)
    )
    assert collect_values(in_scope_df, "cnpj", "base_date") == [
        (ALPHA, date(2024, 5, 2))
    ]


def test_daily_batch_reads_only_affected_partitions_and_month_end_closes(
    spark, monkeypatch
):
    merge = merges.ModelMerge(Warehouse(spark), merges.DISTRIBUTION_RULES)
    merge.apply(make_raw_frames(spark, **SMALL_MARKET), 1)
    partitions_read = set()
    read_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        partitions_read.update(
            re.findall(r"(\w+)/data/\w+/part=(\d+-\d+)", " ".join(paths))
        )
        return read_parquet(reader, *paths)

    daily_batch = {
        "raw_quotes": [make_quote("AAAA11", "2024-06-20", None)],
        "raw_distributions": [make_notice("new", "2024-06-20", 1)],
    }
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        merge.apply(make_raw_frames(spark, **daily_batch), 2)

    assert {
        (table, period)
        for table, period in partitions_read
        if table != "month_end_closes"
    } == {
        ("fact_daily_quotes", "2024-06"),
        ("stage_distributions", "2024-06"),
        ("fact_distributions", "2024-04"),
    }
    inserted_df = merge.table.read().where("inserted_batch = 2")
    assert collect_values(inserted_df, "quote_date", "base_close_price") == [
        (date(2024, 3, 10), 100)
    ]


def test_out_of_order_loads_produce_correct_gold_tables_and_change_logs(
    spark, messy_dir
):
    merge = WarehouseMerge(Warehouse(spark))
    raw = RawTables(spark, messy_dir)
    july = date(2024, 7, 1)
    october = date(2024, 10, 2)
    for batch_id, period in enumerate([(october, None), (None, july), (july, october)]):
        merge.apply(raw.loaded(*period), batch_id)
    for model in get_layer_models(GOLD):
        expected = query_reference_rows(messy_dir, model)
        stored_df = merge.table(model).read().drop("inserted_batch", "changed_batch")
        assert_same_rows(stored_df, expected)
        net_rows_expr = "count(after) - count(before)"
        assert collect_values(merge.journal(model).read(), net_rows_expr) == [
            (len(expected),)
        ]


def test_duplicate_batch_writes_no_rows_and_ticker_change_is_logged(spark, tmp_path):
    merge = WarehouseMerge(Warehouse(spark, str(tmp_path)))
    merge.apply(make_raw_frames(spark, **SMALL_MARKET), 1)
    initial_files = set(tmp_path.rglob("*.parquet"))
    merge.apply(make_raw_frames(spark, **SMALL_MARKET | {"raw_splits": []}), 2)
    assert set(tmp_path.rglob("*.parquet")) == initial_files

    merge.apply(
        make_raw_frames(spark, raw_funds=[make_fund(BETA, "AAAA11", "2024-06-01")]), 3
    )
    changes_df = merge.changes().where("batch > 1 AND model = 'dim_funds'")
    assert collect_values(
        changes_df, "batch", "row_key", "change_type", "changed_columns"
    ) == [
        (3, "AAAA11", "update", "cnpj,updated_at"),
        (3, "BBBC11", "delete", None),
    ]
    indicator_changes_df = merge.journal("fund_indicators").read().where("batch = 3")
    assert collect_values(indicator_changes_df, "before.cnpj AS old", "after.cnpj") == [
        (ALPHA, BETA),
        (BETA, None),
    ]


def test_retrying_failed_batch_rewrites_only_affected_quarter(spark, monkeypatch):
    merge = merges.ModelMerge(Warehouse(spark), merges.MONTHLY_HISTORY_RULES)
    merge.apply(make_raw_frames(spark, **SMALL_MARKET), 1)
    initial_partitions = merge.table.last_commit().folders
    batch = make_raw_frames(
        spark,
        raw_quotes=[make_quote("OLDA11", "2024-04-30", 70)],
        raw_fiagro_monthly_reports=[filing("2024-05-01", cnpj=None)],
    )

    def raise_connection_error(*_args, **_kwargs):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(merge.table, "append", raise_connection_error)
        merge.apply(batch, 2)
    merge.apply(batch, 2)

    assert collect_values(
        merge.table.read(), "month(month_start)", "close_price", "inserted_batch"
    ) == [
        (3, 100, 1),
        (4, 70, 1),
        (5, None, 2),
        (6, 110, 1),
    ]
    assert (
        merge.table.last_commit().folders["2024-01-01"]
        == initial_partitions["2024-01-01"]
    )


def test_upsert_replaces_quote_only_with_strictly_newer_version(spark):
    def make_version(day, close, updated_day):
        return make_quote("AAAA11", day, close, updated_at=f"2024-09-0{updated_day}")

    merge = QuoteMerge(Warehouse(spark))
    existing = [make_version(f"2024-0{month}-01", 10, 5) for month in (1, 2, 3, 4)]
    merge.apply(make_raw_frame(spark, *existing), 1)
    january_partition = merge.table.last_commit().folders["2024-01-01"]
    incoming = [
        existing[1],
        make_version("2024-03-01", 99, 4),
        make_version("2024-04-01", None, 6),
    ]
    merge.apply(
        make_raw_frame(spark, *incoming, make_version("2024-05-01", 12, 1), "not json"),
        2,
    )
    merge.apply(make_raw_frame(spark, make_version("2024-06-01", 13, 1)), 2)

    columns = ("month(date)", "close_price", "inserted_batch", "changed_batch")
    assert collect_values(merge.table.read(), *columns) == [
        (1, 10, 1, 1),
        (2, 10, 1, 1),
        (3, 10, 1, 1),
        (4, None, 1, 2),
        (5, 12, 2, 2),
    ]
    assert merge.table.last_commit().folders["2024-01-01"] == january_partition


def test_rerunning_a_snapshot_date_replaces_only_its_rows(spark):
    table = Warehouse(spark).table("history", "indicator_snapshots")
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    records = [
        (make_fund(ALPHA, "OLDA11"), datetime(2023, 12, 31, 23, 59)),
        (make_fund(ALPHA, "AAAA11", "2023-06-01"), datetime(2024, 1, 1)),
    ]
    backfill(make_raw_frames(spark, raw_funds=records), table, [february, january])
    assert collect_values(table.read(), "snapshot_date", "ticker") == [
        (january, "OLDA11"),
        (february, "AAAA11"),
    ]
    backfill(
        make_raw_frames(spark, raw_funds=[make_fund(BETA, "BBBB11")]), table, [february]
    )
    assert collect_values(table.read(), "snapshot_date", "ticker") == [
        (january, "OLDA11"),
        (february, "BBBB11"),
    ]
