"""Performance-critical steps must avoid unnecessary per-row work on large tables."""

import re
from datetime import date
from unittest.mock import DEFAULT, Mock

import pytest

from fundlake.analytics import backtest
from fundlake.functions import payload
from fundlake.incremental import merges
from fundlake.incremental.quotes import QuoteMerge
from fundlake.models import bronze
from fundlake.operators.frames import from_rows
from fundlake.plans import runs
from fundlake.plans.lineage import BRONZE, Models, get_layer_models
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.quality import inspection, screening
from fundlake.sources.raw import RawTables
from fundlake.storage import table
from tests.small_market import ALPHA, BETA, make_fund, make_notice, make_quote
from tests.support import (
    make_raw_frame,
    make_raw_frames,
    collect_values,
    write_raw_tables,
)


@pytest.fixture
def without_parser(monkeypatch):
    """Replace the JSON parser's input with NULL so only the fast path can read payloads."""
    original_parse = payload.parse_records
    monkeypatch.setattr(
        payload,
        "parse_records",
        lambda *args: original_parse(*args[:3], "string(NULL)"),
    )


@pytest.mark.parametrize(
    "feed", [bronze.QUOTES, bronze.CLOSES], ids=["quotes", "closes"]
)
def test_simple_quotes_are_staged_without_json_parser(spark, without_parser, feed):
    raw_df = make_raw_frame(
        spark, make_quote("aaaa11", "2024-03-01", "10,5", open=9.25)
    )
    assert collect_values(feed.stage(raw_df), "ticker", "close_price") == [
        ("AAAA11", 10.5)
    ]


def spy_on(monkeypatch, target, name):
    monkeypatch.setattr(target, name, spy := Mock(wraps=getattr(target, name)))
    return spy


def test_notice_price_lookup_skips_months_needed_only_by_other_funds(
    spark, monkeypatch
):
    merge = merges.ModelMerge(Warehouse(spark), merges.DISTRIBUTION_RULES)
    funds = [make_fund(ALPHA, "AAAA11"), make_fund(BETA, "BBBB11")]
    quotes = [make_quote("AAAA11", f"2024-01-{day}", day) for day in (10, 11, 12)]
    merge.apply(make_raw_frames(spark, raw_funds=funds, raw_quotes=quotes), 1)
    fetched_dates, original_build = [], merge._build

    def record_dates_and_build(inputs):
        fetched_dates.extend(collect_values(inputs["stage_quotes"], "date"))
        return original_build(inputs)

    monkeypatch.setattr(merge, "_build", record_dates_and_build)
    beta_notice = make_notice("b", "2024-01-15", 1) | {"cnpj": BETA, "ticker": "BBBB11"}
    merge.apply(
        make_raw_frames(
            spark, raw_distributions=[make_notice("a", "2024-03-15", 1), beta_notice]
        ),
        2,
    )

    assert fetched_dates == [(date(2024, 1, 12),)]
    assert collect_values(merge.table.read(), "cnpj", "base_close_price") == [
        (ALPHA, 12),
        (BETA, None),
    ]


def test_merge_does_not_rerank_incoming_versions_with_existing_rows(
    spark, monkeypatch, capsys
):
    merge = QuoteMerge(Warehouse(spark))
    merge.apply(make_raw_frame(spark, make_quote("AAAA11", "2024-03-01", 10)), 1)
    monkeypatch.setattr(merge.table, "append", lambda df, _batch_id: df.explain())
    merge.apply(make_raw_frame(spark, make_quote("AAAA11", "2024-03-01", 11)), 2)
    plan = capsys.readouterr().out
    assert "LeftOuter" in plan and "FullOuter" not in plan and "Window" not in plan


def test_merge_on_read_joins_only_partitions_with_newer_layers(spark, monkeypatch):
    initial_df = from_rows(
        spark, [(1, "old"), (11, "old"), (12, "old")], "key int, value string"
    )
    keyed_table = (
        Warehouse(spark)
        .table("live", "values")
        .create(initial_df.schema, "key div 10", ["key"])
    )
    keyed_table.append(initial_df)
    keyed_table.append(from_rows(spark, [(12, "new")], "key int, value string"))
    join_spy = spy_on(monkeypatch, table, "adaptive_join")

    assert collect_values(keyed_table.read()) == [(1, "old"), (11, "old"), (12, "new")]
    assert collect_values(join_spy.call_args.args[0], "key") == [(11,), (12,)]


def test_screening_lists_failed_checks_only_for_invalid_rows(spark, monkeypatch):
    quotes = [
        make_quote("AAAA11", "2024-03-01", 10),
        make_quote("A!", "2024-03-01", 10),
    ]
    warehouse = Warehouse(spark)
    failed_checks_spy = spy_on(monkeypatch, screening, "with_failed_checks")
    annotated_tickers = []

    def record_tickers(df, _checks):
        annotated_tickers.extend(collect_values(df, "ticker"))
        return DEFAULT

    failed_checks_spy.side_effect = record_tickers
    screening.screened_build(
        make_raw_frames(spark, raw_quotes=quotes), warehouse, ["stage_quotes"]
    )

    assert annotated_tickers == [("A!",)]
    quarantined_df = warehouse.table("quarantine", "stage_quotes").read()
    assert collect_values(quarantined_df, "inline(failed_checks)") == [
        ("pattern", "ticker")
    ]


def test_refresh_updates_stale_quotes_without_json_parser(spark, without_parser):
    warehouse = Warehouse(spark)
    quotes = [
        make_quote("AAAA11", "2024-03-01", 10),
        make_quote("AAAA11", "2024-03-04", 11),
    ]
    runs.refresh(
        make_raw_frames(spark, raw_quotes=quotes[:1]), warehouse, ["stage_quotes"]
    )
    runs.refresh(make_raw_frames(spark, raw_quotes=quotes), warehouse, [])
    assert collect_values(warehouse.read("stage_quotes"), "close_price") == [
        (10,),
        (11,),
    ]


def test_backtest_prices_one_day_per_ticker_and_month(spark, messy_dir, monkeypatch):
    indicators_spy = spy_on(monkeypatch, backtest, "month_end_indicators")
    backtest.indicator_backtest(spark, messy_dir)
    ticker_months = collect_values(
        indicators_spy.call_args.args[0], "cnpj", "ticker", "trunc(date, 'month')"
    )
    assert len(ticker_months) == len(set(ticker_months)) > 0


def test_incremental_load_is_rebalanced_before_parsing(spark, monkeypatch, capsys):
    merge = QuoteMerge(Warehouse(spark))
    merge.apply(make_raw_frame(spark, make_quote("AAAA11", "2024-03-01", 10)), 1)
    monkeypatch.setattr(
        merge, "apply_staged", lambda versions_df, *_: versions_df.explain()
    )
    merge.apply(make_raw_frame(spark, make_quote("AAAA11", "2024-03-04", 11)), 2)
    plan = capsys.readouterr().out
    assert "REBALANCE" in plan.partition("parseJson")[2]


def test_inspection_recomputes_stale_quotes_without_json_parser(
    spark, without_parser, tmp_path
):
    warehouse = Warehouse(spark)
    quotes = [
        make_quote("AAAA11", "2024-03-01", 10),
        make_quote("AAAA11", "2024-03-04", 11),
    ]
    raw_dir = write_raw_tables(tmp_path, raw_quotes=quotes[:1])
    runs.refresh(RawTables(spark, raw_dir), warehouse, ["stage_quotes"])
    write_raw_tables(tmp_path, raw_quotes=quotes)
    report = inspection.inspect(warehouse, ["stage_quotes"]).results
    assert collect_values(report, "status", "row_count") == [("passed", 2)]


def test_bronze_codegen_stays_within_jit_method_size_limit(spark, messy_dir, capsys):
    session = spark.newSession()
    jit_method_size_limit = 8000
    session.conf.set("spark.sql.adaptive.enabled", False)
    for model in get_layer_models(BRONZE):
        open_models(session, messy_dir)[model].explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) <= jit_method_size_limit, model


def test_notices_with_nulls_and_shared_keys_are_staged_without_json_parser(
    spark, without_parser
):
    alias_fields = {
        "symbol": "cccc11",
        "cod_negociacao": None,
        "codigo_negociacao": "bbbb11",
    }
    raw_df = make_raw_frame(
        spark,
        {"valor": 1, "data_base": "2024-03-15", **alias_fields, "ticker": "aaaa11"},
    )
    staged_df = bronze.DISTRIBUTIONS.stage(raw_df)
    assert collect_values(staged_df, "ticker", "trading_code", "amount") == [
        ("AAAA11", "BBBB11", 1)
    ]


def test_materialized_quote_facts_reuse_staged_quote_files(spark):
    models = Models(
        make_raw_frames(spark, raw_quotes=[make_quote("AAAA11", "2024-03-01", 10)])
    )
    frames = runs.materialize_models(
        Warehouse(spark), models, ["stage_quotes", "fact_daily_quotes"]
    )
    assert (
        frames["fact_daily_quotes"].inputFiles()
        == frames["stage_quotes"].inputFiles()
        != []
    )
    assert collect_values(
        frames["fact_daily_quotes"], "length(quote_key)", "close_price"
    ) == [(32, 10)]
