import json

import pytest

from fundlake import cli
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RAW_TABLES
from tests.small_market import SMALL_MARKET
from tests.support import collect_values, write_raw_file, write_raw_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_lists_models_and_jobs(run, capsys):
    run("models", "--select", "dim_funds", "--upstream")
    model_names = [line.split()[1] for line in capsys.readouterr().out.splitlines()]
    assert model_names == ["stage_funds", "current_funds", "dim_funds"]
    run("jobs")
    assert "max_drawdown" in capsys.readouterr().out


def test_end_to_end_pipeline_from_extracts_to_report(spark, run, tmp_path):
    extracts_dir = tmp_path / "extracts"
    lake_dir = tmp_path / "lake"
    for table in RAW_TABLES:
        (extracts_dir / table).mkdir(parents=True)
        lines = map(json.dumps, SMALL_MARKET.get(table, []))
        (extracts_dir / table / "all.jsonl").write_text("\n".join(lines))

    assert run("load", "--source", extracts_dir, "--target", lake_dir) == 0
    assert run("refresh", "--source", lake_dir, "--target", lake_dir) == 0
    assert run("resume", "--source", lake_dir, "--target", lake_dir) == 0
    assert run("test", "--target", lake_dir) == 0
    assert run("run", "payout_streaks", "--source", lake_dir, "--target", lake_dir) == 0

    report_df = (
        Warehouse(spark, str(lake_dir)).table("reports", "payout_streaks").read()
    )
    assert collect_values(report_df, "months") == [(1,), (3,)]


def test_failed_check_returns_nonzero_exit_code(run, messy_dir, tmp_path):
    assert (
        run(
            "build",
            "--source",
            messy_dir,
            "--target",
            tmp_path,
            "--select",
            "dim_funds",
        )
        == 1
    )
    assert run("test", "--target", tmp_path) == 1
    assert run("test", "--target", tmp_path, "--select", "fund_indicators") == 0
    assert not (tmp_path / "gold").exists()


def test_build_with_screen_flag_succeeds_despite_invalid_raw_rows(
    run, messy_dir, tmp_path
):
    path_args = "--source", messy_dir, "--target", tmp_path
    assert run("build", *path_args, "--select", "dim_funds", "--screen") == 0
    assert (tmp_path / "gold" / "dim_funds").exists()


def test_merges_and_streams_quotes(spark, run, tmp_path):
    source = write_raw_tables(tmp_path / "raw", **SMALL_MARKET)
    target = tmp_path / "lake"
    write_raw_file(tmp_path / "landing" / "1.parquet", SMALL_MARKET["raw_quotes"])

    for table in ("all", "fact_daily_quotes", "fact_distributions"):
        run(
            "merge",
            table,
            "--source",
            source,
            "--target",
            target,
            "--batch-id",
            1,
            "--buckets",
            3,
        )
    run("stream", "price_board", "--source", tmp_path / "landing", "--target", target)

    warehouse = Warehouse(spark, str(target))
    assert warehouse.table("incremental", "fact_daily_quotes").read().count() == 4
    assert warehouse.table("incremental", "fund_indicators").read().count() == 2
    assert collect_values(
        warehouse.table("live", "price_board").read(), "ticker", "latest_close"
    ) == [
        ("AAAA11", 110),
        ("OLDA11", 50),
    ]
