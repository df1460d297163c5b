"""Publishing, gating, resuming and rebuilding a warehouse."""

import json
from datetime import date

import pytest

from fundlake.analytics.returns import monthly_total_return
from fundlake.jobs import JOBS
from fundlake.operators.frames import run_in_parallel
from fundlake.plans import maintenance, runs
from fundlake.plans.lineage import (
    GOLD,
    LAYERS,
    MODELS,
    get_descendants,
    get_layer_models,
)
from fundlake.plans.publishing import dim_funds, warehouse_refresh
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.quality import inspection, screening, suite, validation
from fundlake.sources.raw import RawTables
from fundlake.storage import files
from tests.small_market import (
    ALPHA,
    BETA,
    SMALL_MARKET,
    make_fund,
    make_notice,
    make_quote,
)
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    make_raw_frames,
    collect_rows,
    collect_values,
    write_raw_tables,
)

SHORT_CNPJ_SPLIT = {"cnpj": "123", "split_date": "2024-01-01", "factor": 2}


def build_market_rows(**more):
    return {name: rows + more.get(name, []) for name, rows in SMALL_MARKET.items()}


def create_market_frames(spark, **more):
    return make_raw_frames(spark, **build_market_rows(**more))


def get_latest_commit_numbers(warehouse):
    return {name: warehouse.model_table(name).last_commit().number for name in MODELS}


def make_failing_commit_writer(model, create_text=files.create_text):
    def die_before_committing(session, location, content):
        if f"/{model}/" in location:
            raise ConnectionError
        create_text(session, location, content)

    return die_before_committing


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="module")
def messy_warehouse(spark, messy_dir):
    built = Warehouse(spark)
    runs.refresh(RawTables(spark, messy_dir), built)
    return built


def test_a_failed_check_holds_back_its_descendants_and_nothing_else(spark, warehouse):
    first = runs.build(create_market_frames(spark), warehouse)
    assert not first.failed
    assert collect_values(first.results, "status") == [("passed",)] * len(MODELS)
    assert not suite.check_warehouse(warehouse).failed

    second = runs.build(
        create_market_frames(spark, raw_splits=[SHORT_CNPJ_SPLIT]), warehouse
    )

    results = {model: rest for model, *rest in collect_values(second.results)}
    held_back = get_descendants("stage_splits")
    assert second.failed
    assert results["stage_splits"] == ["failed", 3, 2]
    assert results["fund_monthly_history"] == ["passed", 3, 0]
    assert all(results[model] == ["skipped", None, None] for model in held_back)
    assert get_latest_commit_numbers(warehouse) == {
        name: 1 if name in held_back else 2 for name in MODELS
    }


def test_a_stopped_refresh_is_finished_without_redoing_tables(
    spark, warehouse, monkeypatch
):
    raw = create_market_frames(spark)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            files, "create_text", make_failing_commit_writer("fact_distributions")
        )
        runs.refresh(raw, warehouse, run_id="monday")
    unfinished = ["fact_distributions", "fund_indicators"]
    assert warehouse.published().keys() == MODELS.keys() - unfinished

    assert runs.refresh(raw, warehouse, run_id="monday") == unfinished
    assert warehouse.read("fact_distributions").count() == 5
    assert runs.get_completed_models(warehouse, "monday") == {
        name: 2 if name in unfinished else 1 for name in MODELS
    }
    assert runs.refresh(raw, warehouse, run_id="monday") == []
    assert runs.refresh(raw, warehouse, ["stage_funds"], run_id="tuesday") == [
        "stage_funds"
    ]


def test_a_rebuild_combines_fresh_models_with_the_gold_tables_it_leaves_alone(
    spark, warehouse
):
    runs.refresh(create_market_frames(spark), warehouse)
    later = create_market_frames(
        spark,
        raw_funds=[make_fund(BETA, "NEWB11", "2024-07-01")],
        raw_quotes=[
            make_quote("AAAA11", "2024-06-01", 80),
            make_quote("AAAA11", "2024-07-31", 120),
        ],
        raw_distributions=[make_notice("new", "2024-06-02", 1)],
    )

    rebuilt = runs.rebuild_from(later, warehouse, "distribution_yields")

    assert set(get_layer_models(GOLD)) - set(rebuilt) == {
        "dim_funds",
        "fact_daily_quotes",
        "fund_monthly_history",
    }
    new_fact = warehouse.read("fact_distributions").where("doc_id = 'new'")
    assert collect_values(new_fact, "base_close_price") == [(80,)]
    columns = ("ticker", "latest_quote_date", "round(distributions_per_share_12m, 9)")
    assert collect_values(warehouse.read("fund_indicators"), *columns) == [
        ("AAAA11", date(2024, 6, 28), 151.4),
        ("BBBC11", None, None),
    ]


def test_resume_and_rebuild_report_on_the_gold_tables(spark, tmp_path, monkeypatch):
    source = write_raw_tables(tmp_path / "raw", **SMALL_MARKET)
    target = str(tmp_path / "lake")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            files, "create_text", make_failing_commit_writer("fact_distributions")
        )
        warehouse_refresh(spark, source, target)
    runs.refresh(RawTables(spark, source), Warehouse(spark, target), ["stage_splits"])

    resumed = maintenance.warehouse_resume(spark, source, target)
    assert collect_values(resumed.where("written_in_attempt != 1")) == [
        ("fact_distributions", 2, 5),
        ("fund_indicators", 2, 2),
    ]
    stored = set(tmp_path.rglob("*"))
    assert_same_rows(maintenance.warehouse_resume(spark, source, target), resumed)
    assert set(tmp_path.rglob("*")) == stored

    resent = write_raw_tables(
        tmp_path / "resent", raw_quotes=[make_quote("AAAA11", "2024-07-31", 120)]
    )
    report = maintenance.warehouse_rebuild_selected(
        spark, resent, target, "fact_daily_quotes"
    )
    assert collect_values(report.where("rebuilt OR rows_before != rows_after")) == [
        ("fact_daily_quotes", True, 4, 1, date(2024, 7, 31)),
        ("fund_indicators", True, 2, 2, date(2024, 7, 31)),
    ]


def test_published_models_are_queryable_by_layer_and_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database_prefix="trial_")
    for ticker in ("OLDA11", "AAAA11"):
        runs.refresh(
            make_raw_frames(spark, raw_funds=[make_fund(ALPHA, ticker)]),
            warehouse,
            ["dim_funds"],
        )
    for name in ("bronze_stage_funds", "silver_current_funds"):
        assert collect_values(spark.table(name), "ticker") == [("AAAA11",)]

    other_session = spark.newSession()
    assert collect_values(other_session.table("trial_gold.dim_funds"), "ticker") == [
        ("AAAA11",)
    ]
    Warehouse(other_session, str(tmp_path)).register_views()
    assert collect_values(other_session.table("gold_dim_funds"), "ticker") == [
        ("AAAA11",)
    ]


def test_every_gold_row_is_either_clean_or_quarantined(messy_warehouse):
    validation.quarantine_gold(messy_warehouse, messy_warehouse.published())
    for model in get_layer_models(GOLD):
        clean = messy_warehouse.table("clean", model).read()
        set_aside = (
            messy_warehouse.table("quarantine", model).read().drop("failed_checks")
        )
        assert_same_rows(clean.unionByName(set_aside), messy_warehouse.read(model))


def test_the_catalog_describes_each_column(spark, messy_warehouse, messy_dir):
    history = messy_warehouse.read("fund_monthly_history")
    catalog = validation.warehouse_catalog(spark, messy_dir, messy_warehouse.location)
    described = collect_rows(
        catalog.where("model = 'fund_monthly_history'").orderBy("position")
    )
    keys = [row["monthly_history_key"] for row in collect_rows(history)]
    assert [
        (row["column_name"], row["data_type"]) for row in described
    ] == history.dtypes
    assert described[0] == {
        "layer": "gold",
        "model": "fund_monthly_history",
        "position": 1,
        "column_name": "monthly_history_key",
        "data_type": "string",
        "checks": "not_null,unique",
        "row_count": len(keys),
        "null_count": keys.count(None),
        "min_value": min(filter(None, keys)),
        "max_value": max(filter(None, keys)),
    }


def test_an_analysis_can_read_a_warehouse_instead_of_raw_tables(
    spark, messy_warehouse, messy_dir
):
    assert_same_rows(
        monthly_total_return(spark, messy_warehouse.location),
        query_reference_rows(messy_dir, "monthly_total_return"),
    )


def test_no_examination_publishes_what_a_failed_build_held_back(spark, tmp_path):
    source = write_raw_tables(
        tmp_path / "raw", **build_market_rows(raw_splits=[SHORT_CNPJ_SPLIT])
    )
    warehouse = Warehouse(spark, str(tmp_path / "lake"))
    assert runs.build(RawTables(spark, source), warehouse).failed

    def model_files():
        return {
            file for layer in LAYERS for file in (tmp_path / "lake" / layer).rglob("*")
        }

    before = model_files()
    jobs = [job for job in JOBS.values() if job.__module__ == validation.__name__]
    jobs.remove(validation.check_bronze_layer)
    run_in_parallel(
        spark, lambda job: job(spark, source, warehouse.location).collect(), jobs
    )
    outcome = inspection.inspect(warehouse)

    absent = collect_values(outcome.results.where("status = 'absent'"), "model")
    assert outcome.failed and {model for (model,) in absent} == get_descendants(
        "stage_splits"
    )
    assert len(jobs) == 7 and model_files() == before
    assert not inspection.inspect(warehouse, ["dim_funds", "fund_indicators"]).failed


def test_new_raw_rows_show_in_bronze_and_silver_at_once_and_make_gold_stale(
    spark, tmp_path
):
    source = write_raw_tables(tmp_path / "raw", **SMALL_MARKET)
    warehouse = Warehouse(spark, str(tmp_path / "lake"))
    warehouse_refresh(spark, source, warehouse.location)
    late_notice = make_notice("late", "2024-06-02", 1)
    write_raw_tables(
        tmp_path / "raw", **build_market_rows(raw_distributions=[late_notice])
    )

    def sizes(read):
        models = ("stage_distributions", "distribution_yields", "fact_distributions")
        return [read(model).count() for model in models]

    stale_gold = ["fact_distributions", "fund_indicators", "fund_quarterly_history"]
    assert sizes(open_models(spark, warehouse.location).__getitem__) == [9, 6, 5]
    report = inspection.warehouse_inspect(spark, warehouse.location)
    assert [
        model for (model,) in collect_values(report.where("is_stale"), "model")
    ] == stale_gold
    assert collect_values(
        report.where("model = 'distribution_yields'"), "row_count"
    ) == [(6,)]

    rebuilt = runs.rebuild_from(RawTables(spark, source), warehouse, "dim_funds")
    assert sizes(warehouse.read) == [9, 6, 5]
    assert warehouse.out_of_date() == set(stale_gold) - set(rebuilt)


def test_screening_sets_bad_rows_aside_and_lets_older_versions_stand_in(
    spark, warehouse
):
    bad_revision = make_quote("AAAA11", "2024-03-10", -1, updated_at="2024-03-11")
    raw = create_market_frames(
        spark, raw_splits=[SHORT_CNPJ_SPLIT], raw_quotes=[bad_revision, "{"] * 2
    )
    outcome = screening.screened_build(raw, warehouse)

    assert not outcome.failed and warehouse.published().keys() == MODELS.keys()
    counts = collect_values(
        outcome.results.where("quarantined_rows > 0"), "model", "quarantined_rows"
    )
    assert counts == [("stage_quotes", 2), ("stage_splits", 1)]
    standing = warehouse.read("fact_daily_quotes").where("date = '2024-03-10'")
    assert collect_values(standing, "close_price") == [(100,)]
    (held,) = collect_rows(warehouse.table("quarantine", "stage_splits").read())
    assert (held["source"], json.loads(held["payload"])) == (
        "raw_splits",
        SHORT_CNPJ_SPLIT,
    )
    assert [check["check_name"] for check in held["failed_checks"]] == [
        "length",
        "pattern",
    ]
    across = warehouse.table("checks", "across").read()
    assert collect_values(across, "check_name") == [
        ("denied_words",),
        ("filled_from_month",),
    ]


def test_failure_records_keep_null_columns_and_cover_the_fill_check(
    spark, messy_warehouse
):
    frames = messy_warehouse.published()
    frames["fund_quarterly_history"] = frames["fund_quarterly_history"].selectExpr(
        "* EXCEPT (net_worth)", "nullif(net_worth, net_worth) AS net_worth"
    )
    failures = validation.store_failures(Warehouse(spark), frames)
    records = collect_values(
        failures.where("check_name = 'filled_from_month'"), "record"
    )
    assert records and all(
        json.loads(text)["quarterly_net_worth"] is None for (text,) in records
    )


def test_the_quote_facts_are_stored_by_year(messy_warehouse):
    table = messy_warehouse.model_table("fact_daily_quotes")
    assert len(table.partitions()) > 1
    assert_same_rows(table.read({"2024"}), table.read().where("year(date) = 2024"))
