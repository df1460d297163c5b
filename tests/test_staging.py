"""Incrementally staged bronze models must match a full refresh from all raw rows."""

from datetime import datetime

import pytest

from fundlake.models import bronze
from fundlake.plans import runs, staging
from fundlake.plans.lineage import BRONZE, Models, get_layer_models
from fundlake.plans.warehouse import Warehouse
from fundlake.quality import inspection, screening
from fundlake.sources.raw import RawTables
from tests.messy_market import generate_messy_market
from tests.small_market import ALPHA, make_fund, make_quote
from tests.support import (
    assert_same_rows,
    make_raw_frames,
    make_raw_rows,
    collect_values,
    write_raw_file,
)

# MIDDLE falls in the daylight saving time gap of the session time zone.
EARLY, MIDDLE, LATE = (datetime(2024, 3, day, 2, 30, 0, 123456) for day in (9, 10, 11))
FIRST, SECOND, THIRD = (
    make_fund(ALPHA, ticker) for ticker in ("AAAA11", "BBBB11", "CCCC11")
)
QUOTES = [
    (make_quote("AAAA11", "2024-03-01", 10), EARLY),
    (make_quote("AAAA11", "2024-03-04", 11), LATE),
]


@pytest.fixture
def typed_rows(monkeypatch):
    """Record the number of raw rows passed to each staging call."""
    counts, original_screen = [], bronze.Feed.screen

    def count_and_screen(feed, raw_df):
        counts.append(raw_df.count())
        return original_screen(feed, raw_df)

    monkeypatch.setattr(bronze.Feed, "screen", count_and_screen)
    return counts


def test_refresh_stages_only_new_rows_unless_bronze_model_is_selected(
    spark, typed_rows
):
    warehouse = Warehouse(spark)
    runs.refresh(
        make_raw_frames(spark, raw_quotes=QUOTES[:1]), warehouse, ["stage_quotes"]
    )
    runs.refresh(
        make_raw_frames(spark, raw_quotes=QUOTES), warehouse, ["fact_daily_quotes"]
    )
    assert collect_values(warehouse.read("fact_daily_quotes"), "close_price") == [
        (10,),
        (11,),
    ]
    runs.refresh(
        make_raw_frames(spark, raw_quotes=QUOTES), warehouse, ["fact_daily_quotes"]
    )
    runs.refresh(make_raw_frames(spark, raw_quotes=QUOTES), warehouse, ["stage_quotes"])
    assert typed_rows == [1, 1, 0, 2]


def test_incremental_bronze_load_matches_full_load(spark):
    rows_by_table = {
        table: [
            (row[0], (MIDDLE, LATE)[index % 2])
            for index, row in enumerate(make_raw_rows(rows))
        ]
        for table, rows in generate_messy_market(seed=1).items()
    }
    warehouse = Warehouse(spark)
    full_frames = make_raw_frames(spark, **rows_by_table)
    initial_frames = make_raw_frames(
        spark, **{table: rows[::2] for table, rows in rows_by_table.items()}
    )
    runs.refresh(initial_frames, warehouse, get_layer_models(BRONZE))
    assert runs.refresh(full_frames, warehouse, []) == get_layer_models(BRONZE)
    for model in get_layer_models(BRONZE):
        assert_same_rows(warehouse.read(model), Models(full_frames)[model])


@pytest.mark.parametrize(
    ("before", "after"),
    [
        pytest.param([(FIRST, MIDDLE)] * 2, [(SECOND, MIDDLE)] * 2, id="corrected"),
        pytest.param(
            [(FIRST, EARLY), (SECOND, MIDDLE)], [(SECOND, MIDDLE)], id="removed"
        ),
        pytest.param(
            [(FIRST, MIDDLE)], [(FIRST, MIDDLE), (SECOND, EARLY)], id="backdated"
        ),
        pytest.param([(FIRST, MIDDLE)], [(FIRST, MIDDLE)] * 2, id="repeated"),
        pytest.param([(FIRST, MIDDLE)], [(FIRST, LATE)], id="reloaded"),
        pytest.param(
            [(FIRST, MIDDLE)], [(FIRST, MIDDLE), (SECOND, None)], id="new_undated"
        ),
        pytest.param([(FIRST, None)], [(FIRST, None)], id="old_undated"),
        pytest.param([], [], id="empty"),
    ],
)
def test_bronze_reflects_changes_to_previously_loaded_rows(spark, before, after):
    warehouse = Warehouse(spark)
    current_frames = make_raw_frames(spark, raw_funds=[*after, (THIRD, LATE)])
    runs.refresh(make_raw_frames(spark, raw_funds=before), warehouse, ["stage_funds"])
    runs.refresh(current_frames, warehouse, [])
    assert_same_rows(
        warehouse.read("stage_funds"), Models(current_frames)["stage_funds"]
    )


def test_screened_table_is_not_reused_for_incremental_staging(spark):
    warehouse = Warehouse(spark)
    rows = [(make_fund(ALPHA, "A!"), EARLY), (FIRST, LATE)]
    screening.screened_build(
        make_raw_frames(spark, raw_funds=rows[:1]), warehouse, ["stage_funds"]
    )
    runs.refresh(make_raw_frames(spark, raw_funds=rows), warehouse, [])
    assert collect_values(warehouse.read("stage_funds"), "ticker") == [
        ("A!",),
        ("AAAA11",),
    ]


def test_file_arriving_during_refresh_is_staged_once(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark)
    raw_tables = RawTables(spark, str(tmp_path))
    write_raw_file(tmp_path / "raw_funds.parquet" / "1.parquet", [(FIRST, EARLY)])

    def fingerprint_then_add_file(*args, original_fingerprints=staging.fingerprints):
        result = original_fingerprints(*args)
        write_raw_file(tmp_path / "raw_funds.parquet" / "2.parquet", [(SECOND, LATE)])
        return result

    with monkeypatch.context() as patch:
        patch.setattr(staging, "fingerprints", fingerprint_then_add_file)
        runs.refresh(raw_tables, warehouse, ["stage_funds"])
    runs.refresh(raw_tables, warehouse, [])
    assert collect_values(warehouse.read("stage_funds"), "ticker") == [
        ("AAAA11",),
        ("BBBB11",),
    ]


def test_inspection_stages_only_rows_loaded_since_last_build(
    spark, tmp_path, typed_rows
):
    warehouse = Warehouse(spark)
    quotes_dir = tmp_path / "raw_quotes.parquet"
    valid_rows = [
        (make_quote("BBBB11", f"2024-02-0{day}", 10), EARLY) for day in (1, 2, 5)
    ]
    write_raw_file(quotes_dir / "1.parquet", valid_rows)
    runs.build(RawTables(spark, str(tmp_path)), warehouse, ["stage_quotes"])
    state_after_build = warehouse.model_table("stage_quotes").state()
    invalid_revision = make_quote(
        "BBBB11", "2024-02-01", 10, volume=-1, updated_at="2024-03-11"
    )
    write_raw_file(quotes_dir / "2.parquet", [(invalid_revision, LATE), QUOTES[1]])

    report = inspection.inspect(warehouse, ["stage_quotes"]).results

    assert collect_values(report, "status", "row_count", "failures") == [
        ("failed", 4, 1)
    ]
    assert typed_rows == [3, 2]
    assert warehouse.model_table("stage_quotes").state() == state_after_build
