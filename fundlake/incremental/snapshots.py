"""Point-in-time snapshots of the fund indicators dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.models import bronze
from fundlake.models.reports import MONTHLY_VERSION
from fundlake.operators.frames import run_in_parallel, union_all
from fundlake.operators.ranking import latest_per_key
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RawInput, RawTables
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import Table

DEFAULT_DATES = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)


def backfill(raw: RawInput, table: Table, dates: Sequence[date]) -> None:
    """Write a dashboard snapshot for each date, using only rows loaded before that date.

    Only the partitions for these dates are overwritten. Payloads are parsed once for all dates.
    """
    dates = sorted(set(dates))
    with Scratch(table.spark) as scratch:
        inputs = _stage_with_known_from(raw, dates)
        materialized = run_in_parallel(
            table.spark, scratch.materialize, list(inputs.values())
        )
        staged = dict(zip(inputs, materialized, strict=True))
        snapshots = union_all(
            run_in_parallel(
                table.spark,
                lambda day: scratch.materialize(_build_snapshot(staged, day)),
                dates,
            )
        )
        table.create(snapshots.schema, partition_by="snapshot_date")
        table.replace_partitions({day.isoformat() for day in dates}, snapshots)


def _stage_with_known_from(
    raw: RawInput, dates: Sequence[date]
) -> dict[str, DataFrame]:
    """Stage rows with ``known_from``, the first of the sorted ``dates`` when each is visible."""
    cases = " ".join(
        f"WHEN loaded_at < TIMESTAMP_NTZ '{day}' THEN DATE '{day}'" for day in dates
    )
    known_from = f"CASE {cases} END AS known_from"

    def read_visible(table: str) -> DataFrame:
        return raw[table].where(f"loaded_at < TIMESTAMP_NTZ '{dates[-1]}'")

    quotes = bronze.CLOSES.stage(read_visible("raw_quotes"), known_from)
    filings = bronze.stage_monthly_reports(
        read_visible("raw_fii_monthly_reports"),
        read_visible("raw_fiagro_monthly_reports"),
        known_from,
    )
    return {
        "stage_funds": bronze.FUNDS.stage(read_visible("raw_funds"), known_from),
        "stage_distributions": bronze.DISTRIBUTIONS.stage(
            read_visible("raw_distributions"), known_from
        ),
        "stage_splits": bronze.SPLITS.stage(read_visible("raw_splits"), known_from),
        "stage_ticker_history": bronze.TICKER_HISTORY.stage(
            read_visible("raw_ticker_history"), known_from
        ),
        # The dashboard uses only the latest quote and filing, so keep one per key and snapshot.
        "closing_quotes": latest_per_key(
            quotes, ["ticker", "known_from"], ["date", *bronze.CLOSE_VERSION]
        ),
        "stage_monthly_reports": latest_per_key(
            filings, ["cnpj", "known_from"], ["month_start", *MONTHLY_VERSION]
        ),
    }


def _build_snapshot(staged: dict[str, DataFrame], snapshot_date: date) -> DataFrame:
    visible = {
        name: df.where(f"known_from <= DATE '{snapshot_date}'").drop("known_from")
        for name, df in staged.items()
    }
    visible["closing_quotes"] = bronze.deduplicate_quotes(
        visible["closing_quotes"], bronze.CLOSE_VERSION
    )
    dashboard = Models({}, **visible)["fund_indicators"]
    return dashboard.selectExpr(f"DATE '{snapshot_date}' AS snapshot_date", "*")


def indicator_snapshots(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    dates: Sequence[date] = DEFAULT_DATES,
) -> DataFrame:
    """Write and return point-in-time dashboard snapshots, excluding data loaded later."""
    table = Warehouse(spark, target_dir).table("history", "indicator_snapshots")
    backfill(RawTables(spark, source_dir), table, dates)
    return table.read()
