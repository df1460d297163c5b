"""Jobs that publish the whole warehouse or a single model.

Each job reads the raw tables in ``source_dir`` and writes under ``target_dir``. Without a target,
it does a dry run in scratch space. A job for a single gold table also saves that table's data
quality results in ``checks/<model>``; rows that fail a check are not dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from fundlake.plans import runs
from fundlake.plans.lineage import Models, ancestors, select
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.quality import suite
from fundlake.sources.raw import RawTables


def warehouse_refresh(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish all 17 models from the raw tables and return their row counts.

    This is the nightly full refresh. It overwrites the published tables and is not blocked by data
    quality checks.
    """
    warehouse = Warehouse(spark, target_dir)
    runs.refresh(RawTables(spark, source_dir), warehouse)
    return runs.get_row_counts(warehouse)


def warehouse_build(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish models in dependency order, skipping those downstream of a failed check.

    Use this when stale tables are preferable to incorrect ones. Each model is reported as passed,
    failed or skipped; ``runs.build`` also returns the overall run status.
    """
    return runs.build(
        RawTables(spark, source_dir), Warehouse(spark, target_dir)
    ).results


def stage_funds(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish every version of the fund master records with standardized names and types."""
    return _ModelPublisher(spark, source_dir, target_dir, "stage_funds").publish()


def stage_quotes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one typed quote per ticker and day, with high/low widened to cover open and close."""
    return _ModelPublisher(spark, source_dir, target_dir, "stage_quotes").publish()


def stage_distributions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the distribution notices that are complete, plausible and not withdrawn."""
    return _ModelPublisher(
        spark, source_dir, target_dir, "stage_distributions"
    ).publish()


def stage_splits(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the split notices, with the split factor normalized across source formats."""
    return _ModelPublisher(spark, source_dir, target_dir, "stage_splits").publish()


def stage_ticker_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each fund's historical and current tickers, with validity dates as received."""
    return _ModelPublisher(
        spark, source_dir, target_dir, "stage_ticker_history"
    ).publish()


def stage_monthly_reports(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the union of valid FII and FIAGRO monthly filings, with book value per share."""
    return _ModelPublisher(
        spark, source_dir, target_dir, "stage_monthly_reports"
    ).publish()


def stage_quarterly_reports(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the valid quarterly filings, falling back to the income statement for FFO."""
    return _ModelPublisher(
        spark, source_dir, target_dir, "stage_quarterly_reports"
    ).publish()


def current_funds(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the current master record for each active fund."""
    return _ModelPublisher(spark, source_dir, target_dir, "current_funds").publish()


def dim_funds(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the fund dimension, resolving ticker conflicts in favour of the latest record."""
    return _ModelPublisher(spark, source_dir, target_dir, "dim_funds").publish_checked()


def fact_daily_quotes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the daily quotes with a surrogate key, unadjusted and unfiltered."""
    return _ModelPublisher(
        spark, source_dir, target_dir, "fact_daily_quotes"
    ).publish_checked()


def fact_distributions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish each split-adjusted distribution with its base-date price and yield."""
    publisher = _ModelPublisher(spark, source_dir, target_dir, "fact_distributions")
    publisher.models.share(
        "current_funds", "stage_ticker_history", "stage_distributions"
    )
    publisher.publish("distribution_yields")
    return publisher.publish_checked()


def fund_monthly_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the latest filing per fund and month, valued at the month's last price."""
    publisher = _ModelPublisher(spark, source_dir, target_dir, "fund_monthly_history")
    publisher.publish("monthly_metrics")
    return publisher.publish_checked()


def fund_quarterly_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the latest reported results per fund and quarter, with the distributions paid."""
    publisher = _ModelPublisher(spark, source_dir, target_dir, "fund_quarterly_history")
    publisher.models.share("monthly_reports")
    publisher.publish("quarterly_ffo")
    history = publisher.publish()
    net_worth_check = suite.check_net_worth_filled(
        history, publisher.models["monthly_reports"]
    )
    suite.save_model_report(
        publisher.warehouse, "fund_quarterly_history", net_worth_check
    )
    return history


def fund_indicators(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard table of each fund's current price, size, valuation and yield.

    The upstream dimension, facts and monthly metrics are also published, to keep them consistent
    with it.
    """
    warehouse = Warehouse(spark, target_dir)
    selected_models = select(["fund_indicators"], upstream=True)
    runs.refresh(RawTables(spark, source_dir), warehouse, selected_models)
    suite.save_model_report(warehouse, "fund_indicators")
    return warehouse.read("fund_indicators")


def fund_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each fund to all tickers used to price it, with priority 1 for the current ticker."""
    return open_models(spark, source_dir)["fund_tickers"]


def resolved_distributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate notices to one per distribution, keeping those that belong to a current fund."""
    return open_models(spark, source_dir)["resolved_distributions"]


class _ModelPublisher:
    """Publishes a single model. Parents that it has not published are computed in the same plan."""

    def __init__(
        self, spark: SparkSession, source_dir: str, target_dir: str | None, model: str
    ):
        self.model = model
        self.warehouse = Warehouse(spark, target_dir)
        self.models = Models(RawTables(spark, source_dir))
        self._loads = self.warehouse.begin(self.models.raw, {model, *ancestors(model)})

    def publish(self, ancestor: str | None = None) -> DataFrame:
        name = ancestor or self.model
        self.models[name] = self.warehouse.publish(
            name, self.models[name], loads=self._loads[name]
        )
        return self.models[name]

    def publish_checked(self) -> DataFrame:
        published = self.publish()
        suite.save_model_report(self.warehouse, self.model)
        return published
