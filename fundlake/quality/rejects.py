"""Reporting and reconciliation for raw rows that are dropped before reaching a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.models import bronze
from fundlake.models.distributions import (
    DISTRIBUTION_KEY,
    NOTICE_VERSION,
    with_owning_fund,
)
from fundlake.operators.frames import union_all
from fundlake.operators.joins import salted_join
from fundlake.operators.ranking import as_struct
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.sources.raw import RawTables

FEEDS = {
    "raw_funds": bronze.FUNDS,
    "raw_quotes": bronze.QUOTES.only(*bronze.QUOTE_KEY),
    "raw_distributions": bronze.DISTRIBUTIONS,
    "raw_splits": bronze.SPLITS,
    "raw_ticker_history": bronze.TICKER_HISTORY,
    "raw_fii_monthly_reports": bronze.MONTHLY_REPORTS,
    "raw_fiagro_monthly_reports": bronze.MONTHLY_REPORTS,
    "raw_fii_quarterly_reports": bronze.QUARTERLY_REPORTS,
}


def get_rejected_rows(screened_df: DataFrame, source: str) -> DataFrame:
    """Return the raw rows rejected by staging, unchanged, with their source and reject reason."""
    return screened_df.where("reject_reason IS NOT NULL").selectExpr(
        f"'{source}' AS source", "reject_reason AS reason", "payload", "loaded_at"
    )


def reconcile_notices(
    raw_notices: DataFrame, funds: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count the raw notices dropped at each step and those published, by month of the base date.

    Notices without a key are only counted, so the payloads are parsed and shuffled once.
    """
    grouped_df = (
        bronze.DISTRIBUTIONS.screen(raw_notices)
        .groupBy(
            F.expr("trunc(base_date, 'month') AS month_start"),
            F.expr("reject_reason IS NULL AS staged"),
            F.expr(
                f"if(reject_reason IS NULL, {DISTRIBUTION_KEY}, NULL) AS distribution_key"
            ),
        )
        .agg(
            F.expr("count(*) AS notices"),
            F.expr(
                f"max_by(struct(cnpj, trading_code), {as_struct(*NOTICE_VERSION)}) AS winner"
            ),
        )
        .selectExpr("*", "winner.*", "distribution_key IS NOT NULL AS keyed")
    )
    current_funds_df = funds.selectExpr("cnpj", "true AS is_current")
    joined_df = salted_join(
        grouped_df, current_funds_df, ["cnpj"], "distribution_key", "left"
    )
    return (
        with_owning_fund(joined_df, listings, "left")
        .groupBy("month_start")
        .agg(
            F.expr("sum(notices) AS raw_rows"),
            F.expr("sum(if(staged, 0, notices)) AS rejected"),
            F.expr("sum(if(staged AND NOT keyed, notices, 0)) AS no_cnpj"),
            F.expr("sum(if(keyed, notices - 1, 0)) AS superseded"),
            F.expr("count_if(keyed AND is_current IS NULL) AS no_current_fund"),
            F.expr(
                "count_if(keyed AND is_current AND current_ticker IS NULL) AS unknown_code"
            ),
            F.expr("count_if(keyed AND current_ticker IS NOT NULL) AS published"),
        )
    )


def staging_rejects(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows rejected before bronze, each with its first reject reason.

    Payloads are stored unchanged so that they can be returned to the data providers.
    """
    raw = RawTables(spark, source_dir)
    rejected_df = union_all(
        get_rejected_rows(feed.screen(raw[source]), source)
        for source, feed in FEEDS.items()
    )
    quarantine_table = Warehouse(spark, target_dir).table("quarantine", "staging")
    return quarantine_table.overwrite(rejected_df, subfolders=("source", "reason"))


def distribution_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile raw notices with published distributions, by month and pipeline step.

    The report accounts for every dropped row and shows which step drops the most.
    """
    models = open_models(spark, source_dir)
    return reconcile_notices(
        models["raw_distributions"], models["current_funds"], models["listings"]
    )
