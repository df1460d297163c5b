"""Audits of staged data: malformed identifiers, duplicates, orphans, restatements and gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import month_number
from fundlake.functions.numbers import exact_difference
from fundlake.functions.text import matches_fully
from fundlake.models import bronze, reports
from fundlake.models.distributions import DISTRIBUTION_KEY
from fundlake.operators.frames import union_all
from fundlake.operators.ranking import as_struct
from fundlake.plans.lineage import BRONZE, Models, get_layer_models
from fundlake.plans.warehouse import open_models
from fundlake.quality.declared import IDENTIFIER_FORMATS
from fundlake.quality.suite import compare_net_worth
from fundlake.storage.scratch import materialize

# Models that reference a fund, mapped to their (identifier column, date column).
_REFERENCES = {
    "stage_quotes": ("ticker", "date"),
    "stage_distributions": ("cnpj", "base_date"),
    "stage_splits": ("cnpj", "split_date"),
    "stage_monthly_reports": ("cnpj", "month_start"),
    "stage_quarterly_reports": ("cnpj", "quarter_start"),
}


def find_malformed_values(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each malformed value and its row count, per model and identifier column."""
    malformed_dfs = []
    for model, df in model_dfs.items():
        conditions = {
            column: f"NOT {matches_fully(column, regex)}"
            for column, regex in IDENTIFIER_FORMATS.items()
            if column in df.columns
        }
        map_args = ", ".join(
            f"'{name}', if({condition}, {name}, NULL)"
            for name, condition in conditions.items()
        )
        malformed_dfs.append(
            df.where(" OR ".join(conditions.values())).selectExpr(
                f"'{model}' AS model",
                f"explode(map({map_args})) AS (column_name, bad_value)",
            )
        )
    return (
        union_all(malformed_dfs)
        .where("bad_value IS NOT NULL")
        .groupBy(
            "model",
            "column_name",
            "bad_value",
            F.expr("length(bad_value) AS value_length"),
        )
        .agg(F.expr("count(*) AS row_count"))
    )


def find_duplicate_keys(models: Models) -> DataFrame:
    """Return the business keys that occur more than once before deduplication."""
    distributions_df = models["stage_distributions"].where("cnpj IS NOT NULL")
    quote_versions_df = bronze.QUOTES.only("ticker", "date", "updated_at").stage(
        models["raw_quotes"]
    )
    datasets = {
        "quotes": (quote_versions_df, "ticker", "date"),
        "funds": (models["stage_funds"], "cnpj", "ticker"),
        "ticker_history": (models["stage_ticker_history"], "cnpj", "ticker"),
        "splits": (models["stage_splits"], "cnpj", "split_date"),
        "distributions": (distributions_df, "cnpj", DISTRIBUTION_KEY),
        "monthly_reports": (models["stage_monthly_reports"], "cnpj", "month_start"),
        "quarterly_reports": (
            models["stage_quarterly_reports"],
            "cnpj",
            "quarter_start",
        ),
    }
    keys_df = union_all(
        df.selectExpr(
            f"'{name}' AS dataset",
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "updated_at",
        )
        for name, (df, first_key, second_key) in datasets.items()
    )
    return (
        keys_df.groupBy("dataset", "key_1", "key_2")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT updated_at) AS update_times"),
        )
        .where("row_count > 1")
    )


def find_orphans(models: Models) -> DataFrame:
    """Return each model's identifiers that match no current fund, labeled known or unknown."""
    references_df = union_all(
        _select_identifiers(models, model).selectExpr(
            f"'{model}' AS model",
            f"'{id_column}' AS kind",
            f"{id_column} AS identifier",
            f"{date_column} AS day",
        )
        for model, (id_column, date_column) in _REFERENCES.items()
    )
    identifiers_expr = (
        "explode(map('cnpj', cnpj, 'ticker', ticker)) AS (kind, identifier)"
    )
    known_ids_df = (
        union_all(
            models[name].selectExpr(
                identifiers_expr, f"{name == 'listings'} AS is_current"
            )
            for name in ("listings", "stage_funds", "stage_ticker_history")
        )
        .groupBy("kind", "identifier")
        .agg(F.expr("bool_or(is_current) AS is_current"))
    )
    return (
        references_df.where("identifier IS NOT NULL")
        .groupBy("model", "kind", "identifier")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
        )
        .join(known_ids_df, ["kind", "identifier"], "left")
        .where("is_current IS NOT TRUE")
        .selectExpr(
            "model",
            "identifier",
            "if(is_current IS NULL, 'unknown', 'known') AS reason",
            "row_count",
            "first_date",
            "last_date",
        )
    )


def find_restatements(filings_df: DataFrame) -> DataFrame:
    """Return the months a fund filed with more than one net worth. Requires ``loaded_at``."""
    net_worth_df = (
        filings_df.where("cnpj IS NOT NULL")
        .groupBy(*reports.MONTH_KEY, "net_worth")
        .agg(
            F.expr("min(loaded_at) AS first_seen"),
            F.expr("max(loaded_at) AS last_seen"),
            F.expr(f"max({as_struct(*reports.MONTHLY_VERSION)}) AS version"),
        )
    )
    not_null_filter = "FILTER (WHERE net_worth IS NOT NULL)"
    change_expr = exact_difference("published_net_worth", "first_net_worth")
    return (
        net_worth_df.groupBy(*reports.MONTH_KEY)
        .agg(
            F.expr("count(net_worth) AS distinct_values"),
            F.expr(f"min(first_seen) {not_null_filter} AS first_loaded_at"),
            F.expr(f"max(last_seen) {not_null_filter} AS last_loaded_at"),
            F.expr(
                f"min_by(net_worth, struct(first_seen, net_worth)) {not_null_filter} AS first_net_worth"
            ),
            F.expr("max_by(net_worth, version) AS published_net_worth"),
        )
        .where("distinct_values > 1")
        .selectExpr("*", f"{change_expr} AS net_worth_change")
    )


def find_reporting_gaps(filings_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Return each current fund's ranges of missing months, up to the last month any fund filed."""
    filed_months_df = materialize(filings_df.select(*reports.MONTH_KEY).distinct())
    latest_month = filed_months_df.selectExpr("max(month_start)").scalar()
    next_filed_expr = "lead(month_start) OVER (PARTITION BY cnpj ORDER BY month_start)"
    return (
        filed_months_df.join(funds_df, "cnpj", "semi")
        .withColumns(
            {"next_filed": F.expr(next_filed_expr), "latest_month": latest_month}
        )
        .selectExpr(
            "cnpj",
            "add_months(month_start, 1) AS first_month",
            "coalesce(add_months(next_filed, -1), latest_month) AS last_month",
            "next_filed IS NULL AS is_open",
        )
        .where("first_month <= last_month")
        .selectExpr(
            "* EXCEPT (is_open)",
            f"{month_number('last_month')} - {month_number('first_month')} + 1 AS months_missing",
            "is_open",
        )
    )


def malformed_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the malformed tickers and CNPJs that fail the pattern checks."""
    models = open_models(spark, source_dir)
    return find_malformed_values(
        {name: _select_identifiers(models, name) for name in get_layer_models(BRONZE)}
    )


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the versions of each business key that was delivered more than once.

    Most are deduplicated downstream, but a duplicate split is applied once per occurrence.
    """
    return find_duplicate_keys(open_models(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the tickers and CNPJs that have data but no matching current fund.

    Known identifiers mostly belong to closed funds; unknown ones indicate a missing master record.
    """
    return find_orphans(open_models(spark, source_dir))


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the months with a restated net worth, including the first and final values."""
    return find_restatements(open_models(spark, source_dir)["monthly_arrivals"])


def missing_monthly_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each current fund's monthly filings and flag those that are still open."""
    models = open_models(spark, source_dir)
    return find_reporting_gaps(models["stage_monthly_reports"], models["current_funds"])


def quarterly_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each quarter's net worth with its last monthly value, flagging unfilled quarters."""
    models = open_models(spark, source_dir)
    monthly_df = models["monthly_reports"]
    if "fund_quarterly_history" in models:
        quarterly_df = models["fund_quarterly_history"]
    else:
        quarterly_df = reports.fill_quarterly_net_worth(
            models["stage_quarterly_reports"], monthly_df
        )
    return compare_net_worth(quarterly_df, monthly_df)


def _select_identifiers(models: Models, model: str) -> DataFrame:
    """Return a bronze model's rows with their identifiers and date, skipping price parsing."""
    return models["quoted_days" if model == "stage_quotes" else model]
