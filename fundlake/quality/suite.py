"""Run the declared data quality checks against the warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import exact_difference
from fundlake.functions.text import literal
from fundlake.models.reports import QUARTER_KEY, get_quarter_end_net_worth
from fundlake.operators.frames import from_rows, union_all
from fundlake.plans.lineage import MODELS
from fundlake.plans.warehouse import Warehouse
from fundlake.quality.checks import Check, count_failures
from fundlake.quality.declared import CHECKS

# Portuguese terms from the source systems that must not appear in a model's column names.
DENIED_WORDS = (
    "patrimonio",
    "liquido",
    "numero",
    "cotistas",
    "cotas",
    "valor",
    "data",
    "pagamento",
    "negociacao",
)

# The check applied to the output of ``compare_net_worth``, and the two models it requires.
FILL_CHECK = Check("filled_from_month", ("net_worth",), "violated")
FILL_CHECK_MODELS = ("fund_quarterly_history", "monthly_metrics")
# The check applied to the output of ``with_denied_flag``.
NAME_CHECK = Check("denied_words", ("column_name",), "denied")


@dataclass(frozen=True)
class SuiteResult:
    """The saved results of a check suite run, and whether any check failed."""

    results: DataFrame
    failed: bool


def check_models(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared check of the given models, with its ``failures`` count."""
    return union_all(
        count_failures(df, CHECKS[model]).selectExpr(f"'{model}' AS model", "*")
        for model, df in model_dfs.items()
    )


def save_model_report(
    warehouse: Warehouse, model: str, *extra_results: DataFrame
) -> DataFrame:
    """Save a published model's check results and any ``extra_results`` to ``checks/<model>``."""
    results_df = union_all(
        [check_models({model: warehouse.read(model)}), *extra_results]
    )
    return warehouse.table("checks", model).overwrite(results_df)


def check_warehouse(
    warehouse: Warehouse, model_dfs: Mapping[str, DataFrame] | None = None
) -> SuiteResult:
    """Run all checks on the given models (default: published) and save to ``reports/checks``."""
    model_dfs = warehouse.published() if model_dfs is None else model_dfs
    results = [check_models({model: df}) for model, df in model_dfs.items()]
    results.append(check_across_models(warehouse.spark, model_dfs))
    return save_suite_result(warehouse, union_all(results))


def save_suite_result(warehouse: Warehouse, results_df: DataFrame) -> SuiteResult:
    """Save one row per check to ``reports/checks``."""
    saved_df = warehouse.table("reports", "checks").overwrite(results_df)
    return SuiteResult(saved_df, not saved_df.where("failures > 0").isEmpty())


def check_across_models(
    spark: SparkSession, model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the cross-model checks whose inputs are among the given models.

    These cover quarterly net worth completeness and column naming (reported under ``catalog``).
    """
    results = [check_column_names(spark, model_dfs)]
    if model_dfs.keys() >= set(FILL_CHECK_MODELS):
        results.append(
            check_net_worth_filled(*(model_dfs[model] for model in FILL_CHECK_MODELS))
        )
    return union_all(results)


def summarise(results_df: DataFrame) -> DataFrame:
    """Aggregate per-check results into one row per model."""
    return results_df.groupBy("model").agg(
        F.expr("count(*) AS checks"),
        F.expr("count_if(failures > 0) AS failed_checks"),
        F.expr("sum(failures) AS failures"),
        F.expr("every(failures = 0) AS passed"),
    )


def compare_net_worth(quarterly_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Compare each quarter's net worth with the latest monthly value in that quarter.

    ``violated`` is true when the quarterly value is null.
    """
    return quarterly_df.join(
        get_quarter_end_net_worth(monthly_df), QUARTER_KEY
    ).selectExpr(
        *QUARTER_KEY,
        "month_start",
        "monthly_net_worth",
        "net_worth AS quarterly_net_worth",
        f"{exact_difference('net_worth', 'monthly_net_worth')} AS difference",
        "net_worth IS NULL AS violated",
    )


def check_net_worth_filled(quarterly_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Count the quarters whose net worth is null even though a monthly value is available."""
    counts_df = count_failures(
        compare_net_worth(quarterly_df, monthly_df), [FILL_CHECK]
    )
    return counts_df.selectExpr("'fund_quarterly_history' AS model", "*")


def check_column_names(
    spark: SparkSession, model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the columns of the given models whose names contain a denied word."""
    counts_df = count_failures(
        with_denied_flag(list_model_columns(spark, model_dfs)), [NAME_CHECK]
    )
    return counts_df.selectExpr("'catalog' AS model", "*")


def list_model_columns(
    spark: SparkSession, model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a catalog of the given models, with one row per column."""
    rows = [
        (MODELS[model].layer, model, column)
        for model, df in model_dfs.items()
        for column in df.columns
    ]
    return from_rows(spark, rows, "layer string, table_name string, column_name string")


def with_denied_flag(columns_df: DataFrame) -> DataFrame:
    """Add ``denied``: whether an underscore-separated token of ``column_name`` is a denied word."""
    words_sql = ", ".join(map(literal, DENIED_WORDS))
    denied_expr = f"arrays_overlap(split(lower(column_name), '_'), array({words_sql}))"
    return columns_df.selectExpr("*", f"{denied_expr} AS denied")
