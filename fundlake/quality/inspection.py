"""Warehouse inspection: report missing, stale or failing models without modifying them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.frames import from_rows, run_in_parallel, union_all
from fundlake.plans import runs
from fundlake.plans.lineage import GOLD, MODELS, Models, select
from fundlake.plans.warehouse import Warehouse
from fundlake.quality import suite

_REPORT_SCHEMA = """model string, status string, row_count bigint, failed_checks bigint, failures bigint,
    is_stale boolean"""


def inspect(
    warehouse: Warehouse, selection: Iterable[str] = MODELS
) -> suite.SuiteResult:
    """Validate the published models in the selection, using only persisted state.

    Gold tables are checked as stored, and marked stale if a newer load exists. Bronze and silver
    models are checked as readers see them, including all current raw rows. Each executed check is
    recorded in ``reports/checks``.
    """
    spark, names = warehouse.spark, select(selection)
    published_models = warehouse.published().keys()
    stale_models = warehouse.out_of_date()
    models = Models(warehouse.source() or {}, **warehouse.readable(stale_models))
    model_dfs = runs.materialize_models(warehouse, models, published_models & names)
    result_dfs = [suite.check_models({model: df}) for model, df in model_dfs.items()]
    result_dfs.append(suite.check_column_names(spark, model_dfs))
    quarterly_model, monthly_model = suite.FILL_CHECK_MODELS
    if quarterly_model in model_dfs and monthly_model in published_models:
        result_dfs.append(
            suite.check_net_worth_filled(
                model_dfs[quarterly_model], models[monthly_model]
            )
        )
    suite_result = suite.save_suite_result(warehouse, union_all(result_dfs))
    summaries = {
        row.model: row for row in suite.summarise(suite_result.results).collect()
    }

    def build_report_row(model: str) -> tuple:
        if model not in model_dfs:
            return model, "absent", None, None, None, None
        summary = summaries[model]
        is_stale = model in stale_models and MODELS[model].layer == GOLD
        status = "passed" if summary.passed else "failed"
        return (
            model,
            status,
            model_dfs[model].count(),
            summary.failed_checks,
            summary.failures,
            is_stale,
        )

    report_df = from_rows(
        spark, run_in_parallel(spark, build_report_row, names), _REPORT_SCHEMA
    )
    return suite.SuiteResult(report_df, suite_result.failed)


def warehouse_inspect(
    spark: SparkSession, warehouse_dir: str, selection: Iterable[str] = MODELS
) -> DataFrame:
    """Report each model's status (absent, passed or failed) and whether it is stale."""
    return inspect(Warehouse(spark, warehouse_dir), selection).results
