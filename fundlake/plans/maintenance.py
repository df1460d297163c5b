"""Jobs that partially rebuild a warehouse or resume an interrupted refresh."""

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.frames import from_rows, run_in_parallel, union_all
from fundlake.plans import runs
from fundlake.plans.lineage import GOLD, get_layer_models
from fundlake.plans.warehouse import Warehouse
from fundlake.sources.raw import RawTables

# The date column that indicates each gold table's freshness. The dimension has none.
DATE_COLUMNS = {
    "dim_funds": "cast(NULL AS date)",
    "fact_daily_quotes": "date",
    "fact_distributions": "base_date",
    "fund_monthly_history": "month_start",
    "fund_quarterly_history": "quarter_start",
    "fund_indicators": "latest_quote_date",
}


def warehouse_rebuild_selected(
    spark: SparkSession, source_dir: str, target_dir: str, model: str
) -> DataFrame:
    """Rebuild ``model`` and its descendants, and report the effect on each gold table.

    Run this job after fixing one model or feed. Other gold tables are left unchanged, and are read
    from storage when a rebuilt model depends on them.
    """
    warehouse = Warehouse(spark, target_dir)
    counts_before = runs.get_row_counts(warehouse, get_layer_models(GOLD)).collect()
    rebuilt = runs.rebuild_from(RawTables(spark, source_dir), warehouse, model)
    return union_all(
        warehouse.read(row.model).selectExpr(
            f"'{row.model}' AS model",
            f"{row.model in rebuilt} AS rebuilt",
            f"{row.row_count}L AS rows_before",
            "count(*) AS rows_after",
            f"max({DATE_COLUMNS[row.model]}) AS latest_date",
        )
        for row in counts_before
    )


def warehouse_resume(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Write the tables that an interrupted refresh did not finish, using only persisted state.

    Returns each gold table's row count and the attempt that wrote it (null if no run selected it).
    """
    warehouse = Warehouse(spark, target_dir)
    runs.resume(RawTables(spark, source_dir), warehouse)

    def get_status(model: str) -> tuple:
        table = warehouse.model_table(model)
        return (
            model,
            table.tags().get("attempt"),
            table.last_commit() and table.read().count(),
        )

    schema = "model string, written_in_attempt int, row_count bigint"
    return from_rows(
        spark, run_in_parallel(spark, get_status, get_layer_models(GOLD)), schema
    )
