"""Jobs that run the declared data quality checks against the warehouse.

Jobs that take a ``target_dir`` validate the warehouse at that location and write only reports,
quarantine tables and clean tables to it. Models that are missing, or stale after a newer load, are
rebuilt in scratch space from the raw tables in ``source_dir``. Models blocked by a failed build
remain unpublished.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fundlake.functions.payload import parse_records
from fundlake.operators.frames import run_in_parallel, union_all
from fundlake.plans import runs
from fundlake.plans.lineage import (
    BRONZE,
    GOLD,
    MODELS,
    SILVER,
    Models,
    get_layer_models,
)
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.quality import suite
from fundlake.quality.checks import get_failure_records, split_by_checks
from fundlake.quality.declared import CHECKS
from fundlake.sources.raw import RAW_TABLES, RawTables

# The primary key column of each gold table.
ROW_KEYS = {
    "dim_funds": "ticker",
    "fact_daily_quotes": "quote_key",
    "fact_distributions": "distribution_key",
    "fund_monthly_history": "monthly_history_key",
    "fund_quarterly_history": "quarterly_history_key",
    "fund_indicators": "ticker",
}


def quarantine_gold(
    warehouse: Warehouse, model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Split each gold table into ``clean/<model>`` and ``quarantine/<model>``.

    Quarantined rows keep all their columns and list the checks they failed. Returns one row per
    quarantined row and failed check.
    """

    def split_model(model: str) -> DataFrame:
        valid_df, invalid_df = split_by_checks(model_dfs[model], CHECKS[model])
        quarantined_df = warehouse.table("quarantine", model).overwrite(invalid_df)
        warehouse.table("clean", model).overwrite(valid_df)
        return quarantined_df.selectExpr(
            f"'{model}' AS model",
            f"{ROW_KEYS[model]} AS row_key",
            "inline(failed_checks)",
        )

    return union_all(
        run_in_parallel(warehouse.spark, split_model, get_layer_models(GOLD))
    )


def store_failures(
    warehouse: Warehouse, model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Save the failure records for every check on every model to ``reports/failures``."""
    net_worth_df = suite.compare_net_worth(
        *(model_dfs[model] for model in suite.FILL_CHECK_MODELS)
    )
    columns_df = suite.with_denied_flag(
        suite.list_model_columns(warehouse.spark, model_dfs)
    )
    check_targets = [
        *((model, df, CHECKS[model]) for model, df in model_dfs.items()),
        ("fund_quarterly_history", net_worth_df, [suite.FILL_CHECK]),
        ("catalog", columns_df, [suite.NAME_CHECK]),
    ]
    failures_df = union_all(
        get_failure_records(df, checks).selectExpr(f"'{model}' AS model", "*")
        for model, df, checks in check_targets
    )
    return warehouse.table("reports", "failures").overwrite(failures_df)


def describe_model(model: str, df: DataFrame) -> DataFrame:
    """Profile a model's columns in one scan: data type, declared checks, null count and min/max."""
    column_exprs = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        checks = ",".join(
            sorted({check.name for check in CHECKS[model] if name in check.columns})
        )
        column_exprs.append(
            f"""struct({position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
                       '{checks}' AS checks, count(*) AS row_count,
                       count(*) - count({name}) AS null_count,
                       string(min({name})) AS min_value, string(max({name})) AS max_value)"""
        )
    return df.selectExpr(f"array({', '.join(column_exprs)}) AS columns").selectExpr(
        f"'{MODELS[model].layer}' AS layer",
        f"'{model}' AS model",
        "inline_outer(columns)",
    )


def get_top_level_keys(raw_df: DataFrame) -> DataFrame:
    """Return the distinct top-level keys of a raw table's parseable payloads as ``column_name``."""
    records_df = parse_records(raw_df, "map<string, variant>")
    return records_df.selectExpr("explode(map_keys(record)) AS column_name").distinct()


def warehouse_test(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run all 133 checks against the warehouse and return a pass/fail summary per model."""
    return suite.summarise(
        suite.check_warehouse(*_prepare_models(spark, source_dir, target_dir)).results
    )


def check_bronze_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count failures per declared check on the typed bronze rows to assess source data quality."""
    models = open_models(spark, source_dir)
    return suite.check_models({name: models[name] for name in get_layer_models(BRONZE)})


def check_silver_layer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count failures per declared check in the silver layer, after business rules are applied."""
    return _check_layer(spark, source_dir, target_dir, SILVER)


def check_gold_layer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count failures per declared check in the gold tables that dashboards read."""
    return _check_layer(spark, source_dir, target_dir, GOLD)


def gold_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split each gold table into clean and quarantined rows, and return the failed checks.

    Dashboards can then read the clean tables, without one invalid row blocking a whole table.
    """
    return quarantine_gold(
        *_prepare_models(spark, source_dir, target_dir, get_layer_models(GOLD))
    )


def check_failure_records(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Save the invalid rows and duplicate keys for every failed check, for troubleshooting."""
    return store_failures(*_prepare_models(spark, source_dir, target_dir))


def warehouse_catalog(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build a catalog of every published column's data type, checks, null count and value range."""
    warehouse, model_dfs = _prepare_models(spark, source_dir, target_dir)
    catalog_df = union_all(describe_model(model, df) for model, df in model_dfs.items())
    return warehouse.table("reports", "catalog").overwrite(catalog_df)


def column_name_audit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """List all model columns and raw keys, flagging names that contain a denied Portuguese word.

    These words are allowed in raw keys. A flagged model column has not been standardised.
    """
    raw = RawTables(spark, source_dir)
    models = Models(raw, **Warehouse(spark, target_dir).published())
    columns_df = suite.list_model_columns(
        spark, {name: models[name] for name in MODELS}
    )
    raw_key_dfs = (
        get_top_level_keys(raw[table]).selectExpr(
            "'raw' AS layer", f"'{table}' AS table_name", "*"
        )
        for table in RAW_TABLES
    )
    return suite.with_denied_flag(union_all([columns_df, *raw_key_dfs]))


def _prepare_models(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    names: Iterable[str] = MODELS,
) -> tuple[Warehouse, dict[str, DataFrame]]:
    warehouse = Warehouse(spark, target_dir)
    models = Models(RawTables(spark, source_dir), **warehouse.readable())
    return warehouse, runs.materialize_models(warehouse, models, names)


def _check_layer(
    spark: SparkSession, source_dir: str, target_dir: str | None, layer: str
) -> DataFrame:
    _, model_dfs = _prepare_models(
        spark, source_dir, target_dir, get_layer_models(layer)
    )
    return suite.check_models(model_dfs)
