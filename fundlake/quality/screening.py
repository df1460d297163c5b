"""A quality-gated build that quarantines invalid raw rows so they do not block publishing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundlake.models import bronze
from fundlake.operators.frames import run_in_parallel, union_all
from fundlake.plans import runs
from fundlake.plans.lineage import BRONZE, MODELS, select
from fundlake.plans.warehouse import Warehouse
from fundlake.quality.checks import fails_any, with_failed_checks
from fundlake.quality.declared import CHECKS
from fundlake.quality.suite import SuiteResult
from fundlake.sources.raw import RawInput, RawTables
from fundlake.storage.scratch import Scratch


def screened_build(
    raw: RawInput, warehouse: Warehouse, selection: Iterable[str] = MODELS
) -> SuiteResult:
    """Write raw rows that fail a bronze check to ``quarantine/<model>`` and build from the rest.

    Rows are validated individually before deduplication, so an older valid version is used when a
    newer one is quarantined. The raw tables are not modified.
    """
    names = [
        name
        for name in select(selection, upstream=True)
        if MODELS[name].layer == BRONZE
    ]
    with Scratch(warehouse.spark) as scratch:

        def validate(model: str) -> DataFrame:
            flagged_df = scratch.materialize(_stage_with_failure_flag(raw, model))
            invalid_df = with_failed_checks(
                flagged_df.where("is_failing"), CHECKS[model]
            )
            warehouse.table("quarantine", model).overwrite(
                invalid_df.select("raw.*", "failed_checks")
            )
            valid_df = flagged_df.where("NOT is_failing").drop("raw", "is_failing")
            return (
                bronze.deduplicate_quotes(valid_df)
                if model == "stage_quotes"
                else valid_df
            )

        def stage_models() -> dict[str, DataFrame]:
            return dict(
                zip(
                    names,
                    run_in_parallel(warehouse.spark, validate, names),
                    strict=True,
                )
            )

        build_result = runs.build(raw, warehouse, selection, stage_models)
    counts_df = union_all(
        warehouse.table("quarantine", model)
        .read()
        .selectExpr(f"'{model}' AS model", "count(*) AS quarantined_rows")
        for model in names
    )
    return SuiteResult(
        build_result.results.join(counts_df, "model", "left"), build_result.failed
    )


def warehouse_screened_build(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that would fail a bronze check, then run the quality-gated build."""
    return screened_build(
        RawTables(spark, source_dir), Warehouse(spark, target_dir)
    ).results


def _stage_with_failure_flag(raw: RawInput, model: str) -> DataFrame:
    """Stage all record versions with an ``is_failing`` flag, plus the ``raw`` row for failures."""
    stage = bronze.QUOTES.stage if model == "stage_quotes" else MODELS[model].build
    sources = (
        raw[name].selectExpr("*", f"'{name}' AS source")
        for name in MODELS[model].parents
    )
    staged_df = stage(*sources, "struct(source, payload, loaded_at) AS raw")
    return staged_df.selectExpr(
        "*", f"{fails_any(CHECKS[model])} AS is_failing"
    ).selectExpr("* EXCEPT (raw)", "if(is_failing, raw, NULL) AS raw")
