"""Warehouse runs: refresh, resume, rebuild a selection, and build with data quality checks.

Bronze and silver models are persisted like gold ones, so a run parses each payload once however
many models read it. Each table records the loads it has processed. A refresh rebuilds the bronze
and silver tables made stale by a newer load; until then, readers derive them from the raw rows.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.frames import from_rows, union_all
from fundlake.plans import staging
from fundlake.plans.lineage import (
    BRONZE,
    GOLD,
    MODELS,
    PROJECTIONS,
    Models,
    ancestors,
    get_layer_models,
    select,
)
from fundlake.plans.warehouse import Warehouse
from fundlake.quality.suite import SuiteResult, check_across_models, save_model_report
from fundlake.sources.raw import RawInput
from fundlake.storage.scratch import materialize

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class ModelRun(NamedTuple):
    model: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


def refresh(
    raw: RawInput,
    warehouse: Warehouse,
    selection: Iterable[str] = MODELS,
    run_id: str | None = None,
) -> list[str]:
    """Build and publish the selected models without enforcing data quality checks.

    Required or stale bronze and silver models are also rebuilt. Selected bronze models are fully
    reparsed, while the other bronze models are staged incrementally. Gold parents outside the
    selection are read from storage. The run is recorded before it starts, so it can be completed
    by ``resume`` or by another call with the same ``run_id``. Returns the names of the models
    written.
    """
    run_id, selection = run_id or uuid4().hex, set(selection)
    loads = warehouse.begin(raw, MODELS)
    stale_models = warehouse.out_of_date(loads).difference(get_layer_models(GOLD))
    names, stored_parents = _resolve_dependencies(stale_models.union(selection))
    completed = get_completed_models(warehouse, run_id)
    attempt = max(completed.values(), default=0) + 1
    pending = [name for name in names if name not in completed]
    models = Models(
        raw, **{name: warehouse.read(name) for name in (*stored_parents, *completed)}
    )

    def publish(name: str, _upstream: list[None]) -> None:
        tags = {"run_id": run_id, "attempt": attempt, "loads": loads[name]}
        if MODELS[name].layer == BRONZE:
            tags["typed"] = staging.fingerprints(models, name)
            if name not in selection:
                models[name] = staging.stage_incrementally(
                    models, name, warehouse.model_table(name)
                )
        models[name] = warehouse.publish(name, models[name], **tags)

    state_table = warehouse.table("runs", "refresh")
    other_runs = {
        name: run
        for name, run in state_table.tags().get("open", {}).items()
        if name not in names
    }
    if pending:
        state_table.note(open=other_runs | dict.fromkeys(names, run_id))
    _run_in_dependency_order(warehouse.spark, pending, publish)
    if state_table.tags().get("open") != other_runs:
        state_table.note(open=other_runs)
    return pending


def resume(raw: RawInput, warehouse: Warehouse) -> list[str]:
    """Resume interrupted refreshes from persisted state and return the models written.

    Runs a full refresh if no refresh was ever recorded.
    """
    open_runs = (
        warehouse.table("runs", "refresh").tags().get("open", dict.fromkeys(MODELS))
    )
    written = []
    for run_id in dict.fromkeys(open_runs.values()):
        selection = [name for name, run in open_runs.items() if run == run_id]
        written += refresh(raw, warehouse, selection, run_id)
    return written


def rebuild_from(raw: RawInput, warehouse: Warehouse, model: str) -> list[str]:
    """Rebuild a model and everything downstream of it, leaving other gold tables unchanged."""
    return refresh(raw, warehouse, select([model], downstream=True))


def build(
    raw: RawInput,
    warehouse: Warehouse,
    selection: Iterable[str] = MODELS,
    staged: Callable[[], Mapping[str, DataFrame]] = dict,
) -> SuiteResult:
    """Build and validate each model, saving the results in ``reports/build``.

    A model that fails a check stays published, but its downstream models are skipped and keep their
    existing tables. Independent branches continue. Failed checks are listed in ``checks/<model>``.
    Cross-model checks run last on the built models; they are non-blocking and are saved in
    ``checks/across``. ``staged`` may supply bronze models to override the default staging.
    """
    spark = warehouse.spark
    names, stored_parents = _resolve_dependencies(selection)
    loads = warehouse.begin(raw, names)
    overrides = staged()
    models = Models(
        raw, **overrides, **{name: warehouse.read(name) for name in stored_parents}
    )

    def publish_and_check(name: str, upstream: list[ModelRun]) -> ModelRun:
        if any(run.status != "passed" for run in upstream):
            return ModelRun(name, "skipped")
        tags = {"loads": loads[name]}
        if MODELS[name].layer == BRONZE and name not in overrides:
            tags["typed"] = staging.fingerprints(models, name)
        models[name] = warehouse.publish(name, models[name], **tags)
        failed_count = save_model_report(warehouse, name).where("failures > 0").count()
        return ModelRun(
            name,
            "failed" if failed_count else "passed",
            models[name].count(),
            failed_count,
        )

    runs = _run_in_dependency_order(spark, names, publish_and_check)
    schema = "model string, status string, row_count bigint, failed_checks bigint"
    report_df = warehouse.table("reports", "build").overwrite(
        from_rows(spark, runs, schema)
    )
    built_models = {
        run.model: models[run.model] for run in runs if run.status != "skipped"
    }
    cross_model_df = warehouse.table("checks", "across").overwrite(
        check_across_models(spark, built_models)
    )
    failed_models = {run.model for run in runs if run.status == "failed"}
    failed_models |= {
        row.model for row in cross_model_df.where("failures > 0").collect()
    }
    if failed_models:
        log.warning(
            "the build failed its checks in %s", ", ".join(sorted(failed_models))
        )
    return SuiteResult(report_df, bool(failed_models))


def materialize_models(
    warehouse: Warehouse, models: Models, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the named models, materializing each missing model once in scratch storage.

    Bronze models are staged incrementally from the warehouse's tables where possible, and
    ``PROJECTIONS`` read their parent's files. Nothing is published.
    """
    names = select(names)
    missing = set(names) - models.keys()
    for name in reversed(MODELS):
        if name in missing:
            missing |= set(MODELS[name].parents).intersection(MODELS) - models.keys()

    def compute(name: str, _upstream: list[None]) -> None:
        if MODELS[name].layer == BRONZE:
            models[name] = staging.stage_incrementally(
                models, name, warehouse.model_table(name), materialize
            )
        elif name in PROJECTIONS:
            models[name] = MODELS[name].build(
                *(models[parent] for parent in MODELS[name].parents)
            )
        else:
            models[name] = materialize(models[name])

    _run_in_dependency_order(warehouse.spark, select(missing), compute)
    return {name: models[name] for name in names}


def get_completed_models(warehouse: Warehouse, run_id: str) -> dict[str, int]:
    """Return the attempt number for each model whose latest commit belongs to ``run_id``."""
    commits = {name: warehouse.model_table(name).last_commit() for name in MODELS}
    return {
        name: commit.tags["attempt"]
        for name, commit in commits.items()
        if commit and commit.tags.get("run_id") == run_id
    }


def get_row_counts(warehouse: Warehouse, names: Iterable[str] = MODELS) -> DataFrame:
    """Return the ``model``, ``layer`` and ``row_count`` of published models."""
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS model",
            f"'{MODELS[name].layer}' AS layer",
            "count(*) AS row_count",
        )
        for name in names
    )


def _resolve_dependencies(selection: Iterable[str]) -> tuple[list[str], set[str]]:
    """Return the models to build, in topological order, and the stored gold parents to read."""
    to_build = set(select(selection))
    stored_parents = set()
    for name in reversed(MODELS):
        if name in to_build:
            missing = set(MODELS[name].parents).intersection(MODELS) - to_build
            stored_parents |= missing.intersection(get_layer_models(GOLD))
            to_build |= missing - stored_parents
    return select(to_build), stored_parents


def _run_in_dependency_order(
    spark: SparkSession,
    names: Sequence[str],
    action: Callable[[str, list[Result]], Result],
) -> list[Result]:
    """Run ``action`` on each model as soon as its upstream results are available.

    An error blocks downstream models and is raised after the other models have finished.
    """

    def run_when_ready(name: str, upstream: list[Future]) -> Result:
        return action(name, [future.result() for future in upstream])

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(MODELS)) as pool:
        for name in names:
            upstream = [
                futures[ancestor] for ancestor in ancestors(name) if ancestor in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), name, upstream
            )
    return [future.result() for future in futures.values()]
