"""Command-line interface. Commands exit with status 1 if a data quality check fails."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundlake.incremental.change_feed import WarehouseMerge
from fundlake.incremental.funds import LiveFunds
from fundlake.incremental.merges import MERGE_RULES, ModelMerge
from fundlake.incremental.quotes import QuoteMerge
from fundlake.incremental.snapshots import indicator_snapshots
from fundlake.incremental.upsert import DEFAULT_BUCKETS
from fundlake.jobs import JOBS
from fundlake.plans import runs
from fundlake.plans.lineage import MODELS, select
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.quality import inspection, screening
from fundlake.session import build_session
from fundlake.sources.extracts import load_extracts
from fundlake.sources.raw import RawTables
from fundlake.streaming.enriched import LiveDistributions, LiveIndicators
from fundlake.streaming.follow import start_stream
from fundlake.streaming.quotes import FeedHealth, LiveQuotes, PriceBoard

_PREVIEW_ROWS = 40

_DATE_PARTITIONED_STREAMS = {"fact_daily_quotes": LiveQuotes, "feed_health": FeedHealth}
_BUCKETED_STREAMS = {"price_board": PriceBoard, "dim_funds": LiveFunds}
_ENRICHED_STREAMS = {
    "fact_distributions": LiveDistributions,
    "fund_indicators": LiveIndicators,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    return int(options.command(options) or 0)


def _list_models(options: Namespace) -> None:
    """List models with their layer and upstream dependencies."""
    for name in _select_models(options):
        print(f"{MODELS[name].layer:7}{name:25}{', '.join(MODELS[name].parents)}")


def _list_jobs(_options: Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _load(options: Namespace) -> None:
    """Overwrite the raw tables from directories of JSON Lines extracts."""
    _show(load_extracts(build_session(), options.source, options.target))


def _refresh(options: Namespace) -> None:
    """Build and publish models without enforcing data quality checks."""
    raw_tables, warehouse = _open(options)
    runs.refresh(raw_tables, warehouse, _select_models(options), options.run_id)
    _show(runs.get_row_counts(warehouse, _select_models(options)))


def _resume(options: Namespace) -> None:
    """Resume an interrupted refresh, skipping completed tables."""
    for model in runs.resume(*_open(options)):
        print(model)


def _build(options: Namespace) -> bool:
    """Build and validate each model, skipping models downstream of a failure."""
    build = screening.screened_build if options.screen else runs.build
    outcome = build(*_open(options), _select_models(options))
    _show(outcome.results)
    return outcome.failed


def _test(options: Namespace) -> bool:
    """Validate published models without modifying them, and list missing or stale models."""
    outcome = inspection.inspect(
        Warehouse(build_session(), options.target), _select_models(options)
    )
    _show(outcome.results)
    return outcome.failed


def _run(options: Namespace) -> None:
    """Run a job and preview its output; write its tables or report to the target, if given."""
    spark, job = build_session(), JOBS[options.job]
    if "target_dir" in inspect.signature(job).parameters:
        result = job(spark, options.source, options.target)
    else:
        result = job(spark, options.source)
        if options.target:
            report_table = Warehouse(spark, options.target).table(
                "reports", options.job
            )
            result = report_table.overwrite(result)
    _show(result)


def _merge(options: Namespace) -> None:
    """Merge raw rows loaded within a date range into one or all incremental tables."""
    raw_tables, warehouse = _open(options)
    batch = raw_tables.loaded(options.since, options.before)
    if options.table == "all":
        WarehouseMerge(warehouse, options.buckets).apply(batch, options.batch_id)
    elif options.table in MERGE_RULES:
        merge = ModelMerge(warehouse, MERGE_RULES[options.table], options.buckets)
        merge.apply(batch, options.batch_id)
    else:
        QuoteMerge(warehouse).apply(batch["raw_quotes"], options.batch_id)


def _snapshot(options: Namespace) -> None:
    """Write point-in-time snapshots of the dashboard indicators for the given dates."""
    _show(
        indicator_snapshots(
            build_session(), options.source, options.target, options.dates
        )
    )


def _stream(options: Namespace) -> None:
    """Stream Parquet files from a landing directory into a table."""
    if options.table in _ENRICHED_STREAMS and not options.static:
        raise SystemExit(f"streaming {options.table} needs --static")
    warehouse = Warehouse(build_session(), options.target)
    if options.table in _ENRICHED_STREAMS:
        static_models = open_models(warehouse.spark, options.static)
        sink = _ENRICHED_STREAMS[options.table](
            warehouse, static_models, options.buckets
        )
    elif options.table in _BUCKETED_STREAMS:
        sink = _BUCKETED_STREAMS[options.table](warehouse, options.buckets)
    else:
        sink = _DATE_PARTITIONED_STREAMS[options.table](warehouse)
    start_stream(options.source, sink, options.interval).awaitTermination()


def _open(options: Namespace) -> tuple[RawTables, Warehouse]:
    spark = build_session()
    warehouse = Warehouse(
        spark, options.target, getattr(options, "database_prefix", None)
    )
    return RawTables(spark, options.source), warehouse


def _select_models(options: Namespace) -> list[str]:
    return select(options.select, options.upstream, options.downstream)


def _show(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=32)


def _build_parser() -> argparse.ArgumentParser:
    source, target, selection = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source.add_argument("--source", required=True, help="the folder to read")
    target.add_argument("--target", required=True, help="the folder to write")
    selection.add_argument(
        "--select", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )
    selection.add_argument(
        "--upstream", action="store_true", help="add the selection's ancestors"
    )
    selection.add_argument(
        "--downstream", action="store_true", help="add its descendants"
    )

    parser = argparse.ArgumentParser(prog="fundlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    add_command("models", _list_models, selection)
    add_command("jobs", _list_jobs)
    add_command("load", _load, source, target)
    refresh = add_command("refresh", _refresh, source, target, selection)
    refresh.add_argument(
        "--run-id", help="a name under which a retry skips the finished tables"
    )
    build = add_command("build", _build, source, target, selection)
    build.add_argument(
        "--screen", action="store_true", help="first quarantine failing raw rows"
    )
    for subparser in (refresh, build, add_command("resume", _resume, source, target)):
        subparser.add_argument(
            "--database-prefix", help="also keep <prefix><layer>.<model> views"
        )
    add_command("test", _test, target, selection)

    run = add_command("run", _run, source)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--target", help="the folder to write")

    merge = add_command("merge", _merge, source, target)
    merge.add_argument("table", choices=["all", "fact_daily_quotes", *MERGE_RULES])
    merge.add_argument("--batch-id", type=int, required=True)
    merge.add_argument(
        "--since", type=date.fromisoformat, help="the first day of loads"
    )
    merge.add_argument(
        "--before", type=date.fromisoformat, help="the day after the last"
    )

    snapshot = add_command("snapshot", _snapshot, source, target)
    snapshot.add_argument("dates", nargs="+", type=date.fromisoformat, metavar="DATE")

    stream = add_command("stream", _stream, source, target)
    stream.add_argument(
        "table",
        choices=[*_DATE_PARTITIONED_STREAMS, *_BUCKETED_STREAMS, *_ENRICHED_STREAMS],
    )
    stream.add_argument(
        "--static", help="raw tables or a warehouse with the other feeds"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )
    for subparser in (merge, stream):
        subparser.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="partitions of new undated tables",
        )
    return parser
