"""Command-line interface for the corpus operators: ``python -m fundlake.llm``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import archives, queries
from fundlake.session import build_session


def convert_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert a directory of ARC files to WARC, deduplicating payloads."""
    return archives.read_manifest(spark, archives.convert(spark, source, target))


# Table job results are written to the target as Parquet; file jobs write their own files there.
TABLE_JOBS = (
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.embedding_duplicates,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.dropout_pieces,
)
FILE_JOBS = (queries.token_file_index, convert_archives)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    if args.job in FILE_JOBS:
        args.job(spark, args.source, args.target)
    else:
        args.job(spark, args.source).write.parquet(args.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fundlake.llm", description="Run one operator on a corpus."
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in (*TABLE_JOBS, *FILE_JOBS):
        command = commands.add_parser(
            job.__name__, help=_get_job_summary(job), description=_get_job_summary(job)
        )
        command.add_argument("--source", required=True, help="the folder to read")
        command.add_argument(
            "--target", required=True, help="a new folder for the result"
        )
        command.set_defaults(job=job)
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


if __name__ == "__main__":
    main()
