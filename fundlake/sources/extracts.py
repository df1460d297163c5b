"""Load JSON Lines extracts into the raw tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fundlake.functions.payload import read_fields
from fundlake.operators.frames import from_rows, run_in_parallel
from fundlake.sources.raw import RAW_TABLES, RawTables
from fundlake.storage.table import Table

_SUMMARY_SCHEMA = (
    "source string, blank_lines bigint, quarantined_rows bigint, loaded_rows bigint"
)
_VERDICT_INDEX_EXPR = (
    "CASE verdict WHEN 'readable' THEN 0 WHEN 'unreadable' THEN 1 ELSE 2 END"
)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` for each ``payload``: blank, unreadable or readable (one JSON object)."""
    verdict = """CASE WHEN readable THEN 'readable'
                      WHEN trim(payload) = '' THEN 'blank'
                      ELSE 'unreadable' END"""
    parsed_df = read_fields(lines_df, {}, keep=lines_df.columns)
    return parsed_df.selectExpr(*lines_df.columns, f"{verdict} AS verdict")


def load_extracts(
    spark: SparkSession,
    extract_dir: str,
    raw_dir: str,
    sources: Sequence[str] = RAW_TABLES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite each raw table in ``raw_dir`` with the files under ``extract_dir/<table>``.

    Lines are stored unchanged, including duplicates. Blank lines are skipped and malformed lines
    are written to ``raw_dir/quarantine/<table>``. All rows share one ``loaded_at``, which defaults
    to the current UTC time. Returns row counts per source, read back from the written tables.
    """
    load_timestamp = (loaded_at or datetime.now(UTC).replace(tzinfo=None)).isoformat()

    def load_source(source: str) -> tuple[str, int, int, int]:
        lines_df = spark.read.text(
            f"{extract_dir}/{source}", recursiveFileLookup=True
        ).selectExpr(
            "value AS payload", f"TIMESTAMP_NTZ '{load_timestamp}' AS loaded_at"
        )
        # Partition by verdict in a single write. ``RawTables`` reads only the first partition.
        table = RawTables(spark, raw_dir).managed(source)
        table.overwrite(classify_lines(lines_df), partition_by=_VERDICT_INDEX_EXPR)
        loaded_df, malformed_df, blank_df = (
            table.read({str(partition)}) for partition in range(3)
        )
        quarantined_df = Table(spark, f"{raw_dir}/quarantine/{source}").overwrite(
            malformed_df.selectExpr(f"'{source}' AS source", *lines_df.columns)
        )
        return source, blank_df.count(), quarantined_df.count(), loaded_df.count()

    return from_rows(
        spark, run_in_parallel(spark, load_source, sources), _SUMMARY_SCHEMA
    )
