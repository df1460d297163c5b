"""Access to the eight raw tables. Each row holds a JSON payload and its load timestamp."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.frames import from_rows, union_all
from fundlake.storage import files
from fundlake.storage.table import DEFAULT_PARTITION, Table

RAW_SCHEMA = "payload string, loaded_at timestamp_ntz"

RAW_TABLES = (
    "raw_funds",
    "raw_quotes",
    "raw_distributions",
    "raw_splits",
    "raw_ticker_history",
    "raw_fii_monthly_reports",
    "raw_fiagro_monthly_reports",
    "raw_fii_quarterly_reports",
)


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in a directory.

    Reads the managed table that ``load_extracts`` writes to ``raw/<table>``, falling back to a
    Parquet file or directory named ``<table>.parquet``.
    """

    spark: SparkSession
    folder: str
    since: date | None = None
    before: date | None = None

    def managed(self, table: str) -> Table:
        """Return the managed raw table that the loader writes to."""
        if table not in RAW_TABLES:
            raise KeyError(f"unknown raw table {table!r}")
        return Table(self.spark, f"{self.folder}/raw/{table}")

    def loaded(
        self, since: date | None = None, before: date | None = None
    ) -> "RawTables":
        """Return a reader for rows loaded in ``[since, before)``, using predicate pushdown."""
        return replace(self, since=since, before=before)

    def __contains__(self, table: str) -> bool:
        parquet_path = f"{self.folder}/{table}.parquet"
        return bool(self.managed(table).last_commit()) or files.exists(
            self.spark, parquet_path
        )

    def __getitem__(self, table: str) -> DataFrame:
        if self.managed(table).last_commit():
            df = (
                self.managed(table)
                .read({DEFAULT_PARTITION})
                .select("payload", "loaded_at")
            )
        else:
            df = self.spark.read.schema(RAW_SCHEMA).parquet(
                f"{self.folder}/{table}.parquet"
            )
        if self.since:
            df = df.where(f"loaded_at >= TIMESTAMP_NTZ '{self.since.isoformat()}'")
        if self.before:
            df = df.where(f"loaded_at < TIMESTAMP_NTZ '{self.before.isoformat()}'")
        return df


RawInput = RawTables | Mapping[str, DataFrame]


def get_load_markers(raw: RawInput, tables: Iterable[str]) -> dict[str, str]:
    """Return a change marker for each of the given tables that exists.

    A marker combines the row count and latest load timestamp, so it changes with every load.
    """
    expr = "concat_ws(' ', count(*), max(loaded_at))"
    marker_dfs = [
        raw[name].selectExpr(f"'{name}' AS name", expr)
        for name in tables
        if name in raw
    ]
    return dict(union_all(marker_dfs).collect()) if marker_dfs else {}


class Fingerprint(NamedTuple):
    """The latest load timestamp of a set of raw rows and an order-independent payload digest."""

    last_load: str | None
    digest: str


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Count and hash the payloads.

    The high and low 32 bits of the hashes are summed separately to avoid overflowing a long.
    """
    digest_expr = (
        "concat_ws(' ', count(*), sum(hashed >> 32), sum((hashed << 32) >> 32))"
    )
    hashed_df = df.selectExpr("loaded_at", "xxhash64(payload) AS hashed")
    return Fingerprint(
        *hashed_df.selectExpr("string(max(loaded_at))", digest_expr).first()
    )


def get_appended_rows(df: DataFrame, previous: Fingerprint) -> DataFrame | None:
    """Return rows loaded after the ``previous`` fingerprint, or None if the other rows changed."""
    is_new = (
        f"loaded_at > '{previous.last_load}'"
        if previous.last_load
        else "loaded_at IS NOT NULL"
    )
    return (
        df.where(is_new)
        if compute_fingerprint(df.where(f"({is_new}) IS NOT TRUE")) == previous
        else None
    )


def empty_raw_frame(spark: SparkSession) -> DataFrame:
    """Return an empty raw DataFrame, from which the schema of any model can be derived."""
    return from_rows(spark, [], RAW_SCHEMA)
