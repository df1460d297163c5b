"""Streaming ingestion of raw files from a landing directory."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundlake.sources.raw import RAW_SCHEMA
from fundlake.storage.table import Table

# By default Spark would silently skip a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


class LiveTable(Protocol):
    """A table updated incrementally from micro-batches of raw rows.

    Arbitrarily late data is accepted, so state could never be evicted from a state store. It is
    kept in the table itself, which commits each batch id atomically with its rows: a batch that
    Spark replays after a failure is applied only once.
    """

    table: Table

    def apply(self, raw_df: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


def start_stream(
    landing_dir: str,
    live_table: LiveTable,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Stream the Parquet files under ``landing_dir`` into a live table.

    With an ``interval`` such as ``"1 minute"`` the query runs until it is stopped; without one it
    ends after processing all available files. The checkpoint is stored under the table's location,
    and the next call resumes from it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        live_table.table.spark.readStream.schema(RAW_SCHEMA)
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .parquet(landing_dir)
        .writeStream.foreachBatch(live_table.apply)
        .option("checkpointLocation", f"{live_table.table.location}/progress")
        .trigger(**trigger)
        .start()
    )


def process_available_files(
    landing_dir: str, live_table: LiveTable, files_per_batch: int = 1000
) -> DataFrame:
    """Process the files that have landed since the last run, and return the updated table."""
    start_stream(
        landing_dir, live_table, files_per_batch=files_per_batch
    ).awaitTermination()
    return live_table.read()
