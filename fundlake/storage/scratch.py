"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached, so they survive executor loss.
"""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators.frames import run_in_parallel
from fundlake.storage import files


class Scratch:
    """A unique temporary directory for the current run.

    As a context manager, it is deleted when the ``with`` block exits. If lazily evaluated results
    still need its files, use it without a ``with`` block; it is then deleted on application exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{_get_checkpoint_dir(spark)}/fundlake-{uuid4().hex}"
        self._system, self._path = files.resolve_filesystem(spark, self.folder)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def materialize(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to Parquet and read it back, so that it is computed only once.

        This truncates its lineage and gives the query planner accurate size statistics.
        """
        location = f"{self.folder}/{uuid4().hex}"
        frame.write.parquet(location)
        return self.spark.read.schema(frame.schema).parquet(location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, keeping its files until the application exits."""
    return Scratch(frame.sparkSession).materialize(frame)


def materialize_all(frames: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return (
        run_in_parallel(frames[0].sparkSession, materialize, frames) if frames else []
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-"))
    return sc.getCheckpointDir()
