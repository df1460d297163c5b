"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers, loses the old rows if the
job fails, and rules out reading the table while replacing it. So every write goes to a new folder,
and a small numbered JSON commit file, created last, lists the folders that now make up the table::

    <location>/data/<write>/[part=<value>/]*.parquet
    <location>/commits/0000000007.json

A batch is appended as a new layer of each partition it touches. In a keyed table, its rows
supersede earlier rows with the same key, so a batch writes only what it changes. Compaction is
tiered: ten layers of the same level are merged into one, leaving at most nine per level.

A table supports one writer at a time. Files are never deleted here; see ``superseded_folders``.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.operators.joins import adaptive_join
from fundlake.operators.ranking import latest_per_key
from fundlake.storage import files

# An appended row for which this column is true deletes its key.
TOMBSTONE_COLUMN = "_removed"
# Both the partition name and the partition expression of an unpartitioned table.
DEFAULT_PARTITION = "0"

_WRITE_ORDER_COLUMN = "_written"
_LAYERS_PER_FOLD = 10


class Layer(NamedTuple):
    """One data folder of a partition, with its commit number and compaction level (``folds``)."""

    folder: str
    written: int
    folds: int = 0


@dataclass(frozen=True)
class Commit:
    """A table snapshot: each partition's layers and the ranges of committed batch ids."""

    schema: dict
    number: int = 0
    partition_by: str = DEFAULT_PARTITION
    key: list[str] = field(default_factory=list)
    folders: dict[str, list[Layer]] = field(default_factory=dict)
    batches: list[list[int]] = field(default_factory=list)
    tags: dict = field(default_factory=dict)


class Table:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._seen: Commit | None = None

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed.

        Commits are numbered without gaps, so the latest is found by exponential search from the
        cached one, without listing the directory.
        """
        number = cached_number = self._seen.number if self._seen else 0
        step = 1
        while step:
            if files.exists(self.spark, self._commit_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > cached_number:
            state = json.loads(files.read_text(self.spark, self._commit_file(number)))
            for layers in state["folders"].values():
                layers[:] = (Layer(*layer) for layer in layers)
            self._seen = Commit(**state)
        return self._seen

    def state(self) -> Commit:
        """Return the latest commit, raising FileNotFoundError if the table does not exist."""
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return commit

    def tags(self) -> dict:
        """Return the metadata tags set by writers."""
        commit = self.last_commit()
        return commit.tags if commit else {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Its id is recorded atomically with its rows."""
        commit = self.last_commit()
        return bool(commit) and any(
            first <= batch_id <= last for first, last in commit.batches
        )

    def partitions(self) -> set[str]:
        """Return the partitions that have been written to."""
        return set(self.state().folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        values = df.selectExpr(f"string({self.state().partition_by})").distinct()
        return {row[0] for row in values.collect()}

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        ``key_filter`` is applied before deduplication, so it must filter on key columns only.
        """
        commit = self.state()
        partition_layers = [
            layers
            for partition, layers in commit.folders.items()
            if partitions is None or partition in partitions
        ]
        delta_layers = [layer for layers in partition_layers for layer in layers[1:]]
        if commit.key and delta_layers and not key_filter:
            # Keys never change partition, so single-layer partitions have no superseded rows.
            single_layer_df = self._scan(
                commit, [layers[0] for layers in partition_layers if len(layers) == 1]
            )
            base_df = self._scan(
                commit, [layers[0] for layers in partition_layers if len(layers) > 1]
            )
            delta_df = self._scan(commit, delta_layers)
            unchanged_df = adaptive_join(base_df, delta_df, commit.key, "anti")
            df = single_layer_df.unionByName(unchanged_df).unionByName(
                _deduplicate_by_key(delta_df, commit.key)
            )
        else:
            df = self._scan(
                commit, [layer for layers in partition_layers for layer in layers]
            )
            df = key_filter(df) if key_filter else df
            df = _deduplicate_by_key(df, commit.key) if delta_layers else df
        if commit.key:
            df = df.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
        return df.drop(_WRITE_ORDER_COLUMN, TOMBSTONE_COLUMN)

    def written_since(self, number: int) -> DataFrame:
        """Return the rows appended after commit ``number``, including tombstones."""
        commit = self.state()
        layers = [layer for layer in _all_layers(commit) if layer.written > number]
        return (
            self._scan(commit, layers)
            .where(f"{_WRITE_ORDER_COLUMN} > {number}")
            .drop(_WRITE_ORDER_COLUMN, TOMBSTONE_COLUMN)
        )

    def locations(self) -> list[str]:
        """Return the current data folders, readable as plain Parquet if the table has no key."""
        return [
            f"{self.location}/{layer.folder}" for layer in _all_layers(self.state())
        ]

    def create(
        self,
        schema: StructType,
        partition_by: str = DEFAULT_PARTITION,
        key: Sequence[str] = (),
    ) -> "Table":
        """Create an empty table if it does not exist.

        ``partition_by`` is a SQL expression with a bounded number of non-null date or integer
        values, such as a month or a hash bucket. Rows with the same ``key`` must share a partition.
        """
        if self.last_commit() is None:
            self._commit(
                Commit(schema.jsonValue(), partition_by=partition_by, key=list(key))
            )
        return self

    def note(self, **tags) -> None:
        """Update tags in a metadata-only commit."""
        previous = self.last_commit() or Commit(StructType().jsonValue())
        self._commit(replace(previous, tags=previous.tags | tags))

    def overwrite(
        self,
        df: DataFrame,
        subfolders: Sequence[str] = (),
        partition_by: str | None = None,
        **tags,
    ) -> DataFrame:
        """Overwrite the table and return the new snapshot.

        Files are partitioned by ``partition_by`` or any ``subfolders`` columns, without a shuffle.
        """
        previous = self.last_commit()
        number = previous.number if previous else 0
        commit = Commit(
            df.schema.jsonValue(), number, partition_by or DEFAULT_PARTITION, tags=tags
        )
        if partition_by:
            folders = self._write_partitions(_with_partition_column(df, commit))
        else:
            folders = {DEFAULT_PARTITION: self._write(df, *subfolders)}
        # External readers need at least one file to infer the schema from.
        folders = folders or {DEFAULT_PARTITION: self._write(df.limit(0))}
        self._commit(replace(commit, folders=_new_layers(folders, commit)))
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None, **tags) -> None:
        """Append rows, skipping the write if ``batch_id`` is already committed."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        previous = self.last_commit() or Commit(df.schema.jsonValue())
        versioned_df = df.withColumn(
            _WRITE_ORDER_COLUMN, F.lit(previous.number + 1).cast("long")
        )
        updated = {
            partition: previous.folders.get(partition, []) + layers
            for partition, layers in self._write_balanced(
                versioned_df, previous
            ).items()
        }
        folders = previous.folders | updated | self._folded(updated, previous)
        batches = (
            previous.batches
            if batch_id is None
            else _add_to_ranges(previous.batches, batch_id)
        )
        self._commit(
            replace(
                previous, folders=folders, batches=batches, tags=previous.tags | tags
            )
        )

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched.

        ``df`` may also add new partitions.
        """
        previous = self.state()
        retained = {
            name: layers
            for name, layers in previous.folders.items()
            if name not in partitions
        }
        written = self._write_balanced(df, previous)
        for name in written.keys() & retained.keys():
            raise ValueError(
                f"rows fall into partition {name}, which is not being replaced"
            )
        self._commit(replace(previous, folders=retained | written))

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data folders, either superseded or orphaned by aborted writes.

        A retention job may remove them while no writer and no older reader is running.
        """
        in_use = {layer.folder.split("/")[1] for layer in _all_layers(self.state())}
        data_folders = files.matching(self.spark, f"{self.location}/data/*")
        return [
            location
            for location in data_folders
            if location.rpartition("/")[2] not in in_use
        ]

    def _scan(self, commit: Commit, layers: Iterable[Layer]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(_WRITE_ORDER_COLUMN, "long")
            .add(TOMBSTONE_COLUMN, "boolean")
        )
        folders = [f"{self.location}/{layer.folder}" for layer in layers]
        df = self.spark.read.schema(schema).parquet(*folders).selectExpr(*schema.names)
        # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins.
        return df if folders else df.limit(0)

    def _folded(
        self, partition_layers: dict[str, list[Layer]], commit: Commit
    ) -> dict[str, list[Layer]]:
        """Compact the newest layers where due, and return the layers of the affected partitions."""
        compacted, levels = {}, {}
        for partition, layers in partition_layers.items():
            start, level = len(layers) - _LAYERS_PER_FOLD, 0
            while start >= 0 and layers[start].folds == level:
                level += 1
                compacted[partition], levels[partition] = layers[:start], level
                start -= _LAYERS_PER_FOLD - 1
        if to_compact := [
            layer
            for name in compacted
            for layer in partition_layers[name][len(compacted[name]) :]
        ]:
            df = _deduplicate_by_key(self._scan(commit, to_compact), commit.key)
            for partition, (layer,) in self._write_balanced(df, commit).items():
                compacted[partition].append(layer._replace(folds=levels[partition]))
        return compacted

    def _write_balanced(self, df: DataFrame, commit: Commit) -> dict[str, list[Layer]]:
        partitioned_df = _with_partition_column(df, commit)
        if commit.partition_by != DEFAULT_PARTITION:
            # Rebalancing avoids small files while splitting large partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        return _new_layers(self._write_partitions(partitioned_df), commit)

    def _write_partitions(self, partitioned_df: DataFrame) -> dict[str, str]:
        folder = self._write(partitioned_df, "part")
        partition_paths = files.matching(self.spark, f"{self.location}/{folder}/part=*")
        names = (location.rpartition("/part=")[2] for location in partition_paths)
        return {name: f"{folder}/part={name}" for name in names}

    def _write(self, df: DataFrame, *subfolders: str) -> str:
        folder = f"data/{uuid4().hex}"
        df.write.parquet(
            f"{self.location}/{folder}", partitionBy=list(subfolders) or None
        )
        return folder

    def _commit(self, commit: Commit) -> None:
        commit = replace(commit, number=commit.number + 1)
        files.create_text(
            self.spark, self._commit_file(commit.number), json.dumps(asdict(commit))
        )

    def _commit_file(self, number: int) -> str:
        return f"{self.location}/commits/{number:010d}.json"


def _all_layers(commit: Commit) -> list[Layer]:
    return [layer for layers in commit.folders.values() for layer in layers]


def _new_layers(folders: dict[str, str], previous: Commit) -> dict[str, list[Layer]]:
    return {
        name: [Layer(folder, previous.number + 1)] for name, folder in folders.items()
    }


def _with_partition_column(df: DataFrame, commit: Commit) -> DataFrame:
    return df.selectExpr("*", f"string({commit.partition_by}) AS part")


def _deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return latest_per_key(df, key, [_WRITE_ORDER_COLUMN]) if key else df


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Return ``ranges`` with ``number`` added, merging adjacent ranges."""
    merged = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first == merged[-1][1] + 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
