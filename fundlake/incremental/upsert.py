"""Exactly-once upserts into keyed tables, at a cost that scales with batch size.

All merges and live tables follow the same pattern: look up the stored rows that a batch can affect,
recompute them, and append only the changes.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fundlake.functions.numbers import TOLERANCE
from fundlake.operators.joins import adaptive_join
from fundlake.operators.ranking import as_struct
from fundlake.storage.scratch import Scratch
from fundlake.storage.table import TOMBSTONE_COLUMN, Table

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
RebuildFn = Callable[[Mapping[str, DataFrame], Scratch], tuple[DataFrame, DataFrame]]

DEFAULT_BUCKETS = 8

# Audit columns: the batch that most recently inserted a row and the batch that last changed it.
# Populated only for tables whose schema includes them.
_BATCH_COLUMNS = {
    "inserted_batch": "coalesce(before.inserted_batch, batch)",
    "changed_batch": "batch",
}


def period_partition_expr(date_col: str, unit: str) -> str:
    """Return a month or quarter partition expression, for facts whose batches are mostly recent."""
    return f"trunc({date_col}, '{unit}')"


def by_hash(key: str, buckets: int = DEFAULT_BUCKETS) -> str:
    """Return a hash partition expression for tables without a date column.

    More buckets reduce the data scanned for a small batch.
    """
    return f"pmod(xxhash64({key}), {buckets})"


def matching(table: Table, lookup_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Return stored rows that match ``lookup_df`` on the table key, or on its subset ``on``.

    Only the partitions covered by ``lookup_df`` are read. The join is null-safe.
    """
    if not table.partitions():
        return table.read()
    on = on or table.state().key
    return table.read(
        table.partitions_of(lookup_df),
        lambda df: adaptive_join(df, lookup_df, on, "semi"),
    )


def diff_rows(stored: DataFrame, rebuilt: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``before`` and ``after`` images and ``changed_columns`` for each changed key.

    For inserts and deletes, the missing image and ``changed_columns`` are null. Doubles that differ
    only by rounding error are treated as equal.
    """
    pairs = _pack_rows(stored, key, "before").join(
        _pack_rows(rebuilt, key, "after"), "_key", "full"
    )
    return _filter_changed_rows(pairs, rebuilt.dtypes)


def diff_newer_versions(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Like ``diff_rows``, but only for incoming rows that are new or have a higher version."""
    old = _pack_rows(stored, key, "before", f"{as_struct(*version_cols)} AS _old")
    new = _pack_rows(incoming, key, "after", f"{as_struct(*version_cols)} AS _new")
    pairs = new.join(old, "_key", "left").where("before IS NULL OR _new > _old")
    return _filter_changed_rows(pairs, incoming.dtypes)


def apply_diff(
    table: Table,
    stored: DataFrame,
    rebuilt: DataFrame,
    batch_id: int,
    journal: Table | None = None,
    **tags,
) -> None:
    """Apply the inserts, updates and deletes needed to replace ``stored`` with ``rebuilt``.

    If a ``journal`` is given, the changes are written to it first, tagged with their ``batch``.
    """
    if not table.has_batch(batch_id):
        changes = diff_rows(stored, rebuilt, table.state().key)
        _write_changes(table, changes, batch_id, journal, **tags)


def upsert(
    table: Table,
    incoming: DataFrame,
    batch_id: int,
    merge: MergeFn,
    journal: Table | None = None,
) -> None:
    """Replace the stored rows that match ``incoming`` by key with ``merge(stored, incoming)``."""
    if not table.has_batch(batch_id):
        with Scratch(table.spark) as scratch:
            stored, incoming = _lookup_stored_rows(table, incoming, scratch)
            apply_diff(
                table,
                stored,
                merge(stored.drop(*_BATCH_COLUMNS), incoming),
                batch_id,
                journal,
            )


def upsert_if_newer(
    table: Table,
    incoming: DataFrame,
    batch_id: int,
    version_cols: Sequence[str],
    journal: Table | None = None,
) -> None:
    """Upsert ``incoming`` rows (one per key) that are new or newer than the stored version.

    This takes a single join, whereas ``upsert`` would rank both sides together and then diff them.
    """
    if not table.has_batch(batch_id):
        with Scratch(table.spark) as scratch:
            stored, incoming = _lookup_stored_rows(table, incoming, scratch)
            changes = diff_newer_versions(
                stored, incoming, table.state().key, version_cols
            )
            _write_changes(table, changes, batch_id, journal)


def make_dedup_merge(deduplicate: Callable[[DataFrame], DataFrame]) -> MergeFn:
    """Return a merge function that deduplicates the union of stored and incoming rows."""
    return lambda stored, incoming: deduplicate(stored.unionByName(incoming))


def refresh_derived_table(
    sources: Mapping[str, Table],
    table: Table,
    batch_id: int,
    build: Callable[[Mapping[str, DataFrame]], DataFrame],
    rebuild: RebuildFn,
    journal: Table | None = None,
) -> None:
    """Incrementally refresh a derived table from its sources.

    The first refresh calls ``build`` on the full sources. After that, ``rebuild`` receives the rows
    written since the last refresh and returns the affected stored rows and their replacements.
    """
    if table.has_batch(batch_id):
        return
    last_versions = table.tags().get("seen")
    current_versions = {name: source.state().number for name, source in sources.items()}
    with Scratch(table.spark) as scratch:
        if last_versions is None:
            diff_inputs = table.read(), build(
                {name: sources[name].read() for name in sources}
            )
        else:
            updates = {
                name: source.written_since(last_versions[name])
                for name, source in sources.items()
            }
            diff_inputs = rebuild(updates, scratch)
        apply_diff(table, *diff_inputs, batch_id, journal, seen=current_versions)


def _lookup_stored_rows(
    table: Table, incoming: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows that match the incoming keys, along with the incoming rows."""
    # Skip materializing the initial load: it is by far the largest and, with nothing to look up,
    # is read only once.
    incoming = scratch.materialize(incoming) if table.partitions() else incoming
    return matching(table, incoming), incoming


def _pack_rows(
    df: DataFrame, key: Sequence[str], alias: str, *extra_exprs: str
) -> DataFrame:
    return df.selectExpr(
        f"struct({', '.join(key)}) AS _key", f"struct(*) AS {alias}", *extra_exprs
    )


def _filter_changed_rows(
    pairs: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    def name_if_changed(name: str, data_type: str) -> str:
        old, new = f"before.{name}", f"after.{name}"
        is_equal = f"{old} <=> {new}"
        if data_type == "double":
            is_equal += (
                f" OR abs({old} - {new}) <= {TOLERANCE} * least(abs({old}), abs({new}))"
            )
        return f"if({is_equal}, NULL, '{name}')"

    name_exprs = ", ".join(name_if_changed(*column) for column in sorted(columns))
    changed_expr = (
        f"if(before IS NULL OR after IS NULL, NULL, concat_ws(',', {name_exprs}))"
    )
    return pairs.selectExpr(
        "before", "after", f"{changed_expr} AS changed_columns"
    ).where("changed_columns IS DISTINCT FROM ''")


def _write_changes(
    table: Table, changes: DataFrame, batch_id: int, journal: Table | None, **tags
) -> None:
    before_cols, after_cols = (
        changes.schema[side].dataType.names for side in ("before", "after")
    )
    changes = changes.selectExpr(f"int({batch_id}) AS batch", "*")
    if journal:
        journal.append(changes, batch_id)
        changes = journal.written_since(journal.state().number - 1)
    output_df = changes.selectExpr(
        *(
            f"if(after IS NULL, before.{name}, after.{name}) AS {name}"
            for name in after_cols
        ),
        *(
            f"{expr} AS {name}"
            for name, expr in _BATCH_COLUMNS.items()
            if name in before_cols
        ),
        f"after IS NULL AS {TOMBSTONE_COLUMN}",
    )
    table.append(output_df, batch_id, **tags)
