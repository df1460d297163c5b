"""Incremental staging of bronze models, parsing only unprocessed raw rows.

Parsing payloads is the most expensive step of a run, and hashing them is much cheaper. Each bronze
table therefore stores fingerprints of its source rows in its ``typed`` tag. The table can be reused
as long as those rows are all present and unchanged, and all other rows were loaded later.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundlake.models import bronze
from fundlake.plans.lineage import MODELS, Models
from fundlake.sources.raw import Fingerprint, compute_fingerprint, get_appended_rows
from fundlake.storage.table import Table


def fingerprints(models: Models, name: str) -> dict[str, Fingerprint]:
    """Compute the source fingerprints for the ``typed`` tag of a fully staged bronze model.

    Uses the same DataFrames that the model is built from, so files that arrive in the meantime are
    excluded from both the model and its fingerprints.
    """
    return {table: compute_fingerprint(models[table]) for table in MODELS[name].parents}


def stage_incrementally(
    models: Models,
    name: str,
    table: Table,
    materialize_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return an up-to-date bronze model, reusing ``table`` if valid and recomputing otherwise.

    ``materialize_fn`` is applied to the newly computed part, for callers that read it repeatedly.
    """
    commit = table.last_commit()
    if commit is None or "typed" not in commit.tags:
        return materialize_fn(models[name])
    existing_df = table.read()
    appended_dfs = [
        get_appended_rows(models[source], Fingerprint(*commit.tags["typed"][source]))
        for source in MODELS[name].parents
    ]
    if any(df is None for df in appended_dfs) or table.last_commit() != commit:
        return materialize_fn(models[name])
    needs_dedup = name == "stage_quotes"
    stage_fn = bronze.QUOTES.stage if needs_dedup else MODELS[name].build
    # New loads span only a few files, so rebalance to avoid parsing everything in a few tasks.
    new_df = stage_fn(*(df.select("payload").hint("rebalance") for df in appended_dfs))
    if new_df.dtypes != existing_df.dtypes:
        return materialize_fn(models[name])
    if needs_dedup:
        return materialize_fn(
            bronze.deduplicate_quotes(existing_df.unionByName(new_df))
        )
    return existing_df.unionByName(materialize_fn(new_df))
