"""Joins that handle data skew.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
directly from a shuffle. A lookup produced by a window or an aggregate is already partitioned by its
key and is not shuffled again, so a plain join to it leaves a hot key in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.frames import replicate

# Must be a power of two, because the salt is computed with a bit mask.
NUM_SALTS = 8


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    condition: str = "true",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join a much smaller ``lookup_df`` on ``keys`` and ``condition``, salting every key.

    The salt is a hash of the ``spread_by`` expression on ``fact_df``, so it is deterministic across
    task retries. AQE further splits any partition that is still too large. No join hint is set:
    Spark broadcasts the replicated lookup only if it is below the session's threshold.

    ``how`` must be inner, left, semi or anti.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    eq_op = "<=>" if null_safe else "="
    keys_match = " AND ".join(
        f"{key} {eq_op} {alias}" for key, alias in key_aliases.items()
    )
    # Unlike pmod, a bit mask is non-nullable, so the join pushes no null filter into shared plans.
    salted = fact_df.selectExpr("*", f"hash({spread_by}) & {NUM_SALTS - 1} AS _salt")
    replicas = replicate(lookup_df.withColumnsRenamed(key_aliases), NUM_SALTS, "_copy")
    joined = salted.join(
        replicas, F.expr(f"{keys_match} AND _salt = _copy AND ({condition})"), how
    )
    return joined.drop("_salt", "_copy", *key_aliases.values())


def adaptive_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a ``lookup_df`` that is too large to replicate, letting AQE split any hot key.

    The join key is a single struct, so neither side can already be partitioned by it. As a result,
    null keys match each other.
    """
    join_key = f"struct({', '.join(keys)}) AS _key"
    keyed_lookup = lookup_df.selectExpr("*", join_key).drop(*keys)
    return (
        fact_df.selectExpr("*", join_key).join(keyed_lookup, "_key", how).drop("_key")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 64
) -> DataFrame:
    """Perform a many-to-many inner join using a fragment-and-replicate strategy.

    On each side, a key's rows are hashed into buckets of about ``tile_rows`` rows, and each pair of
    buckets is joined as one tile. A key's parallelism therefore scales with its output size, and
    small keys are not replicated. The partition count is fixed, because AQE would otherwise
    coalesce partitions based on their small input size.
    """

    def count_buckets(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.expr(f"ceil(count(*) / {tile_rows}) AS {alias}"))

    grid_sizes = count_buckets(left, "_rows").join(
        count_buckets(right, "_columns"), list(keys)
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        replicated = adaptive_join(df, grid_sizes, keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), {bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return replicated.repartition(num_partitions, *keys, "_row", "_column")

    tiled_dfs = assign_tiles(left, "_row", "_column"), assign_tiles(
        right, "_column", "_row"
    )
    return DataFrame.join(*tiled_dfs, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def as_of_join(
    probe_df: DataFrame, fact_df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Add to each probe row the value columns of the latest fact on or before its ``date_col``.

    Both sides are unioned and sorted by date per key, then the facts are forward-filled, which
    avoids joining each probe row to its full history. Each side must have at most one row per key
    and date, so the date range bounds the size of a window partition.
    """
    value_cols = ", ".join(
        column for column in fact_df.columns if column not in (*keys, date_col)
    )
    timeline = probe_df.selectExpr("*", "true AS _is_probe").unionByName(
        fact_df.selectExpr(
            *keys, date_col, "false AS _is_probe", f"struct({value_cols}) AS _fact"
        ),
        allowMissingColumns=True,
    )
    latest_fact = f"""last(_fact, true) OVER (
        PARTITION BY {", ".join(keys)} ORDER BY {date_col}, _is_probe ROWS UNBOUNDED PRECEDING)"""
    return (
        timeline.withColumn("_fact", F.expr(latest_fact))
        .where("_is_probe")
        .selectExpr(*probe_df.columns, "_fact.*")
    )
