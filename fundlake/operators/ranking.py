"""Top-N selection and deduplication per key.

Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle, so each task
shuffles at most ``n`` rows per group, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by SQL sort expressions ``order``, ranked in ``place``."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.selectExpr("*", f"{row_number} AS place").where(f"place <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Null keys form their own group."""
    return top_n_per_key(df, keys, order, 1).drop("place")


def desc_nulls_last(*exprs: str) -> tuple[str, ...]:
    """Return SQL sort expressions for descending order with nulls last."""
    return tuple(f"{expr} DESC NULLS LAST" for expr in exprs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_exprs: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``version_exprs`` descending with nulls last."""
    return first_per_key(df, keys, desc_nulls_last(*version_exprs))


def as_struct(*exprs: str) -> str:
    """Combine SQL expressions into a struct that compares consistently with ``latest_per_key``."""
    return f"struct({', '.join(exprs)})"
