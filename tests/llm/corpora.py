"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.frames import from_rows

LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(400_000))

# Null and duplicate ids, duplicate rows, and null, blank, whitespace-free or non-ASCII texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "the same row twice over, word for word"),
    (5, "the same row twice over, word for word"),
    (6, "one id with two texts"),
    (6, "of which this is the other"),
    (None, "a text without an id"),
    (None, None),
    (-7, "ÀÉÎ straße İı 😀 \x00 nul\u00a0space ▁mark <s> e\u0301 汉字没有空格。"),
    (2**62, "x" * 3000),
    (8, "123 ... !!!"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_rows(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and some that operators use internally, each set to its own name."""
    names = (*names, "key", "row", "node", "_key", "content", "a.b", "odd `name`")
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def generate_text(
    seed: int, length: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate ``length`` random words from ``syllables``, in sentences of ten words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(length)
    )
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for member in components[left]:
                components[member] = components[left]
    return [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(sql: str, folder: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return sort_rows(connection.sql(sql).fetchall())


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
