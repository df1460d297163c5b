"""Duplicate detection that avoids shuffling the many unique rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_candidates(df: DataFrame, bitmap_words: int = 1 << 20) -> DataFrame:
    """Return all occurrences of every duplicate row, possibly with false positives.

    Only 64-bit hashes are shuffled. Duplicate hashes set bits in a broadcast bitmap of at most
    ``bitmap_words`` longs, which filters a second scan. The false positive rate grows as the bitmap
    fills. If there are no duplicates, AQE skips the second scan.
    """
    hashed = df.selectExpr("*", "xxhash64(*) AS _hash")
    word_idx = F.expr(f"pmod(_hash >> 6, {bitmap_words}) AS _word")
    mask = "(1L << int(_hash & 63))"
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    bitmap = duplicate_hashes.groupBy(word_idx).agg(F.expr(f"bit_or({mask}) AS _bits"))
    joined = hashed.select("*", word_idx).join(F.broadcast(bitmap), "_word")
    return joined.where(f"_bits & {mask} != 0").select(*df.columns)
