"""Order-free digests of rows, which tell whether two stores hold the same ones without comparing them row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_SUM = "decimal(38,0)"


def digest_columns(columns: list[str]) -> list[Column]:
    """Aggregates over rows: their number, and the sum and the exclusive or of two hashes of each row.

    The order of rows does not matter, repeated rows count, and digests of parts add up to that of the whole. Hashes
    skip NULLs, so each column's NULL flag is hashed as well.
    """
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.count("*").alias("n_rows"),
            F.coalesce(F.sum(F.xxhash64(*parts).cast(HASH_SUM)), F.lit(0).cast(HASH_SUM)).alias("hash_sum"),
            F.coalesce(F.bit_xor(F.xxhash64(F.lit(1), *parts)), F.lit(0).cast("long")).alias("hash_xor")]


def combined(digests: DataFrame, *keys: str) -> DataFrame:
    """Digests of parts put together per ``keys``."""
    return digests.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), F.sum("hash_sum").cast(HASH_SUM).alias("hash_sum"),
                                      F.bit_xor("hash_xor").alias("hash_xor"))
