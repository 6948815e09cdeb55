"""Helpers for joining results back to documents, whose text is expensive to shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.joins import salted_join

BROADCAST_BYTES = 8 * 2**20
_ROWS_PER_PART = 10_000


def is_broadcastable(df: DataFrame, row_bytes: Column) -> bool:
    """Return whether a materialised DataFrame's total `row_bytes` is within the broadcast limit."""
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    return F.broadcast(df) if is_broadcastable(df, row_bytes) else df


def salted_join_by_count(
    rows: DataFrame, lookup: DataFrame, key: str, count: str, salt_column: str
) -> DataFrame:
    """Join like `salted_join`, using a materialised lookup table with a row `count` for each key.

    Only hot keys are salted, each across as many tasks as it needs, in a single pass over `rows`.
    """
    num_salts = F.ceil(F.col(count) / _ROWS_PER_PART)
    hot_keys = lookup.filter(num_salts > 1).select(key, num_salts.alias("_parts"))
    if not is_broadcastable(hot_keys, F.lit(16)):
        return salted_join(rows, lookup, [key], salt_column)
    salt = F.pmod(F.xxhash64(salt_column), F.coalesce("_parts", F.lit(1)))
    salted_rows = (
        rows.join(F.broadcast(hot_keys), key, "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )
    replicated_lookup = lookup.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_part"]).drop("_part")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.xxhash64(id_column).alias("id"), F.xxhash64(text_column).alias("text")
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")
