"""Join strategies for inputs with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.ordering import previous_non_null, add_scan_columns

_MAX_BROADCAST_ROWS = 200_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table aggregated to one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution
    (AQE) splits skewed partitions, but only when both sides come directly from a shuffle. The
    output of `groupBy(keys)` does not, hence the rebalance hint.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like `lookup_join`, but for a narrow, materialized table and without relying on AQE.

    Broadcasts the lookup table if it has few rows. Otherwise falls back to a salted join.
    """
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] != "-"
    )
    if broadcast_enabled and lookup_df.count() <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the key with a hash of `salt_by`.

    Lookup rows are replicated only for the salts that occur with their key, so the many rare keys
    are not replicated as widely as the few hot keys. `df` is read twice.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)).cast("int")
    )
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """As-of join: add to each left row the `match` value of the latest preceding right row.

    Both sides need the `keys` and `order_by` columns; `match` is null if no right row precedes.
    The sides are unioned, so the cost is a sort regardless of how far back the match is.
    """
    merged = left.unionByName(
        right.withColumnRenamed("match", "_fact"), allowMissingColumns=True
    )
    scanned = add_scan_columns(
        merged, keys, order_by, match=previous_non_null(F.col("_fact"))
    )
    return scanned.filter(F.col("_fact").isNull()).drop("_fact")
