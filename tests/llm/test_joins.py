"""Tests that a salted join spreads a hot key (a third of the rows) across tasks, losing no rows."""

import pytest
from pyspark.sql import functions as F

from junctionflow.llm import joins
from tests.support import (
    NON_DEFAULT_SPARK_CONF,
    assert_same_rows,
    create_isolated_session,
)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 100)
    session = create_isolated_session(
        spark, {**NON_DEFAULT_SPARK_CONF, "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = session.range(15_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    counts = skewed_df.groupBy("key").count().filter("key < 900")
    joined = joins.salted_join_by_count(skewed_df, counts, "key", "count", "id")
    assert_same_rows(joined, skewed_df.join(counts, "key"))
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16
