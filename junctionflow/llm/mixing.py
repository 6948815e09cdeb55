"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. The min-cost flow solver sees only pool totals,
and allocates their words to source quotas at a cost that grows with repetition, so unused text is
sampled before any is repeated. Each pool is then split into small slices by a seeded hash, and each
slice samples whole documents for its share of the flow, which keeps tasks small for large sources.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from junctionflow.llm.flow import allocate_capped_shares, solve_min_cost_flow
from junctionflow.llm.joins import row_key, row_struct
from junctionflow.llm.runtime import map_groups, map_texts, stored
from junctionflow.llm.words import Words

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

_SLICE_DOCUMENTS = 4096
_MAX_RETRIES = 8
_POOL_SCHEMA = (
    "pool array<string>, slices long, "
    "sources array<struct<name: string, size: long, target: double, passes: double>>"
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    max_pools: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's number of copies in a mix of `budget` times the corpus word count.

    `source_column` holds a name or an array of names. `weights` either maps names to weights
    (default 0) or is a function from the sorted names (null last) to their weights. No document is
    sampled more than `max_copies` times, so a source's target is capped at that multiple of its
    size and the excess is redistributed to the others. Overlapping sources whose combined targets
    exceed their documents' capacity get all that is available. Raises `ValueError` if there are
    more than `max_pools` distinct sets of sources.

    Returns each row's id, `size` in words, `copies`, `taken_for` (the source each copy counts
    towards) and `sources` (the `name`, `size` and `target` of each of its sources, and the `passes`
    that source makes over the document's pool). Null is treated as a regular source, and an empty
    array means no source. Null texts and texts with no words have size 0 and are never sampled.
    Duplicate rows count as separate documents. The result depends on the seed, not on partitioning
    or other columns.
    """
    columns = id_column, text_column, source_column
    plan = _build_plan(docs, weights, budget, max_copies, seed, max_pools, *columns)
    copies = F.size("taken_for").alias("copies")
    return plan.select(
        F.col("id").alias(id_column), "size", copies, "taken_for", "sources"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    max_pools: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the documents sampled by `plan_mix`, with all their columns and one row per copy.

    Rows with the same id, text and sources are deduplicated, and one supplies the copies for all.
    """
    columns = id_column, text_column, source_column
    plan = _build_plan(docs, weights, budget, max_copies, seed, max_pools, *columns)
    copy_counts = plan.groupBy("key", "pool").agg(
        F.sum(F.size("taken_for")).alias("copies")
    )
    key = row_key(id_column, text_column)
    pool = _pool_key(docs, source_column)
    rows = docs.select(key.alias("key"), pool.alias("pool"), row_struct())
    sampled = rows.dropDuplicates(["key", "pool"]).join(
        copy_counts.filter("copies > 0"), ["key", "pool"]
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _build_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
    max_pools: int,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    spark = docs.sparkSession
    doc_sizes = stored(
        docs.select(
            F.col(id_column).alias("id"),
            row_key(id_column, text_column).alias("key"),
            _pool_key(docs, source_column).alias("pool"),
            map_texts(spark, _count_words, text_column, "long").alias("size"),
        )
    )
    totals = doc_sizes.groupBy("pool").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    pools = totals.orderBy("pool").limit(max_pools + 1).collect()
    if len(pools) > max_pools:
        raise ValueError(
            f"the documents have more than {max_pools} different sets of sources"
        )

    # Safe to broadcast: at most `max_pools` rows.
    allocations = F.broadcast(
        _allocate_pools(spark, pools, weights, budget, max_copies)
    )
    randomised = doc_sizes.join(allocations, "pool").withColumn(
        "draw", F.xxhash64(F.lit(seed), "key")
    )
    sliced = randomised.withColumn("slice", F.pmod(F.xxhash64("draw"), "slices"))
    schema = StructType(
        [*sliced.schema, StructField("taken_for", ArrayType(StringType()))]
    )
    return map_groups(
        sliced, ["pool", "slice"], partial(_sample_slice, max_copies=max_copies), schema
    )


def _pool_key(docs: DataFrame, source_column: str) -> Column:
    """Return a document's distinct sources as a sorted array."""
    source = F.col(source_column)
    if not isinstance(docs.schema[source_column].dataType, ArrayType):
        return F.array(source.cast("string"))
    names = F.coalesce(source.cast("array<string>"), F.array(F.lit(None)))
    return F.array_sort(F.array_distinct(names))


def _count_words(texts: list[bytes]) -> pa.Array:
    return pa.array(Words.of(texts).counts())


def _allocate_pools(
    spark: SparkSession,
    pools: list[Row],
    weights: Weights,
    budget: float,
    max_copies: int,
) -> DataFrame:
    """Return one row per pool, with each source's target and number of passes over the pool."""
    names = sorted(
        {n for pool in pools for n in pool.pool}, key=lambda n: (n is None, n)
    )
    shares = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if min([budget, *shares]) < 0 or max_copies < 1:
        raise ValueError(
            "weights and the budget must not be negative, nor max_copies under 1"
        )

    source_index = {name: i for i, name in enumerate(names)}
    pool_sources = [[source_index[name] for name in pool.pool] for pool in pools]
    pool_sizes = [pool.words for pool in pools]
    source_sizes = [0] * len(names)
    for sources, pool_size in zip(pool_sources, pool_sizes):
        for source in sources:
            source_sizes[source] += pool_size
    targets = allocate_capped_shares(
        Fraction(budget) * sum(pool_sizes),
        shares,
        [max_copies * n for n in source_sizes],
    )
    flows = solve_min_cost_flow(
        pool_sources, pool_sizes, [round(target) for target in targets], max_copies
    )

    def build_pool_row(pool: Row, flow: dict[int, int]) -> tuple:
        passes = {
            source: allocated / max(pool.words, 1) for source, allocated in flow.items()
        }
        sources = [
            (names[s], source_sizes[s], float(targets[s]), passes[s]) for s in flow
        ]
        return pool.pool, ceil(pool.docs / _SLICE_DOCUMENTS), sources

    return spark.createDataFrame(list(map(build_pool_row, pools, flows)), _POOL_SCHEMA)


def _sample_slice(rows: pa.Table, max_copies: int) -> pa.Table:
    """Fill each source's quota for one slice from the least sampled documents, in seeded order."""
    rows = rows.sort_by("draw")
    sizes = rows["size"].to_numpy()
    copies = np.zeros(len(sizes), np.int64)
    assigned_sources: list[list[Source]] = [[] for _ in sizes]
    for source in rows["sources"][0].as_py():
        quota = round(source["passes"] * int(sizes.sum()))
        for copy_count in range(max_copies):
            candidates = np.flatnonzero((copies == copy_count) & (sizes > 0))
            selected = candidates[_fill_quota(sizes[candidates], quota)]
            copies[selected] += 1
            quota -= int(sizes[selected].sum())
            for i in selected.tolist():
                assigned_sources[i].append(source["name"])
            if len(selected) < len(candidates):
                break
    return rows.append_column(
        "taken_for", pa.array(assigned_sources, pa.list_(pa.string()))
    )


def _fill_quota(sizes: np.ndarray, quota: int) -> np.ndarray:
    """Return a mask of documents totalling about `quota` words, greedily taking each that fits.

    Every skipped document exceeds the remaining quota. The selection is retried starting from each
    of a few of them, which leaves shorter ones for the end. The result closest to `quota` is kept.
    """

    def select_greedily(preselected: list[int]) -> np.ndarray:
        selected = np.zeros(len(sizes), bool)
        selected[preselected] = True
        remaining = quota - int(sizes[preselected].sum())
        for i, size in enumerate(sizes.tolist()):
            if size <= remaining and not selected[i]:
                selected[i], remaining = True, remaining - size
        return selected

    baseline = select_greedily([])
    shortest_skipped = sorted(
        np.flatnonzero(~baseline).tolist(), key=sizes.__getitem__
    )[:_MAX_RETRIES]
    selections = [baseline, *(select_greedily([i]) for i in shortest_skipped)]
    return min(selections, key=lambda selected: abs(quota - int(sizes[selected].sum())))
