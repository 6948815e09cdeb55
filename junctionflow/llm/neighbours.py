"""Approximate maximum inner product search by random projection (after Sun et al., "SRS", 2014).

An extra coordinate gives all vectors the same norm, so the largest inner product corresponds to the
smallest distance. Gaussian projections map the vectors to a few dimensions. They are 2-stable, so
the ratio of projected to true squared distance is chi-square distributed. A kd-tree yields
candidates in order of projected distance, and each is verified on the original vectors. The search
stops once any vector as close as the k-th best would have been found with high probability.

Vectors are partitioned into shards and queries into blocks, which bounds the size of each task.
Shards are replicated per block, so blocks are as large as possible while keeping all cores busy.
"""

from functools import partial
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.llm.kdtree import KdTree, squared_norms
from junctionflow.llm.runtime import map_groups

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_ROUNDING_TOLERANCE = 1e-12
_MIN_QUERIES_FOR_INDEX = 256


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    confidence: float = 0.9,
    projections: int = 12,
    seed: int = 0,
    shard_values: int = 2**21,
    block_queries: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Every true neighbour is found with a probability of at least `confidence`. Ids are integers, and
    ties are broken by the smaller id. A query never matches its own id or a vector of a different
    dimension. Rows are skipped if the id or vector is null, or the vector is zero or has a null or
    non-finite component. Matches are deduplicated by id, keeping the best score. Other columns are
    ignored. A shard holds about `shard_values` components, and a block about as many components or
    `block_queries` queries, whichever is smaller. The result does not depend on the block size.
    """
    if k < 1 or not 0 < confidence < 1 or projections < 2 or projections % 2:
        raise ValueError(
            "k must be positive, confidence within (0, 1), and projections even"
        )
    queries, vectors = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    num_blocks, num_shards, num_tasks = _plan_search_grid(
        queries, vectors, shard_values, block_queries
    )

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    query_rows = queries.select(
        "*", F.lit(True), assign_bucket(num_blocks), explode_buckets(num_shards)
    )
    vector_rows = vectors.select(
        "*", F.lit(False), explode_buckets(num_blocks), assign_bucket(num_shards)
    )
    cells = query_rows.union(vector_rows).toDF(
        *queries.columns, "is_query", "block", "shard"
    )
    # Grid cells are few and expensive, so assign them round-robin: hashing would skew the tasks.
    task = (F.col("block").cast("long") * num_shards + F.col("shard")) % num_tasks
    partitioned = cells.withColumn("task", task.cast("int")).repartitionById(
        num_tasks, "task"
    )
    search = partial(
        _search_cell, k=k, confidence=confidence, projections=projections, seed=seed
    )
    cell_keys = ["task", "block", "shard", "width"]
    matches = map_groups(
        partitioned, cell_keys, search, "query_id long, vec_id long, score double"
    )
    best = matches.repartition("query_id").groupBy("query_id", "vec_id")
    best = best.agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """Evaluate the chi-square CDF for an even number of degrees of freedom."""
    half = min(value / 2, 700.0)
    return 1 - exp(-half) * sum(
        half**term / factorial(term) for term in range(degrees // 2)
    )


class ProjectionIndex:
    """An index of one shard's vectors, backed by a kd-tree over their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        self._longest = np.sqrt(squared_norms(vectors).max())
        scaled = vectors / self._longest
        padded = np.column_stack(
            [scaled, np.sqrt((1 - squared_norms(scaled)).clip(min=0))]
        )
        self._directions = np.random.default_rng(seed).normal(
            size=(padded.shape[1], projections)
        )
        self._tree = KdTree(padded @ self._directions)
        self._repeats = len(ids) - len(np.unique(ids))
        self.verified = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of enough top matches to cover `k` distinct ids."""
        query_norm = np.linalg.norm(query)
        k = k + self._repeats
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for candidates, squared_radius in self._tree.nearest_first(
            query / query_norm @ self._directions[:-1]
        ):
            self.verified += len(candidates)
            products = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query
            )
            eligible = (
                products >= (scores[-1] if len(ids) == k else -np.inf)
            ).nonzero()[0]
            eligible = eligible[self._ids[candidates[eligible]] != query_id]
            ids = np.append(ids, self._ids[candidates[eligible]])
            scores = np.append(scores, products[eligible])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                squared_distance = max(
                    2 - 2 * scores[-1] / query_norm / self._longest, _ROUNDING_TOLERANCE
                )
                if (
                    chi_square_cdf(
                        squared_radius / squared_distance, self._directions.shape[1]
                    )
                    >= confidence
                ):
                    break
        return ids, scores


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda v: v != 0)
    )
    return valid.distinct().withColumn("width", F.size("vector"))


def _plan_search_grid(
    queries: DataFrame, vectors: DataFrame, shard_values: int, block_queries: int
) -> tuple[int, int, int]:
    """Return the number of query blocks, vector shards, and tasks for the (block, shard) pairs."""
    spark = vectors.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    total_values = F.coalesce(F.sum("width"), F.lit(0))
    num_shards = max(1, ceil(vectors.agg(total_values).first()[0] / shard_values))
    num_queries, num_query_values = queries.agg(F.count("*"), total_values).first()
    blocks_for_parallelism = min(
        num_cores / num_shards, num_queries / _MIN_QUERIES_FOR_INDEX
    )
    num_blocks = ceil(
        max(
            1,
            num_queries / block_queries,
            num_query_values / shard_values,
            blocks_for_parallelism,
        )
    )
    max_tasks = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return num_blocks, num_shards, min(num_blocks * num_shards, max_tasks)


def _search_cell(
    cell: pa.Table, k: int, confidence: float, projections: int, seed: int
) -> pa.Table:
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return _RESULT_SCHEMA.empty_table()
    values = cell["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(ids), -1)
    index = ProjectionIndex(ids[~is_query], vectors[~is_query], projections, seed)
    matches = [
        index.search(*query, k, confidence)
        for query in zip(ids[is_query], vectors[is_query])
    ]
    query_ids = ids[is_query].repeat([len(neighbours) for neighbours, _ in matches])
    return pa.table([query_ids, *map(np.concatenate, zip(*matches))], _RESULT_SCHEMA)
