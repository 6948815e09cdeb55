"""Near-duplicate document detection using SimHash and BK-trees.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. Distinct
fingerprints are bucketed by bit blocks, such that any two within the Hamming radius share a bucket
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Buckets are grouped into shards
of bounded size, and each shard holds one BK-tree per bucket. A skewed bucket is split across
several shards, whose trees are broadcast to the tasks that hold its other parts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.distributed.graphs import connected_components
from junctionflow.distributed.joins import salted_join
from junctionflow.llm.bktree import BKForest
from junctionflow.llm.joins import broadcast_if_small, row_key, row_struct
from junctionflow.llm.runtime import (
    Batches,
    freeing_shuffles,
    map_batches,
    map_groups,
    map_texts,
    stored,
)

_SEED = 42
_SHINGLES_PER_CHUNK = 2**16 - 1
_USUAL_BUCKET, _MOST_MASKS = 512, 128
_SHARD_SCHEMA = "zone long, part long, buckets binary, values binary, edges binary"


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (a 64-bit long) and near-duplicate `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and each
    connected component is identified by its smallest id. Null texts and texts without words have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. `component_id` is
    null only if every id in the component is null. Other columns are ignored.
    """
    grouped = _group_near_duplicates(
        docs, shingle, max_distance, id_column, text_column
    )
    component = F.col("first.id").alias("component_id")
    return grouped.select(F.col("id").alias(id_column), "fingerprint", component)


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, the one with the smallest id."""
    grouped = _group_near_duplicates(
        docs, shingle, max_distance, id_column, text_column
    )
    keys_to_keep = stored(
        grouped.filter(F.col("key") == F.col("first.key")).select("key").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    rows = docs.select(row_key(id_column, text_column).alias("key"), row_struct())
    deduplicated = rows.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than `shingle` words is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*[words[i:] for i in range(min(shingle, len(words)))])
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 8192
) -> DataFrame:
    """Return edges (`low` < `high`) connecting distinct `fingerprint` values within `max_distance`.

    Each task reduces its matching pairs to a spanning forest, which preserves connectivity with
    fewer edges than fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    shards = stored(_build_shards(fingerprints, max_distance, shard_size))
    forest = F.struct(*BKForest._fields)
    same_shard_pairs = shards.select(forest.alias("probes"), forest.alias("trees"))

    size_bytes = F.length("buckets") + F.length("values") + F.length("edges")
    overflow_shards = broadcast_if_small(shards.filter("part > 0"), size_bytes)
    cross_shard_pairs = (
        shards.select("zone", "part", forest.alias("probes"))
        .join(
            overflow_shards.select(
                "zone", F.col("part").alias("other"), forest.alias("trees")
            ),
            "zone",
        )
        .filter("part < other")
        .repartition("zone", "part", "other")
    )
    shard_pairs = same_shard_pairs.union(cross_shard_pairs.select("probes", "trees"))
    edges = map_batches(
        shard_pairs,
        partial(_search_forests, radius=max_distance),
        "low long, high long",
    )
    return stored(edges.distinct())


def _group_near_duplicates(
    docs: DataFrame, shingle: int, max_distance: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `id`, `key` and `fingerprint`, plus its component's `first` id and key."""
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle=shingle)
    fingerprints = stored(
        docs.select(
            F.col(id_column).alias("id"),
            row_key(id_column, text_column).alias("key"),
            map_texts(docs.sparkSession, fingerprint_fn, text_column, "long").alias(
                "fingerprint"
            ),
        )
    )
    sort_key = F.struct(F.isnull("id").alias("is_null"), "id", "key")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    with freeing_shuffles(docs.sparkSession):
        roots = connected_components(link_fingerprints(distinct, max_distance))

    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stored(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    canonical_lookup = salted_join(
        with_roots.drop("first"), canonical, ["root"], "fingerprint"
    ).drop("root")
    return salted_join(fingerprints, canonical_lookup, ["fingerprint"], "key")


def _compute_fingerprints(texts: list[bytes], shingle: int) -> pa.Array:
    return pa.array([fingerprint(text, shingle) for text in texts], pa.int64())


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one.

    Out of `max_distance + k` blocks, at least k must match exactly. A larger corpus uses a larger
    k, which produces more masks with more bits each and keeps buckets small.
    """
    for num_matching in range(1, 32):
        num_blocks = max_distance + num_matching
        buckets_fit = num_fingerprints <= _USUAL_BUCKET * 2 ** (
            64 * num_matching // num_blocks
        )
        if buckets_fit or comb(num_blocks + 1, num_matching + 1) > _MOST_MASKS:
            break
    blocks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, num_matching)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build a forest per `zone` of buckets, splitting zones over `shard_size` into `part`s."""
    num_fingerprints = fingerprints.count()
    masks = bucket_masks(num_fingerprints, max_distance)
    num_zones = max(1, ceil(2 * num_fingerprints * len(masks) / shard_size))
    buckets = [
        F.xxhash64(F.lit(mask_index), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask_index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    bucketed = bucketed.withColumn("zone", F.pmod("bucket", F.lit(num_zones)))

    part_counts = bucketed.groupBy("zone").agg(
        F.ceil(F.count("*") / shard_size).alias("parts")
    )
    skewed_zones = broadcast_if_small(
        stored(part_counts.filter("parts > 1")), F.lit(16)
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    sharded = bucketed.join(skewed_zones, "zone", "left").withColumn("part", part)
    return map_groups(sharded, ["zone", "part"], _build_forest, _SHARD_SCHEMA)


def _build_forest(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("fingerprint")
    forest = BKForest.build(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy())
    arrays = {name: [array.tobytes()] for name, array in forest._asdict().items()}
    return pa.table({"zone": rows["zone"][:1], "part": rows["part"][:1], **arrays})


def _search_forests(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for probes, trees in zip(
            _deserialize_forests(batch["probes"]), _deserialize_forests(batch["trees"])
        ):
            all_values = np.concatenate([probes.values, trees.values])
            values, inverse = np.unique(all_values, return_inverse=True)
            roots = np.arange(len(values))
            for probe, node in trees.search(*probes.members(), radius):
                roots = _union_sets(
                    roots, inverse[probe], inverse[len(probes.values) + node]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"low": values[roots[non_roots]], "high": values[non_roots]}
            )


def _deserialize_forests(column: pa.StructArray) -> Iterator[BKForest]:
    for row in column:
        yield BKForest(
            *[np.frombuffer(array, np.int64) for array in row.as_py().values()]
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, where `roots` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
