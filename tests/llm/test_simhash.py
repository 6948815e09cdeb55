"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from junctionflow.llm import bktree, joins, simhash
from junctionflow.llm.bktree import BKForest
from junctionflow.llm.queries import read_table, simhash_groups
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import collect_tuples


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def close(left: int, right: int, radius: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate chains and clusters of distinct signed fingerprints with identical low 16 bits."""
    rng = random.Random(3)
    fingerprints = [0, -(2**63)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(16, 63), rng.randint(1, 5))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_forest_search_matches_brute_force_per_bucket(radius, monkeypatch):
    monkeypatch.setattr(bktree, "_VISITS_AT_ONCE", 500)
    values = np.array(make_clustered_fingerprints(300))
    buckets = np.arange(300) % 3
    forest = BKForest.build(buckets, values)
    assert sorted(zip(*forest.members())) == sorted(zip(buckets, values))
    actual = [
        pair
        for probes, nodes in forest.search(buckets, values, radius)
        for pair in zip(values[probes].tolist(), forest.values[nodes].tolist())
    ]
    groups = [values[buckets == bucket].tolist() for bucket in range(3)]
    expected = [
        (a, b) for group in groups for a in group for b in group if close(a, b, radius)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("size", "masks"), [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_close_fingerprints_share_a_bucket_at_every_corpus_size(size, masks):
    bucket_masks = simhash.bucket_masks(size, 3)
    assert len(bucket_masks) == masks
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(difference & mask == 0 for mask in bucket_masks)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_splitting_skewed_bucket_preserves_connected_components(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    fingerprints = make_clustered_fingerprints(400)
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_tuples(simhash.link_fingerprints(fingerprints_df, 3, shard_size=64))
    all_edges = [pair for pair in combinations(fingerprints, 2) if close(*pair)]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_simhash_groups_match_brute_force(spark, sample_dir, tmp_path):
    docs = collect_tuples(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    # Extend one text incrementally to build a chain of near-duplicates with dissimilar endpoints.
    docs += [(-1 - step * 37 % 150, prose(9, 500 + 3 * step)) for step in range(150)]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b])
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in reference_connected_components(fingerprints, edges).items()
    ]
    assert sorted(collect_tuples(simhash_groups(spark, str(tmp_path)))) == sorted(
        expected
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, " \n"),
    (3, "Two Words"),
    (4, "two\twords"),
    (5, "ÄB"),
    (6, "äb"),
    (7, prose(1, 70_000)),
    (7, prose(1, 70_000)),
    (8, prose(1, 70_000) + " more"),
    (None, "two words"),
    (None, "nobody else says this"),
]


def test_find_near_duplicates_handles_edge_cases(spark):
    rows = collect_tuples(
        simhash.find_near_duplicates(
            with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
        )
    )
    groups = [1, 1, 3, 3, 5, 6, 7, 7, 7, 3, None]
    expected = [
        (n, reference_simhash(text), group)
        for (n, text), group in zip(EDGE_CASE_DOCS, groups)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCS))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[0] for row in collect_tuples(deduplicated_df)), key=str) == [
        1,
        3,
        5,
        6,
        7,
        None,
    ]
