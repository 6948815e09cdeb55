"""Tests for source mixing: min-cost flow against brute force, and sampling against its targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from junctionflow.llm import flow, mixing
from junctionflow.llm.queries import read_table, source_mix
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import collect_dicts, collect_tuples


def reference_capped_allocation(total: float, weights: dict, caps: dict) -> dict:
    """Allocate the total by weight, redistributing the excess until no share exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = total - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: caps[name] for name in uncapped if shares[name] > caps[name]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_capped_allocation_redistributes_excess():
    assert flow.allocate_capped_shares(
        Fraction(120), [3, 1, 2, 0], [30, 500, 50, 9]
    ) == [30, 40, 50, 0]
    assert flow.allocate_capped_shares(Fraction(120), [1, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    pool_sources = [sorted(rng.sample(range(3), rng.randint(1, 2))) for _ in range(3)]
    sizes = rng.choices([1, 2], k=3)
    quotas = rng.choices(range(5), k=3)

    def score_flows(flows: list[dict]) -> tuple:
        outflows = [sum(pool_flow.values()) for pool_flow in flows]
        inflows = [
            sum(pool_flow.get(source, 0) for pool_flow in flows) for source in range(3)
        ]
        is_feasible = all(
            a <= b
            for a, b in zip(outflows + inflows, [2 * size for size in sizes] + quotas)
        )
        cost = sum(Fraction(n * (n + 1), size) for n, size in zip(outflows, sizes))
        return is_feasible, sum(outflows), -cost

    candidates = [
        [
            dict(zip(sources, amounts))
            for amounts in product(range(2 * size + 1), repeat=len(sources))
        ]
        for sources, size in zip(pool_sources, sizes)
    ]
    assert score_flows(flow.solve_min_cost_flow(pool_sources, sizes, quotas, 2)) == max(
        map(score_flows, product(*candidates))
    )


def test_shared_pool_is_allocated_to_avoid_repetition():
    flows = flow.solve_min_cost_flow([[0, 1], [0], [1]], [100, 200, 100], [200, 200], 2)
    assert flows == [{0: 0, 1: 100}, {0: 200}, {1: 100}]


def test_sample_source_mix_is_within_tolerance_of_targets(spark, sample_dir):
    sizes = Counter()
    for doc in collect_dicts(read_table(spark, sample_dir, "documents")):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {name: [3, 1, 2][i % 3] for i, name in enumerate(sorted(sizes))}
    targets = reference_capped_allocation(
        1.5 * sizes.total(), weights, {name: 2 * n for name, n in sizes.items()}
    )

    sampled_sizes = Counter()
    for row in collect_dicts(source_mix(spark, sample_dir)):
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_overlapping_sources_meet_their_quotas_without_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SLICE_DOCUMENTS", 100)
    source_lists = [["web"], ["web"], ["news", "web", "news"], ["news"]]
    rows = [(n, prose(n, 5 + n % 11), source_lists[n % 4]) for n in range(1200)]
    docs_df = table(spark, rows, "doc_id long, text string, source array<string>")

    def collect_mix_plan(df, seed: int = 0) -> dict:
        plan_df = mixing.plan_mix(df, {"web": 1, "news": 1}, budget=0.9, seed=seed)
        return {row["doc_id"]: row for row in collect_dicts(plan_df)}

    mix_plan = collect_mix_plan(docs_df)
    quota = 0.45 * sum(row["size"] for row in mix_plan.values())
    for source in ("web", "news"):
        word_count = sum(
            row["size"] * row["taken_for"].count(source) for row in mix_plan.values()
        )
        assert word_count == pytest.approx(quota, rel=0.01)
    assert all(set(mix_plan[n]["taken_for"]) <= set(sources) for n, _, sources in rows)
    assert max(row["copies"] for row in mix_plan.values()) == 1
    assert (
        collect_mix_plan(docs_df.repartition(5))
        == mix_plan
        != collect_mix_plan(docs_df, seed=1)
    )


def test_mix_handles_edge_cases(spark):
    long_text = prose(1, 50_000)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", None),
        (3, "x y", None),
        (None, long_text, "a"),
    ]
    schema = "doc_id long, text string, source string"
    docs_df = with_conflicting_columns(table(spark, [*rows, (4, "z", "b")], schema))
    mixed_df = mixing.mix(docs_df, {"a": 1, None: 1}, budget=2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:3] for row in collect_tuples(mixed_df)) == {
        rows[2]: 4,
        rows[4]: 2,
    }
    with pytest.raises(ValueError, match="more than 2"):
        mixing.plan_mix(docs_df, {}, max_pools=2)
