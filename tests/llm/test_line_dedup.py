"""Tests for line deduplication on handcrafted cases and against a reference implementation."""

import re
from collections import Counter, defaultdict
from math import ceil

import pytest

from junctionflow.llm import line_dedup
from junctionflow.llm.line_dedup import TemplateRule, drop_recurring_lines
from junctionflow.llm.queries import deduplicated_lines, read_table
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import plan_of, collect_dicts, collect_tuples


def reference_dropped_lines(docs: dict[int, str]) -> dict[int, list[int]]:
    """Return the line numbers that the default rule drops from each document."""
    lines = {
        (doc_id, line_no): tuple(
            "<*>" if re.search("[0-9@]|://", t) else t for t in tokens
        )
        for doc_id, text in docs.items()
        for line_no, line in enumerate(text.split("\n"))
        if (tokens := re.findall(r"[^\x20\x09-\x0D]+", line))
    }
    token_counts = Counter(
        (len(t), t[:2], *item) for t in set(lines.values()) for item in enumerate(t)
    )

    def extract_template(tokens: tuple) -> tuple:
        counts = [
            token_counts[len(tokens), tokens[:2], *item] for item in enumerate(tokens)
        ]
        ranked = sorted(counts[2:], reverse=True) or [0]
        threshold = ranked[ceil(len(ranked) * 3 / 5) - 1]
        return tuple(
            token if count >= threshold else "<*>"
            for token, count in zip(tokens, counts)
        )

    locations_by_template = defaultdict(list)
    dropped = {doc_id: [] for doc_id in docs}
    for location, tokens in lines.items():
        locations_by_template[extract_template(tokens)].append(location)
    for template, locations in locations_by_template.items():
        min_documents = 10 if len(template) - template.count("<*>") <= 3 else 2
        if len({docs[doc_id] for doc_id, _ in locations}) >= min_documents:
            for doc_id, line_no in locations:
                dropped[doc_id] += [line_no] * (docs[doc_id] != docs[min(locations)[0]])
    return {doc_id: sorted(line_numbers) for doc_id, line_numbers in dropped.items()}


def test_sample_dropped_lines_match_reference(spark, sample_dir):
    docs = dict(
        collect_tuples(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    rows = collect_dicts(deduplicated_lines(spark, sample_dir))
    assert {
        row["doc_id"]: row["dropped_lines"] for row in rows
    } == reference_dropped_lines(docs)
    for row in rows:
        lines = enumerate(docs[row["doc_id"]].split("\n"))
        assert row["text"] == "\n".join(
            line for n, line in lines if n not in row["dropped_lines"]
        )


def test_masks_variable_fields_without_python_udfs(spark, monkeypatch):
    stored_dfs = []
    original_stored = line_dedup.stored
    monkeypatch.setattr(
        line_dedup, "stored", lambda df: stored_dfs.append(df) or original_stored(df)
    )
    bodies = [f"Posted by {prose(n, 6)}\n\n  {prose(50 + n, 30)} \r" for n in range(4)]
    rows = [
        (
            n,
            f"Posted by {name} in the  main road forum\n{bodies[n]}\nSeen {n}x on {n}.a by our\tbot",
        )
        for n, name in enumerate(["Ann", "Bo", "Cy", "Di"])
    ]
    cleaned_df = drop_recurring_lines(
        table(spark, rows), TemplateRule(keep_first=False)
    )
    assert sorted(collect_tuples(cleaned_df)) == [
        (n, bodies[n], [0, 4]) for n in range(4)
    ]
    for plan in map(plan_of, [*stored_dfs, cleaned_df]):
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_drop_recurring_lines_handles_edge_cases(spark):
    passage = prose(1, 60)
    long_text = "\n".join(f"own{'x' * (n % 40)} line" for n in range(20_000))
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, f"first\n{passage}", f"first\n{passage}"),
        (9, f"first\n{passage}", f"first\n{passage}"),
        (4, passage, ""),
        (4, passage, ""),
        (None, f"{passage}\nfirst\n", "first\n"),
        (5, f"{long_text}\n{passage}", long_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, wanted string")
    )
    cleaned_df = drop_recurring_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "dropped_lines"]
    actual = collect_dicts(cleaned_df)
    assert len(actual) == len(rows)
    assert all(
        row["text"] == row["wanted"] and row["line"] == "my line" for row in actual
    )


def test_template_rule_rejects_min_documents_of_one():
    with pytest.raises(ValueError):
        TemplateRule(min_documents=1)
