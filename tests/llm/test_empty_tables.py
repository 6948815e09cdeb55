"""Tests that every operator returns an empty result, without failing, on empty input."""

import pytest

from junctionflow.llm import queries
from junctionflow.llm.chat import format_conversations
from tests.support import running_ahead

TABLES = ("documents", "labels", "pages", "embeddings", "conversations")


def formatted_conversations(spark, data_dir: str):
    return format_conversations(
        queries.read_table(spark, data_dir, "conversations"), {}
    )


QUERIES = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.deduplicated_lines,
    formatted_conversations,
    queries.packed_pieces,
    queries.main_texts,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.nearest_vectors,
]


@pytest.fixture(scope="module")
def on_no_rows(request, spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        empty_df = queries.read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    with running_ahead(
        request, lambda query: query(spark, str(corpus_dir)).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", QUERIES)
def test_empty_input_returns_no_rows(on_no_rows, case):
    assert on_no_rows[case].result() == []
