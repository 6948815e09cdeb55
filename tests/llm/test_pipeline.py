"""End-to-end tests for the corpus pipeline on sample data, with cases injected for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from junctionflow.llm.queries import read_table
from junctionflow.llm.runtime import stored
from tests.llm.corpora import prose, table
from tests.support import collect_dicts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic test data, including the insults.
INJECTED_DOCS = {
    -1: f"{prose(1, 5000)} you stupid idiot, you worthless moron",
    **{-10 - n: f"{prose(10 + n, 80)}\n{prose(2, 60)} page {n}" for n in range(6)},
    -20: prose(3, 3000),
    -21: prose(3, 3000),
    -22: prose(3, 3000) + " end",
    -30: None,
    -31: "",
}


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    """Run the pipeline and return its input followed by the output of each stage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    injected_df = table(
        spark,
        [(n, text, None, None, None) for n, text in INJECTED_DOCS.items()],
        DOCUMENTS_SCHEMA,
    )
    stage_dfs = [read_table(spark, sample_dir, "documents").union(injected_df)]
    stage_dfs[0].write.parquet(str(corpus_dir / "documents.parquet"))
    read_table(spark, sample_dir, "labels").write.parquet(
        str(corpus_dir / "labels.parquet")
    )

    def store_and_capture(df):
        stage_dfs.append(stored(df))
        return stage_dfs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stored", store_and_capture)
        corpus_pipeline.run(spark, str(corpus_dir))
    return stage_dfs


def collect_texts_by_id(docs_df) -> dict:
    return dict(docs_df.select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_document_schema(stages):
    assert len(stages) == 6
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample_dir, stages):
    retained_texts = collect_texts_by_id(stages[1])
    assert INJECTED_DOCS.keys() - retained_texts.keys() == {-1}
    clean_labels = collect_dicts(
        read_table(spark, sample_dir, "labels").filter("toxic = 0")
    )
    assert sum(
        label["doc_id"] in retained_texts for label in clean_labels
    ) >= 0.97 * len(clean_labels)


def test_keeps_shared_passage_only_in_first_document(stages):
    texts = collect_texts_by_id(stages[2])
    assert texts.keys() == collect_texts_by_id(stages[1]).keys()
    assert [texts[-10 - n] for n in range(5)] == [prose(10 + n, 80) for n in range(5)]
    assert all(
        texts[doc_id] == INJECTED_DOCS[doc_id]
        for doc_id in (-15, -20, -21, -22, -30, -31)
    )
    assert stages[2].filter("NOT n_chars <=> length(text)").isEmpty()


def test_keeps_low_frequency_passage_only_in_first_document(spark, sample_dir):
    rows, expected = [], {}
    for group_size in (2, 3, 4):
        for i in range(group_size):
            doc_id = 10 * group_size + i
            text = f"{prose(doc_id, 80)}\n{prose(group_size, 60)}"
            rows.append((doc_id, text, None, None, len(text)))
            expected[doc_id] = prose(doc_id, 80) if i else text
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    assert (
        collect_texts_by_id(
            corpus_pipeline.remove_recurring_lines(spark, docs_df, sample_dir)
        )
        == expected
    )


def test_keeps_one_document_per_duplicate_group(stages):
    texts = collect_texts_by_id(stages[3])
    assert texts.keys() & INJECTED_DOCS.keys() == {*range(-15, -9), -22, -31}
    assert len(set(texts.values())) == len(texts)


def test_mix_is_upsampled_by_50_percent_and_fully_packed(stages):
    def count_words(docs_df) -> int:
        return sum(
            len((row["text"] or "").encode().split()) for row in collect_dicts(docs_df)
        )

    assert count_words(stages[4]) == pytest.approx(
        1.5 * count_words(stages[3]), rel=0.01
    )
    copy_counts = Counter(row["doc_id"] for row in collect_dicts(stages[4]))
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(row["doc_id"] for row in collect_dicts(stages[5].filter("piece = 0")))
        == copy_counts
    )
