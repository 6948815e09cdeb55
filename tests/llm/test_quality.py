"""Tests for quality rules: counts against SQL, perplexity against a reference Kneser-Ney model."""

import random
from collections import Counter, defaultdict
from importlib.resources import files
from math import exp, log
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest

from junctionflow.llm import kneser_ney, ngrams
from junctionflow.llm.arrays import argsort_hashes
from junctionflow.llm.quality import evaluate_quality, train_language_model
from junctionflow.llm.queries import quality_verdicts, read_table
from junctionflow.llm.runtime import to_utf8_bytes
from junctionflow.llm.words import Words
from junctionflow.sources.scratch import create_scratch_folder
from tests.llm.corpora import VOCABULARY, with_conflicting_columns, prose, table
from tests.support import assert_same_rows, collect_dicts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def reference_trigrams(text: str | None) -> list[tuple]:
    words = [b"", b"", *(text or "").encode().split(), b"", b""]
    return list(zip(words, words[1:], words[2:]))


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: set[str], min_count: int):
        trigrams = Counter(
            ngram for text in texts for ngram in reference_trigrams(text)
        )
        raw_counts = trigrams + Counter(ngram[1:] for ngram in trigrams.elements())
        bigrams = Counter(ngram[1:] for ngram in trigrams)
        self.shares = defaultdict(dict)
        for counts in (trigrams, bigrams, Counter(ngram[1:] for ngram in bigrams)):
            discounts = kneser_ney.estimate_discounts(Counter(counts.values()))
            context_totals = Counter(ngram[:-1] for ngram in counts.elements())
            for ngram, count in counts.items():
                if len(ngram) == 1 or raw_counts[ngram] >= min_count:
                    prob = (count - discounts[min(count, 3) - 1]) / context_totals[
                        ngram[:-1]
                    ]
                    self.shares[ngram[:-1]][ngram[-1]] = prob
        self.left = {
            context: 1 - sum(probs.values()) for context, probs in self.shares.items()
        }

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.shares[()]) + 1)
        discounted_prob = self.shares[ngram[:-1]].get(ngram[-1], 0)
        return discounted_prob + self.left.get(ngram[:-1], 1) * self.probability(
            ngram[1:]
        )

    def perplexity(self, text: str | None) -> float:
        return exp(
            -np.mean(
                [log(self.probability(ngram)) for ngram in reference_trigrams(text)]
            )
        )


def make_gibberish(seed: int) -> str:
    return " ".join(
        f"{number:x}" for number in random.Random(seed).sample(range(10**9), 100)
    )


CORPUS = [
    *[(n, prose(n, 150), "en") for n in range(150)],
    *[(200 + n, make_gibberish(n), "hex") for n in range(12)],
    *[(300 + n, f"{prose(300, 100)} copy{n}", "en") for n in range(8)],
    *[(400 + n, prose(400, 100), "en") for n in range(80)],
    (500, make_gibberish(500), "en"),
    (501, make_gibberish(501), None),
    (502, prose(502, 30_000), "long"),
    (600, None, "en"),
    (601, "", "en"),
    (602, "a b c\n\n\na b c\na b c \n#é|", "en"),
    (0, prose(0, 150), "en"),
    (None, prose(700, 150), "en"),
]


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert kneser_ney.estimate_discounts({1: 7}) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(("min_count", "head_size"), [(1, 10**6), (2, 100)])
def test_perplexity_matches_reference_with_pruning_and_sharding(
    spark, monkeypatch, min_count, head_size
):
    monkeypatch.setattr(ngrams, "_SHARD_TEXT_BYTES", 60_000)
    docs_df = table(spark, CORPUS, DOCUMENTS_SCHEMA)
    model = train_language_model(docs_df, min_count=min_count, head_size=head_size)
    assert model.shards > 4 and len(model.head.value.weights.keys) <= head_size
    assert (model.tail is not None) == (head_size == 100)

    reference = ReferenceKneserNeyModel(
        {text or "" for _, text, _ in CORPUS}, min_count
    )
    actual = {
        row["doc_id"]: row["perplexity"]
        for row in collect_dicts(evaluate_quality(docs_df, model))
    }
    assert actual == pytest.approx(
        {n: reference.perplexity(text) for n, text, _ in CORPUS}, rel=1e-5
    )


@pytest.mark.parametrize("head_size", [10**6, 0])
def test_hash_prefix_collisions_do_not_affect_unknown_word_perplexity(spark, head_size):
    def hash_prefixes(words: list[str]) -> np.ndarray:
        return Words.of([" ".join(words).encode()]).hashes() >> 40

    # Synthetic out-of-vocabulary words.
    oov_words = [f"junk{n}" for n in range(500_000)]
    collides = np.isin(hash_prefixes(oov_words), hash_prefixes(VOCABULARY))
    colliding_text, control_text = (
        " ".join(np.array(oov_words)[mask][:20]) for mask in (collides, ~collides)
    )
    training_text = prose(1, 20_000)
    model = train_language_model(
        table(spark, [(0, training_text, "en")], DOCUMENTS_SCHEMA), head_size=head_size
    )

    texts = [colliding_text, control_text, training_text]
    docs_df = table(
        spark, [(n, text, "en") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    actual = [
        row["perplexity"]
        for row in collect_dicts(evaluate_quality(docs_df, model).sort("doc_id"))
    ]
    assert actual[0] == actual[1]
    assert actual == pytest.approx(
        list(map(ReferenceKneserNeyModel({training_text}, 5).perplexity, texts)),
        rel=1e-5,
    )


def test_training_leaves_only_the_model_on_disk(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_SHARD_TEXT_BYTES", 60_000)
    scratch_root = Path(urlparse(create_scratch_folder(spark, "probe")).path).parent
    existing_paths = set(scratch_root.iterdir())
    texts_df = table(spark, CORPUS, DOCUMENTS_SCHEMA).select(
        to_utf8_bytes("text").alias("text")
    )
    model = kneser_ney.train(texts_df, 120_000, head_size=100)
    new_files = {
        file
        for path in set(scratch_root.iterdir()) - existing_paths
        for file in path.rglob("*.parquet")
    }
    assert new_files == {Path(urlparse(file).path) for file in model.tail.inputFiles()}


def test_dictionary_encoding_is_lossless_and_reduces_size():
    words = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 5_000))
    sizes = []
    for dictionary in (words[:0], words[1:-1:2], words):
        packed = ngrams._pack_words(words, dictionary)
        assert ngrams._unpack_words(packed, dictionary).tolist() == words.tolist()
        sizes.append(len(packed))
    assert sizes[1] < 0.6 * sizes[0] and sizes[2] < 0.1 * sizes[0]


@pytest.mark.parametrize("bound", [50, 2**63])
def test_sort_and_lookup_handle_dense_and_sparse_keys(bound):
    random_keys = np.random.default_rng(0).integers(-bound, bound, 300)
    keys = np.concatenate([random_keys, [-(2**63), 2**63 - 1, 0, 1]])
    for typed_keys in (keys, keys.view(np.uint64)):
        assert typed_keys[argsort_hashes(typed_keys)].tolist() == sorted(
            typed_keys.tolist()
        )
    for table_keys in map(np.unique, (keys[:0], keys[:1], keys[:40], keys[-40:])):
        found, weights = kneser_ney.WeightTable.of(table_keys, table_keys % 7 + 1).find(
            keys
        )
        assert found.tolist() == np.isin(keys, table_keys).tolist()
        assert weights.tolist() == np.where(found, keys % 7 + 1, 0).tolist()


def test_applies_perplexity_bounds_per_language(spark):
    docs_df = with_conflicting_columns(table(spark, CORPUS, DOCUMENTS_SCHEMA))
    rows = collect_dicts(evaluate_quality(docs_df, train_language_model(docs_df)))
    assert len(rows) == len(CORPUS)
    rejected = {row["doc_id"]: row for row in rows if not row["kept"]}
    assert rejected.keys() == {*range(300, 308), 500, 600, 601, 602}
    assert rejected[300]["perplexity"] < rejected[300]["lowest"]
    assert rejected[500]["perplexity"] > rejected[500]["highest"]
    assert list(rejected[600].values())[1:7] == [0, 0, 0, 0, 0, True]
    assert list(rejected[602].values())[1:7] == [10, 12, 2, 1, 9, True]


def test_sample_counts_match_sql_and_high_quality_documents_are_kept(spark, sample_dir):
    with duckdb.connect() as conn:
        view_ddl = f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        conn.execute(view_ddl).fetchall()
        query = files("junctionflow.llm").joinpath("text_counts.sql").read_text("utf-8")
        expected_counts = conn.sql(query).to_arrow_table()
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df.select(*expected_counts.column_names), expected_counts)

    labels_df = read_table(spark, sample_dir, "labels")
    rows = collect_dicts(
        verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id")
    )
    bad_keep_rate, good_keep_rate = (
        np.mean([row["kept"] for row in rows if row["quality"] == n]) for n in (0, 1)
    )
    assert good_keep_rate >= 0.95 and bad_keep_rate <= 0.7
