"""Tests for the recurrent toxicity classifier: gradients, sliding windows and held-out accuracy."""

import random

import numpy as np
import pytest

from junctionflow.llm import recurrent, toxicity
from junctionflow.llm.queries import read_table, toxicity_scores
from junctionflow.llm.text_classifier import Hyperparameters, TokenizedTexts, Windows
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import collect_dicts, collect_tuples

# Synthetic insults used as test data.
TOXIC_WORDS = ["zorblat", "zorblax", "zorblum", "zorblik", "zorblesh"]
SMALL_MODEL_CONFIG = Hyperparameters(window=32, stride=24, steps_per_round=40)
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 40).split()
    for insult in rng.choices(TOXIC_WORDS, k=4):
        words.insert(rng.randrange(40), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [(n, prose(n, 10 + n) if n % 5 else make_toxic_text(n)) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [(None, 1), (7, None), (8, 3), (900, 1), (901, 1), (0, 1)]
    docs = table(spark, [*docs, docs[0], (900, None), (None, "no id")])
    return with_conflicting_columns(docs), with_conflicting_columns(
        table(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train_toxicity(*labelled, design=SMALL_MODEL_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = {
        k: v.astype(float) for k, v in recurrent.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    weights = np.array([0.7, -1.3])
    mask = np.arange(5)[:, None] < [5, 3]
    trace = recurrent.forward(params, inputs, mask, learning=True)
    param_grads, input_grads = recurrent.backward(params, trace, weights)
    for values, gradient in [
        (inputs, input_grads),
        *[(params[k], param_grads[k]) for k in params],
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = (
                recurrent.forward(params, inputs, mask).logits - trace.logits
            ) @ weights
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(delta / 1e-7, abs=1e-5)


def test_windows_overlap_and_cover_each_text():
    tokenized = TokenizedTexts.of([prose(n, n).encode() for n in (0, 1, 32, 33, 100)])
    windows = Windows.over(tokenized, SMALL_MODEL_CONFIG)
    starts = windows.starts - tokenized.vocabulary.offsets[windows.text]
    assert windows.text.tolist() == [1, 2, 3, 3, 4, 4, 4, 4]
    assert starts.tolist() == [0, 0, 0, 1, 0, 24, 48, 68]


def test_detects_toxic_passages_at_any_position_and_with_unseen_spellings(model):
    clean_text = prose(1000, 30_000)
    respelt = make_toxic_text(1001).replace("zorbl", "ZORBLoo")
    texts = [
        f"{clean_text} {make_toxic_text(1002)}",
        f"{clean_text} {make_toxic_text(1003)} {clean_text}",
        respelt,
        clean_text,
    ]
    scores = model.scores([text.encode() for text in texts])
    assert (scores >= 0.3).tolist() == [True, True, True, False]
    assert model.scores([respelt.encode()])[0] == pytest.approx(scores[2], abs=1e-5)


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ba de"),
        (4, "ba de"),
        (None, make_toxic_text(1004)),
    ]
    docs_df = with_conflicting_columns(table(spark, [*rows, (5, "x" * 500_000)]))
    scores = dict(
        collect_tuples(
            toxicity.score_toxicity(docs_df, model).select("doc_id", "score")
        )
    )
    assert (
        scores[1] == scores[2] == scores[3] == 0 < scores[4] < 0.3 < scores[None] <= 1
    )
    clean_rows = collect_dicts(toxicity.drop_toxic(docs_df, model, 0.3))
    assert sorted(row["doc_id"] for row in clean_rows) == [1, 2, 3, 4, 4, 5]
    assert (
        list(clean_rows[0]) == docs_df.columns and clean_rows[0]["score"] == "my score"
    )


def test_training_sample_respects_document_and_byte_limits(labelled, monkeypatch):
    samples, original_fit = [], toxicity.fit
    monkeypatch.setattr(
        toxicity, "fit", lambda *args: samples.append(args[0]) or original_fit(*args)
    )
    zero_rounds_config = Hyperparameters(rounds=0)
    toxicity.train_toxicity(*labelled, max_documents=20, design=zero_rounds_config)
    toxicity.train_toxicity(*labelled, max_bytes=9000, design=zero_rounds_config)
    assert 15 <= len(samples[0]) <= 20
    assert 7000 <= sum(map(len, samples[1])) <= 9000


def test_model_trained_without_labels_scores_zero(spark, labelled):
    model = toxicity.train_toxicity(labelled[0], table(spark, [], LABELS_SCHEMA))
    assert model.scores([make_toxic_text(1).encode()]).tolist() == [0]


def test_held_out_sample_meets_auc_and_accuracy_thresholds(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).filter("held_out")
    rows = collect_dicts(
        scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    clean_scores, toxic_scores = (
        [row["score"] for row in rows if row["toxic"] == label] for label in (0, 1)
    )
    assert np.mean(np.subtract.outer(toxic_scores, clean_scores) > 0) >= 0.9
    assert np.mean([row["predicted"] == row["toxic"] for row in rows]) >= 0.92
