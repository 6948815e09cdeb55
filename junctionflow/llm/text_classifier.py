"""A recurrent text classifier that takes the maximum score over overlapping windows.

Each word is represented both as a whole word and as character n-grams. Both have a learned hashed
embedding and a naive Bayes log-count ratio, called "evidence" here (following Wang and Manning,
"Baselines and Bigrams", 2012), which makes a few hundred labels sufficient. Training uses
out-of-fold evidence to avoid label leakage, so the network learns how to weight it on unseen texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from junctionflow.llm import recurrent
from junctionflow.llm.arrays import expand_runs, lengths_to_offsets, mix64
from junctionflow.llm.words import Words

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_GRAM_BYTES = (4, 6, 8)
_EVIDENCE_BITS, _EMBEDDING_BITS = 21, 16
_EMBEDDING, _EVIDENCE = 4, 3
# Marks which input features (evidence, then embeddings) come from character n-grams.
_IS_SPELLING = np.repeat(
    [False, True, False, True], [1, _EVIDENCE - 1, _EMBEDDING, _EMBEDDING]
)
_WORD_DROPOUT = 0.25
_SMOOTHING = 8
_FOLDS = 5
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 512, 30_000


@dataclass(frozen=True)
class Hyperparameters:
    """Network size, window length and stride (in words), and training schedule."""

    window: int = 96
    stride: int = 72
    hidden: int = 8
    rounds: int = 3
    steps_per_round: int = 80
    batch: int = 128
    rate: float = 0.03
    embedding_rate: float = 0.3

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("a stride longer than the window would leave words unread")


class CharNgrams(NamedTuple):
    """Hashed character n-grams for a batch of words. Word i spans `offsets[i]:offsets[i + 1]`."""

    buckets: np.ndarray
    offsets: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        totals = np.add.reduceat(values, self.offsets[:-1], axis=-1)
        return totals / np.diff(self.offsets).astype(np.float32)


class TokenizedTexts(NamedTuple):
    """Texts encoded as sequences of token ids that index a shared vocabulary."""

    tokens: np.ndarray
    vocabulary: Words
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Self:
        lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
        words = Words.of([text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased])
        encoded = pa.array(words.hashes()).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[tokens] = np.arange(len(tokens))
        vocabulary = words._replace(
            starts=words.starts[positions], lengths=words.lengths[positions]
        )
        return cls(
            tokens, vocabulary, _hashes_to_buckets(encoded.dictionary.to_numpy())
        )

    def grams(self, word_ids: np.ndarray) -> CharNgrams:
        """Return the n-grams of space-padded words. A word shorter than n yields one n-gram."""
        starts = self.vocabulary.starts[word_ids] - 1
        lengths = self.vocabulary.lengths[word_ids] + 2
        sizes = np.minimum(lengths[:, None], _GRAM_BYTES)
        counts = lengths[:, None] - sizes + 1
        run_ids, positions = expand_runs(counts.ravel())
        ngrams = self.vocabulary.read(
            starts[run_ids // len(_GRAM_BYTES)] + positions, sizes.ravel()[run_ids]
        )
        return CharNgrams(
            _hashes_to_buckets(mix64(ngrams)), lengths_to_offsets(counts.sum(axis=1))
        )

    def lots(self) -> Iterator[tuple[np.ndarray, CharNgrams]]:
        """Yield the vocabulary's word ids and their n-grams in batches of bounded size."""
        for start in range(0, len(self.buckets), _WORDS_AT_ONCE):
            word_ids = np.arange(start, min(start + _WORDS_AT_ONCE, len(self.buckets)))
            yield word_ids, self.grams(word_ids)


class Windows(NamedTuple):
    """Sliding token windows that cover each text, with the last one aligned to the text's end."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def over(cls, tokenized: TokenizedTexts, design: Hyperparameters) -> Self:
        offsets = tokenized.vocabulary.offsets
        lengths = tokenized.vocabulary.counts()
        last_start = (lengths - design.window).clip(min=0)
        text_ids, positions = expand_runs(
            -(-last_start // design.stride) + (lengths > 0)
        )
        starts = offsets[text_ids] + np.minimum(
            positions * design.stride, last_start[text_ids]
        )
        return cls(text_ids, starts, offsets[text_ids + 1])

    def cut(
        self, tokenized: TokenizedTexts, window_ids: np.ndarray | slice, length: int
    ) -> tuple:
        """Return the selected windows' tokens, shaped (time, window), and a non-padding mask."""
        positions = self.starts[window_ids] + np.arange(length)[:, None]
        return (
            tokenized.tokens[positions.clip(max=self.ends[window_ids] - 1)],
            positions < self.ends[window_ids],
        )


@dataclass
class Classifier:
    """A trained model with a fixed size of 18 MB. Table 0 is for words, table 1 for n-grams."""

    design: Hyperparameters
    net: recurrent.Parameters
    embeddings: np.ndarray
    evidence: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        tokenized = TokenizedTexts.of(texts)
        scores = np.zeros(len(texts))
        if not len(tokenized.tokens):
            return scores
        vectors = np.concatenate(
            [
                np.hstack(
                    [
                        _compute_evidence_features(self.evidence, tokenized, *batch),
                        self.embed(tokenized, *batch),
                    ]
                )
                for batch in tokenized.lots()
            ]
        )
        windows = Windows.over(tokenized, self.design)
        for start in range(0, len(windows.text), _WINDOWS_AT_ONCE):
            window_ids = slice(start, start + _WINDOWS_AT_ONCE)
            tokens, mask = windows.cut(tokenized, window_ids, self.design.window)
            logits = self.read(vectors.take(tokens, axis=0), mask).logits
            np.maximum.at(
                scores,
                windows.text[window_ids],
                recurrent.sigmoid(logits.astype(float)),
            )
        return scores

    def shift_odds(self, log_ratio: float) -> None:
        """Multiply the predicted odds by `exp(log_ratio)`."""
        self.net["bias"] += log_ratio

    def embed(
        self, tokenized: TokenizedTexts, word_ids: np.ndarray, ngrams: CharNgrams
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean embedding of its n-grams."""
        word_embeddings = self.embeddings[0].take(
            _embedding_indices(tokenized.buckets[word_ids]), axis=1
        )
        ngram_embeddings = ngrams.mean(
            self.embeddings[1].take(_embedding_indices(ngrams.buckets), axis=1)
        )
        return np.vstack([word_embeddings, ngram_embeddings]).T

    def read(self, vectors: np.ndarray, mask: np.ndarray, learning: bool = False):
        """Run a forward pass over word vectors of shape (time, window, feature)."""
        vectors[~mask] = 0
        return recurrent.forward(self.net, vectors.mT, mask, learning)


def fit(
    texts: list[bytes], labels: np.ndarray, design: Hyperparameters, seed: int = 0
) -> Classifier:
    """Train on texts labelled 0 or 1 using multiple-instance learning.

    Labels apply to whole texts and do not identify the relevant window. Each round therefore trains
    on every text's highest-scoring window. The first round ranks windows by evidence.
    """
    return _Trainer(texts, labels, design, seed).run()


class _Trainer:
    def __init__(
        self, texts: list[bytes], labels: np.ndarray, design: Hyperparameters, seed: int
    ):
        self.design = design
        self.labels = labels
        self.random = np.random.default_rng(seed)
        self.reading = TokenizedTexts.of(texts)
        self.windows = Windows.over(self.reading, design)
        self.folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS

        counts = self._texts_per_word()
        self.held_out_evidence = np.zeros(
            (_FOLDS, counts.shape[-1], _EVIDENCE), np.float32
        )
        self.lots = list(self.reading.lots())
        for fold in range(_FOLDS):
            evidence = self._evidence(counts.sum(axis=0) - counts[fold])
            for word_ids, ngrams in self.lots:
                self.held_out_evidence[fold, word_ids] = _compute_evidence_features(
                    evidence, self.reading, word_ids, ngrams
                )

        net = recurrent.init_parameters(
            _EVIDENCE + 2 * _EMBEDDING, design.hidden, self.random
        )
        net["bias"] += np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        embeddings = np.zeros((2, _EMBEDDING, 2**_EMBEDDING_BITS), np.float32)
        self.model = Classifier(
            design, net, embeddings, self._evidence(counts.sum(axis=0))
        )

    def run(self) -> Classifier:
        if not len(self.windows.text):
            self.model.shift_odds(-np.inf)
            return self.model
        optimizer = recurrent.Adam(self.model.net)
        total_steps = self.design.rounds * self.design.steps_per_round
        for step in range(total_steps):
            if step % self.design.steps_per_round == 0:
                top_windows = self._witnesses(by_network=step > 0)
            window_ids = self.random.choice(top_windows, self.design.batch)
            self._learn(
                window_ids, optimizer, pace=min(1, 2 * (1 - step / total_steps))
            )
        return self.model

    def _texts_per_word(self) -> np.ndarray:
        """Compute each word's document frequency by fold and label."""
        vocab_size = len(self.reading.buckets)
        counts = np.zeros((_FOLDS, 2, vocab_size), np.int32)
        offsets = self.reading.vocabulary.offsets
        for fold, label, start, end in zip(
            self.folds, self.labels, offsets, offsets[1:]
        ):
            counts[fold, label, self.reading.tokens[start:end]] += 1
        return counts

    def _evidence(self, counts: np.ndarray) -> np.ndarray:
        """Compute each bucket's smoothed log odds of label 1, relative to the prior."""
        positive_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
        evidence = np.zeros((2, 2**_EVIDENCE_BITS), np.float32)
        for class_counts, prior, sign in (
            (counts[0], 1 - positive_rate, -1),
            (counts[1], positive_rate, 1),
        ):
            weighted = (class_counts / prior).astype(np.float32)
            totals = np.full_like(evidence, _SMOOTHING)
            np.add.at(totals[0], self.reading.buckets, weighted)
            for word_ids, ngrams in self.lots:
                np.add.at(
                    totals[1],
                    ngrams.buckets,
                    weighted[word_ids].repeat(np.diff(ngrams.offsets)),
                )
            evidence += sign * np.log(totals)
        return evidence

    def _witnesses(self, by_network: bool) -> np.ndarray:
        """Return the index of each text's highest-scoring window for label 1."""
        embedded = np.concatenate(
            [self.model.embed(self.reading, *batch) for batch in self.lots]
        )
        scores = np.empty(len(self.windows.text))
        for start in range(0, len(scores), _WINDOWS_AT_ONCE):
            window_ids = slice(start, start + _WINDOWS_AT_ONCE)
            tokens, mask, evidence = self._cut(window_ids)
            if by_network:
                vectors = np.dstack([evidence, embedded.take(tokens, axis=0)])
                scores[window_ids] = self.model.read(vectors, mask).logits
            else:
                scores[window_ids] = (np.exp(2 * evidence.sum(axis=2)) * mask).sum(
                    axis=0
                )
        order = np.lexsort([-scores, self.windows.text])
        return order[np.unique(self.windows.text, return_index=True)[1]]

    def _cut(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, ...]:
        tokens, mask = self.windows.cut(self.reading, window_ids, self.design.window)
        return (
            tokens,
            mask,
            self.held_out_evidence[self.folds[self.windows.text[window_ids]], tokens],
        )

    def _learn(
        self, window_ids: np.ndarray, optimizer: recurrent.Adam, pace: float
    ) -> None:
        """Run one gradient descent step on the selected windows' cross-entropy loss."""
        tokens, mask, evidence = self._cut(window_ids)
        word_ids, inverse = np.unique(tokens, return_inverse=True)
        ngrams = self.reading.grams(word_ids)
        embedded = self.model.embed(self.reading, word_ids, ngrams)[inverse]
        # Keep only the n-gram features in some windows to simulate out-of-vocabulary words.
        keep_mask = (
            self.random.random((len(window_ids), 1)) > _WORD_DROPOUT
        ) | _IS_SPELLING
        trace = self.model.read(
            np.dstack([evidence, embedded]) * keep_mask, mask, learning=True
        )

        errors = (
            recurrent.sigmoid(trace.logits) - self.labels[self.windows.text[window_ids]]
        )
        logit_grads = (errors / len(window_ids)).astype(np.float32)
        param_grads, input_grads = recurrent.backward(
            self.model.net, trace, logit_grads
        )
        optimizer.step(param_grads, pace * self.design.rate)

        word_rows, ngram_rows = map(
            _embedding_indices, (self.reading.buckets[word_ids], ngrams.buckets)
        )
        ngrams_per_word = np.diff(ngrams.offsets)
        for feature, token_grads in enumerate(
            (input_grads * keep_mask.T).swapaxes(0, 1)[_EVIDENCE:]
        ):
            table, column = divmod(feature, _EMBEDDING)
            embedding_grads = np.bincount(
                inverse[mask], token_grads[mask], len(word_ids)
            )
            if table:
                embedding_grads = (embedding_grads / ngrams_per_word).repeat(
                    ngrams_per_word
                )
            update = (-pace * self.design.embedding_rate * embedding_grads).astype(
                np.float32
            )
            np.add.at(
                self.model.embeddings[table, column],
                ngram_rows if table else word_rows,
                update,
            )


def _compute_evidence_features(
    evidence: np.ndarray,
    tokenized: TokenizedTexts,
    word_ids: np.ndarray,
    ngrams: CharNgrams,
) -> np.ndarray:
    """Return each word's evidence along with the maximum and mean evidence of its n-grams."""
    ngram_evidence = evidence[1].take(ngrams.buckets)
    max_evidence = np.maximum.reduceat(ngram_evidence, ngrams.offsets[:-1])
    return (
        np.column_stack(
            [
                evidence[0][tokenized.buckets[word_ids]],
                max_evidence,
                ngrams.mean(ngram_evidence),
            ]
        )
        / 2
    )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _EVIDENCE_BITS)).astype(np.int32)


def _embedding_indices(buckets: np.ndarray) -> np.ndarray:
    return buckets >> (_EVIDENCE_BITS - _EMBEDDING_BITS)
