"""Quality filtering with count-based heuristics and per-language n-gram perplexity bounds.

The model is trained on the corpus itself. Perplexity far above a language's typical range indicates
outliers such as gibberish or noise. Perplexity far below it indicates boilerplate or heavily
templated text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.distributed.joins import salted_join
from junctionflow.llm import kneser_ney
from junctionflow.llm.arrays import argsort_hashes, run_sums, mix64
from junctionflow.llm.joins import broadcast_if_small
from junctionflow.llm.kneser_ney import TrigramModel
from junctionflow.llm.runtime import map_texts, stored, to_utf8_bytes
from junctionflow.llm.words import WHITE_SPACE, Words

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    min_words, max_repeat_percent: the base rules, limiting the word count and the percentage of
        words in repeated trigrams.
    below, above: how many interquartile ranges (IQRs) the log perplexity may fall below the
        language's first quartile or above its third.
    min_spread: the minimum IQR, in nats, which prevents overly narrow bounds on a uniform corpus.
    min_texts: the minimum number of distinct texts passing the base rules that a language needs
        for perplexity bounds to apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    below: float = 3.0
    above: float = 2.5
    min_spread: float = 0.2
    min_texts: int = 10


def train_language_model(
    docs: DataFrame, text_column: str = "text", **kwargs
) -> TrigramModel:
    """Train a trigram model on deduplicated texts, so good text is not penalized for duplicates.

    `kwargs` are passed to `kneser_ney.train`. Only texts that have duplicates are shuffled.
    """
    texts = docs.select(to_utf8_bytes(text_column).alias("text")).withColumn(
        "content", F.xxhash64("text")
    )
    aggregations = F.count("*").alias("copies"), F.max(F.length("text")).alias("bytes")
    content_stats = stored(texts.groupBy("content").agg(*aggregations))
    dup_hashes = broadcast_if_small(
        content_stats.filter("copies > 1").select("content"), F.lit(8)
    )
    deduped = stored(texts.join(dup_hashes, "content", "left_semi").distinct())
    distinct = (
        texts.join(dup_hashes, "content", "left_anti")
        .unionByName(deduped)
        .select("text")
    )
    return kneser_ney.train(
        distinct, content_stats.agg(F.sum("bytes")).first()[0] or 0, **kwargs
    )


def evaluate_quality(
    docs: DataFrame,
    model: TrigramModel,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's ID, counts, `base_failed` and `kept` flags, and `perplexity` with bounds.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`. A text is
    kept if it passes the base rules and its perplexity is between `lowest` and `highest`,
    inclusive. For a language without bounds, both are null and the perplexity check is skipped.

    Null text has no words and therefore fails. A null language is treated as a separate language.
    Duplicate rows are preserved, and other columns are ignored.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = _compute_metrics(
        docs, model, id_column, text_column, language_column
    ).withColumn("base_failed", (F.col("n_words") < rules.min_words) | too_repetitive)
    with_bounds = salted_join(
        metrics, _compute_perplexity_bounds(metrics, rules), ["language"], "key", "left"
    )
    in_bounds = F.coalesce(
        F.col("surprise").between(F.col("low"), F.col("high")), F.lit(True)
    )
    return with_bounds.select(
        F.col("id").alias(id_column),
        *_COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & in_bounds).alias("kept"),
        F.exp("surprise").alias("perplexity"),
        F.exp("low").alias("lowest"),
        F.exp("high").alias("highest"),
    )


def _compute_metrics(
    docs: DataFrame,
    model: TrigramModel,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    """Compute each row's counts and log perplexity (the `surprise` column)."""
    keyed_docs = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("key"),
        F.xxhash64(text_column).alias("content"),
        F.xxhash64(language_column).alias("language"),
    )
    schema = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "weight"))
    stats = map_texts(
        docs.sparkSession, partial(_compute_text_stats, head=model.head), "text", schema
    )
    metrics = keyed_docs.withColumn("figures", stats)
    metrics = stored(metrics.select("id", "key", "content", "language", "figures.*"))

    if model.tail is not None:
        tail_sums = model.tail_sums(
            keyed_docs.select("key", to_utf8_bytes("text").alias("text"))
        )
        key_counts = metrics.groupBy("key").agg(F.count("*").alias("repeats"))
        row_tails = tail_sums.join(key_counts, "key").selectExpr(
            "key", "tail div repeats AS tail"
        )
        total_weight = F.col("weight") + F.coalesce("tail", F.lit(0))
        metrics = stored(
            metrics.join(row_tails, "key", "left").withColumn("weight", total_weight)
        )
    # The two boundary tokens that end a text are scored like words.
    return metrics.withColumn(
        "surprise", -model.UNIT * F.col("weight") / (F.col("n_words") + 2)
    )


def _compute_perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the `low` and `high` log perplexity bounds for each language.

    Quartiles come from a fine-grained histogram of all distinct texts that pass the base rules.
    """
    bucket = F.rint(F.col("surprise") * _BINS_PER_NAT) / _BINS_PER_NAT
    texts = metrics.filter("NOT base_failed").select(
        "language", "content", bucket.alias("level")
    )
    histogram = texts.distinct().groupBy("language", "level").count()
    quartiles = histogram.groupBy("language").agg(
        F.percentile("level", [0.25, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("texts"),
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    iqr = F.greatest(q3 - q1, F.lit(rules.min_spread))
    return quartiles.filter(F.col("texts") >= rules.min_texts).select(
        "language",
        (q1 - rules.below * iqr).alias("low"),
        (q3 + rules.above * iqr).alias("high"),
    )


def _compute_text_stats(texts: list[bytes], head: Broadcast) -> pa.Array:
    words = Words.of(texts)
    stats = [
        words.counts(),
        [
            len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        head.value.score(words),
    ]
    return pa.StructArray.from_arrays(stats, [*_COUNT_COLUMNS, "weight"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    hashes = words.hashes()
    text_ids = np.repeat(
        np.arange(len(words.counts()), dtype=np.uint64), words.counts()
    )
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = (
        mix64(mix64(text_ids[:-2] + hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )[starts]
    order = argsort_hashes(trigram_hashes)
    duplicates = np.flatnonzero(np.diff(trigram_hashes[order]) == 0)
    covered = np.zeros(len(hashes), bool)
    covered[
        starts[order[np.concatenate([duplicates, duplicates + 1])], None] + np.arange(3)
    ] = True
    return run_sums(covered, words.offsets)
