"""An interpolated trigram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is stored in additive form (after Heafield et al., 2012). An n-gram's weight is its log
gain over backing off, plus its own log backoff weight. A text's log probability is then the sum of
its n-gram weights, so the model can be partitioned arbitrarily and looked up in any order.

Weights are stored in arrays sorted by n-gram hash. The most frequent n-grams, up to a fixed limit,
are broadcast. The rest are sharded across the cluster, and lookups are shuffled to those shards.
Unigrams are handled like any other n-gram: a word's weight is its log gain over an unknown word.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.llm import ngrams
from junctionflow.llm.arrays import argsort_hashes, lengths_to_offsets, run_sums
from junctionflow.llm.runtime import (
    Batches,
    Store,
    chunk_batches,
    map_batches,
    chunk_slices,
    stored,
    working_tables,
)
from junctionflow.llm.words import Words

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SHARDS_PER_SUM = 16
_REQUEST_TEXT_BYTES = 4 * 2**20
# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
_CACHED_TEXT_BYTES = 2**18
_SHARD_BLOCK_SCHEMA = "shard long, size long, packed binary, owners binary"


class WeightTable(NamedTuple):
    """A lookup table of sorted unigram, bigram and trigram keys and their weights.

    Keys are uniformly distributed, so their range is split into buckets of `2**shift` values that
    average less than one key each. A lookup scans forward from its bucket's offset in `starts`.
    """

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        order = argsort_hashes(keys)
        keys = keys[order]
        deltas = (keys - keys[:1]).view(np.uint64)
        shift = max(
            1, int(deltas.max(initial=0)).bit_length() - len(keys).bit_length() - 1
        )
        starts = lengths_to_offsets(np.bincount((deltas >> shift).view(np.int64)))[:-1]
        return cls(keys, values[order], starts.astype(np.int32), shift)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a membership mask for `keys` and their weights, with 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        clipped = keys.clip(self.keys[0], self.keys[-1])
        buckets = (clipped - self.keys[0]).view(np.uint64)
        buckets >>= self.shift
        positions = self.starts.take(buckets.view(np.int64)).astype(np.int64)
        probed_keys = self.keys.take(positions)
        pending = np.flatnonzero(probed_keys < clipped)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            probed_keys[pending] = next_keys = self.keys.take(next_positions)
            pending = pending[next_keys < clipped[pending]]
        found = probed_keys == keys
        return found, np.multiply(self.values.take(positions), found, dtype=np.int64)


class Head(NamedTuple):
    """The broadcast part of the model: the `unknown` word weight and the most frequent n-grams."""

    unknown: int
    weights: WeightTable

    def score(self, words: Words) -> np.ndarray:
        """Return the sum of the head weights for each text."""
        trigrams, offsets = ngrams.extract_trigrams(words)
        gains = sum(
            self.weights.find(keys)[1] for keys in _ngram_keys_by_order(trigrams)
        )
        return self.unknown * np.diff(offsets) + run_sums(gains, offsets)


@dataclass(frozen=True)
class TrigramModel:
    """A broadcast `Head`, plus a sharded `tail` for any weights that do not fit in it.

    Weights are integers in millionths of a nat, so their sums are exact in any order.
    """

    head: Broadcast
    tail: DataFrame | None
    shards: int
    passes: int

    UNIT = 1e-6

    def tail_sums(self, texts: DataFrame) -> DataFrame:
        """Sum the tail weights of the n-grams in `text`, returning a `tail` total per `key`."""
        lookup = partial(
            _process_lookup_requests, shards=ceil(self.shards / _SHARDS_PER_SUM)
        )
        sums = []
        for turn in range(passes := self.passes):
            build_requests = partial(
                _build_lookup_requests,
                head=self.head,
                shards=self.shards,
                passes=passes,
                turn=turn,
            )
            pass_weights = self.tail.filter(F.col("shard") % passes == turn)
            blocks = pass_weights.union(
                map_batches(texts, build_requests, _SHARD_BLOCK_SCHEMA)
            ).repartition("shard")
            weights_first = blocks.sortWithinPartitions("shard", F.isnotnull("owners"))
            responses = map_batches(
                weights_first, lookup, _SHARD_BLOCK_SCHEMA
            ).repartition("shard")
            by_text = responses.sortWithinPartitions("shard")
            sums.append(
                stored(
                    map_batches(by_text, _sum_weights_by_text, "key long, tail long")
                )
            )
        return (
            reduce(DataFrame.union, sums)
            .groupBy("key")
            .agg(F.sum("tail").alias("tail"))
        )


def train(
    texts: DataFrame,
    text_bytes: int,
    min_count: int = 5,
    head_size: int = 500_000,
    passes: int = 2,
) -> TrigramModel:
    """Train a model on every n-gram in the binary `text` column, about `text_bytes` in total.

    N-grams seen fewer than `min_count` times contribute to all statistics and are then pruned, with
    their probability mass moving to the lower order. This also keeps a text from being scored on
    its own memorised n-grams. At most `head_size` n-grams of any order, 12 bytes each, are
    broadcast. Unigrams are never pruned.
    """
    spark = texts.sparkSession
    shards = ngrams.estimate_num_shards(text_bytes)
    with working_tables(spark) as store_weights:
        with working_tables(spark) as store_estimates:
            with working_tables(spark) as store_counts:
                counts = ngrams.count_ngrams(
                    texts, shards, min_count, passes, store_counts
                )
                unknown_weight, weights = _estimate_weights(counts, store_estimates)
            weights = store_weights(weights)

        threshold = ngrams.find_count_threshold(weights, head_size)
        frequent = (
            weights.filter(F.col("count") >= threshold)
            .select("key", "weight")
            .toArrow()
        )
        rare = weights.filter(F.col("count") < threshold).select("key", "weight")
        tail = (
            stored(
                map_batches(
                    rare, partial(_shard_weights, shards=shards), _SHARD_BLOCK_SCHEMA
                )
            )
            if threshold
            else None
        )
    head = Head(
        unknown_weight,
        WeightTable.of(frequent["key"].to_numpy(), frequent["weight"].to_numpy()),
    )
    # Lookup requests cover three orders and carry their text's key, so they are larger than counts.
    passes = min(3 * passes, shards)
    return TrigramModel(spark.sparkContext.broadcast(head), tail, shards, passes)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams per count."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _DEFAULT_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else _DEFAULT_DISCOUNTS


def _estimate_weights(counts: DataFrame, store: Store) -> tuple[int, DataFrame]:
    """Return the unknown-word weight and a DataFrame of `key`, `count` and `weight` per n-gram.

    Even a very common context has at most one row per non-rare word, so group sizes scale with the
    vocabulary rather than the corpus. The result depends only on tables written through `store`.
    """
    key, order = F.col("key"), F.col("order")
    counts_of_counts = (
        counts.filter(order < 0).groupBy(-order, key).sum("count").collect()
    )
    discounts = {
        n: estimate_discounts(
            {
                count: freq
                for ngram_order, count, freq in counts_of_counts
                if ngram_order == n
            }
        )
        for n in (2, 3)
    }
    unigrams, unknown_prob = _estimate_unigrams(counts.filter(order == 1))

    context_totals = unigrams.select(
        key.alias("context"), F.col("count").alias("total")
    )
    bigrams = counts.filter(order == 2).join(context_totals, "context")
    bigrams = store(
        _interpolate(
            _add_discounted_probabilities(bigrams, "left", discounts[2]), unigrams
        )
    )

    context_totals = bigrams.select(key.alias("context"), F.col("count").alias("total"))
    trigrams = counts.filter(order == 3).join(context_totals, "context")
    trigrams = store(
        _interpolate(
            _add_discounted_probabilities(trigrams, "count", discounts[3]), bigrams
        )
    )
    unigrams = store(unigrams.select("key", "count", "probability"))

    def to_weights(ngram_df: DataFrame, factor: Column) -> DataFrame:
        weight = F.rint(F.log(factor) / TrigramModel.UNIT).cast("int")
        return ngram_df.select("key", "count", weight.alias("weight"))

    def to_weights_with_backoff(
        ngram_df: DataFrame, gain: Column, higher_order: DataFrame
    ) -> DataFrame:
        backoffs = higher_order.groupBy(F.col("context").alias("key")).agg(
            F.min("backoff").alias("own")
        )
        return to_weights(
            ngram_df.join(backoffs, "key", "left"), gain * F.coalesce("own", F.lit(1.0))
        )

    weights = [
        to_weights_with_backoff(unigrams, F.col("probability") / unknown_prob, bigrams),
        to_weights_with_backoff(bigrams, F.col("gain"), trigrams),
        to_weights(trigrams, F.col("gain")),
    ]
    return round(np.log(unknown_prob) / TrigramModel.UNIT), reduce(
        DataFrame.union, weights
    )


def _estimate_unigrams(unigrams: DataFrame) -> tuple[DataFrame, float]:
    """Return the unigrams with their continuation `probability`, and the unknown-word probability.

    The discounted probability mass is spread uniformly over the seen words and one unknown word.
    """
    histogram = (
        unigrams.groupBy(F.least("left", F.lit(5)))
        .agg(F.count("*"), F.sum("left"))
        .collect()
    )
    discounts = estimate_discounts({left: size for left, size, _ in histogram})
    total = sum(subtotal for _, _, subtotal in histogram)
    total_discount = sum(
        size * discounts[min(left, 3) - 1] for left, size, _ in histogram
    )
    vocab_size = sum(size for _, size, _ in histogram) + 1
    unknown_prob = (total_discount / total if total else 1.0) / vocab_size
    probability = _apply_discount("left", discounts) / (total or 1) + unknown_prob
    return unigrams.withColumn("probability", probability), unknown_prob


def _apply_discount(count_column: str, discounts: tuple[float, ...]) -> Column:
    value = F.col(count_column)
    return value - F.when(value == 1, discounts[0]).when(
        value == 2, discounts[1]
    ).otherwise(discounts[2])


def _add_discounted_probabilities(
    ngram_df: DataFrame, count_column: str, discounts: tuple[float, ...]
) -> DataFrame:
    """Add each n-gram's discounted probability (`share`) and its context's `backoff` weight."""
    discounted = ngram_df.withColumn(
        "share", _apply_discount(count_column, discounts) / F.col("total")
    )
    backoff = 1 - F.sum("share").over(Window.partitionBy("context"))
    return discounted.select(
        "key", "context", "suffix", "count", "share", backoff.alias("backoff")
    )


def _interpolate(ngram_df: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's interpolated `probability` and its `gain` over backing off to its suffix."""
    suffix_probs = lower_order.select(
        F.col("key").alias("suffix"), F.col("probability").alias("lower")
    )
    joined = ngram_df.join(suffix_probs, "suffix")
    backoff_prob = F.col("backoff") * F.col("lower")
    probability = F.col("share") + backoff_prob
    joined = joined.withColumns(
        {"probability": probability, "gain": probability / backoff_prob}
    )
    return joined.select("key", "context", "count", "backoff", "probability", "gain")


def _ngram_keys_by_order(trigrams: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the keys of the unigram, bigram and trigram ending at each position."""
    first, middle, last = trigrams.T
    bigram_keys = ngrams.combine_keys(middle, last)
    return last, bigram_keys, ngrams.combine_keys(first, bigram_keys)


def _partition_keys(keys: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Return each shard with the indices of its keys, sorted by key."""
    order = argsort_hashes(keys)
    return [
        (shard, order[indices])
        for shard, indices in ngrams.indices_by_shard(
            ngrams.assign_shards(keys[order], shards)
        )
    ]


def _shard_blocks_to_batch(blocks: list[tuple]) -> pa.RecordBatch:
    types = {
        "shard": pa.int64(),
        "size": pa.int64(),
        "packed": pa.binary(),
        "owners": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(blocks, pa.struct(types)))


def _shard_weights(batches: Batches, shards: int) -> Batches:
    for batch in batches:
        yield _pack_by_shard(
            batch["key"].to_numpy(), batch["weight"].to_numpy(), shards
        )


def _pack_by_shard(keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    return _shard_blocks_to_batch(
        [
            (shard, len(indices), ngrams.pack(keys[indices], values[indices]), None)
            for shard, indices in _partition_keys(keys, shards)
        ]
    )


def _build_lookup_requests(
    batches: Batches, head: Broadcast, shards: int, passes: int, turn: int
) -> Batches:
    is_active_shard = np.arange(shards) % passes == turn

    def iter_missing_keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield this pass's keys that are missing from the head, with the text index of each."""
        for chunk in chunk_slices(texts, _CACHED_TEXT_BYTES):
            trigrams, offsets = ngrams.extract_trigrams(
                Words.of(texts[chunk].to_pylist())
            )
            row_indices = np.arange(chunk.start, chunk.stop, dtype=np.int32).repeat(
                np.diff(offsets)
            )
            for keys in _ngram_keys_by_order(trigrams):
                selected = np.flatnonzero(
                    is_active_shard.take(ngrams.assign_shards(keys, shards))
                )
                selected = selected[~head.value.weights.find(keys[selected])[0]]
                yield keys[selected], row_indices[selected]

    for batch in chunk_batches(batches, "text", _REQUEST_TEXT_BYTES):
        keys, text_indices = map(np.concatenate, zip(*iter_missing_keys(batch["text"])))
        text_keys, blocks = batch["key"].to_numpy(), []
        for shard, indices in _partition_keys(keys, shards):
            is_referenced = (
                np.bincount(text_indices[indices], minlength=len(text_keys)) > 0
            )
            shard_text_keys = text_keys[is_referenced]
            local_indices = (is_referenced.cumsum() - 1)[text_indices[indices]]
            blocks.append(
                (
                    shard,
                    len(indices),
                    ngrams.pack(keys[indices], local_indices),
                    shard_text_keys.tobytes(),
                )
            )
        yield _shard_blocks_to_batch(blocks)


def _process_lookup_requests(batches: Batches, shards: int) -> Batches:
    """Sum the weights found in this task's shards per text, and reshard the sums by text key."""
    empty = np.empty(0, np.int64)
    yield _pack_by_shard(
        *ngrams.sum_by_key(chain([(empty, empty)], _lookup_gains(batches))), shards
    )


def _lookup_gains(batches: Batches) -> Iterator[ngrams.KeyedCounts]:
    """Look up each shard's requests in its weights. Weight rows must precede request rows."""
    for rows in ngrams.rows_by_shard(batches):
        weight_blocks, weights = [], None
        for row in rows:
            keys, values = ngrams.unpack(row["packed"], row["size"])
            if row["owners"] is None:
                weight_blocks.append((keys, values))
            elif weight_blocks:
                weights = weights or WeightTable.of(
                    *map(np.concatenate, zip(*weight_blocks))
                )
                text_keys = np.frombuffer(row["owners"], np.int64)
                sums = np.zeros(len(text_keys), np.int64)
                np.add.at(sums, values, weights.find(keys)[1])
                yield text_keys[sums != 0], sums[sums != 0]


def _sum_weights_by_text(batches: Batches) -> Batches:
    for rows in ngrams.rows_by_shard(batches):
        keys, sums = ngrams.sum_by_key(
            ngrams.unpack(row["packed"], row["size"]) for row in rows
        )
        yield pa.record_batch({"key": keys, "tail": sums})
