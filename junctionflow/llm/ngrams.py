"""Hash word trigrams to 64-bit keys and count them across a corpus using sorted arrays.

A word's key is its full 64-bit hash, so the vocabulary grows with the corpus. A longer n-gram's
key is a hash of its first word and its suffix. Texts are separated by two boundary tokens.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from struct import Struct

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.llm.arrays import argsort_hashes, run_starts, mix64
from junctionflow.llm.runtime import (
    Batches,
    Store,
    chunk_batches,
    map_batches,
    working_tables,
)
from junctionflow.llm.words import Words

BOUNDARY = 0

_KEYS_PER_BLOCK = 2_000_000
_MAX_DICTIONARY_WORDS = 500_000
_DICTIONARY_SAMPLE_BYTES = 48_000_000
_SHARD_TEXT_BYTES = 8_000_000
_SHARDS_PER_TASK = 2
_SUFFIX_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS_HEADER = Struct("<3I")
_BLOCK_SCHEMA = "shard long, size long, packed binary, words binary"
_COUNTS_SCHEMA = "order long, key long, count long, left long, context long, suffix long, packed binary"

# (keys, counts, *extra arrays), each with one entry per key.
KeyedCounts = tuple[np.ndarray, ...]
# (shard ID, word keys, one row of `count` and `left` per word).
_WordSums = tuple[int, np.ndarray, np.ndarray]


def extract_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the three word keys ending at each word or boundary, and each text's row offset."""
    keys = np.insert(words.hashes().view(np.int64), words.offsets.repeat(2), BOUNDARY)
    return sliding_window_view(keys, 3), words.offsets + 2 * np.arange(
        len(words.offsets)
    )


def combine_keys(first_keys: np.ndarray, suffix_keys: np.ndarray) -> np.ndarray:
    """Combine first-word keys and suffix keys into n-gram keys."""
    combined = suffix_keys.view(np.uint64) * _SUFFIX_FACTOR + first_keys.view(np.uint64)
    # Add one so that all-boundary n-grams of different lengths do not all hash to zero.
    return mix64(combined + np.uint64(1)).view(np.int64)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of word keys to a single n-gram key."""
    return reduce(lambda suffix, first: combine_keys(first, suffix), ngrams.T[::-1])


def estimate_num_shards(text_bytes: int) -> int:
    """Estimate how many shards are needed for each shard's n-grams to fit in worker memory."""
    return max(1, ceil(text_bytes / _SHARD_TEXT_BYTES))


def count_ngrams(
    texts: DataFrame, shards: int, min_count: int, passes: int, store: Store
) -> DataFrame:
    """Count all n-grams in the binary `text` column.

    Returns rows of `order`, `key`, `count` and `left`, where `order` identifies the row type:

    3: a trigram that occurs at least `min_count` times.
    2: a bigram that occurs at least `min_count` times. `left` is its continuation count, the
       number of distinct words that precede it.
    1: a unigram. `count` is the sum of `left` over all bigrams that start with the word, and
       `left` is its own continuation count.
    -3, -2: partial counts of counts: how many trigrams have a `count` equal to `key`, or how many
       bigrams have a `left` equal to `key`.

    Bigram and trigram rows also include their `context` and `suffix` keys.

    Rare n-grams are pruned from the output but still contribute to all aggregates. Each of the
    `passes` scans the corpus and counts a subset of the shards, so more passes need less shuffle
    space. The result is materialized with `store`; all other tables are deleted before returning.
    """
    spark, passes = texts.sparkSession, min(passes, shards)
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(min(parallelism, shards), ceil(shards / passes / _SHARDS_PER_TASK))
    dictionary = spark.sparkContext.broadcast(_build_word_dictionary(texts, shards))

    def run_pass(pass_id: int) -> DataFrame:
        count = partial(
            _count_blocks, coded=dictionary, shards=shards, passes=passes, turn=pass_id
        )
        blocks = map_batches(texts, count, _BLOCK_SCHEMA)
        partition_id = F.pmod(F.floor(F.col("shard") / passes), F.lit(num_tasks)).cast(
            "int"
        )
        partitioned = blocks.repartitionById(
            num_tasks, partition_id
        ).sortWithinPartitions("shard")
        merge = partial(
            _merge_shards, coded=dictionary, shards=shards, min_count=min_count
        )
        return map_batches(partitioned, merge, _COUNTS_SCHEMA)

    results, word_sums = [], []
    with working_tables(spark) as store_sums:
        for pass_id in range(passes):
            # Most tasks emit the same words, so combine their partial sums before the next pass.
            with working_tables(spark) as store_pass:
                task_counts = store_pass(run_pass(pass_id))
                results.append(store(task_counts.filter("order != 1")))
                word_sums.append(
                    store_sums(_map_word_shards(task_counts, _combine_word_counts))
                )
        results.append(
            store(
                _map_word_shards(
                    reduce(DataFrame.union, word_sums), _emit_unigram_counts
                )
            )
        )
    return reduce(DataFrame.union, results).drop("packed")


def find_count_threshold(counts: DataFrame, size: int) -> int:
    """Return the lowest count threshold that keeps at most `size` n-grams, or 0 if all fit."""
    for count, n_rows in (
        counts.groupBy("count").agg(F.count("*")).sort(F.desc("count")).collect()
    ):
        size -= n_rows
        if size < 0:
            return count + 1
    return 0


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Partition keys into equal hash ranges, which keeps the deltas between sorted keys small."""
    return ((keys.view(np.uint64) >> 32) * shards >> 32).astype(
        np.min_scalar_type(shards)
    )


def indices_by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each shard ID with the indices at which it occurs, in ascending order."""
    order = np.argsort(shard, kind="stable")
    starts = run_starts(shard[order])
    return zip(shard[order[starts]].tolist(), np.split(order, starts[1:]))


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress sorted keys and small integers. Delta-encoding the keys yields many zero bytes."""
    matrix = np.column_stack([np.diff(keys, prepend=0), *values])
    return pa.compress(matrix.view(np.uint8).T.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, num_cols: int = 2) -> KeyedCounts:
    planes = np.frombuffer(pa.decompress(packed, 8 * num_cols * size, "zstd"), np.uint8)
    deltas, *values = (
        np.ascontiguousarray(planes.reshape(8 * num_cols, size).T).view(np.int64).T
    )
    return deltas.cumsum(), *map(np.copy, values)


def rows_by_shard(batches: Batches) -> Iterator[Iterator[dict]]:
    """Return one row iterator per shard. The batches must be sorted by `shard`."""
    rows = (
        row for batch in chunk_batches(batches, "packed") for row in batch.to_pylist()
    )
    return (group for _, group in groupby(rows, itemgetter("shard")))


def _build_word_dictionary(texts: DataFrame, shards: int) -> np.ndarray:
    """Return the sorted keys of the most frequent words in a sample, for dictionary encoding.

    These words are shuffled as dictionary indices to save space. All other words keep their full
    keys, so the dictionary does not affect the counts.
    """
    if shards == 1:
        return np.empty(0, np.int64)
    sample = texts.sample(
        min(1.0, _DICTIONARY_SAMPLE_BYTES / (shards * _SHARD_TEXT_BYTES)), seed=0
    )
    partial_counts = map_batches(sample, _count_words, "key long, count long")
    with working_tables(texts.sparkSession) as store:
        words = store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
        frequent = words.filter(
            F.col("count") >= find_count_threshold(words, _MAX_DICTIONARY_WORDS)
        )
        return np.sort(frequent.select("key").toArrow()["key"].to_numpy())


def _count_words(batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "text"):
        hashes = Words.of(batch["text"].to_pylist()).hashes().view(np.int64)
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["key", "count"]
        )


def _count_blocks(
    batches: Batches, coded: Broadcast, shards: int, passes: int, turn: int
) -> Batches:
    """Pre-aggregate a few million trigrams at a time and emit partial counts per shard.

    `coded` is the broadcast word dictionary, and `turn` is the index of the current pass.
    """
    in_pass = np.arange(shards) % passes == turn
    buffers, num_buffered = defaultdict(list), 0

    def flush_shard(shard: int) -> dict:
        ngrams = np.concatenate(buffers.pop(shard))
        order, starts = _sort_and_group_keys(hash_ngrams(ngrams))
        distinct = ngrams.take(order[starts], axis=0)
        counts = np.diff(starts, append=len(ngrams))
        return {"shard": shard, **_pack_trigrams(distinct, counts, coded.value)}

    def flush_buffers() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [flush_shard(shard) for shard in sorted(buffers)]
        )

    for batch in chunk_batches(batches, "text"):
        ngrams, _ = extract_trigrams(Words.of(batch["text"].to_pylist()))
        shard_ids = assign_shards(hash_ngrams(ngrams[:, 1:]), shards)
        pass_indices = np.flatnonzero(in_pass.take(shard_ids))
        for shard, indices in indices_by_shard(shard_ids[pass_indices]):
            buffers[shard].append(ngrams[pass_indices[indices]])
        if (num_buffered := num_buffered + len(pass_indices)) >= _KEYS_PER_BLOCK:
            yield flush_buffers()
            num_buffered = 0
    if buffers:
        yield flush_buffers()


def _pack_trigrams(trigrams: np.ndarray, counts: np.ndarray, coded: np.ndarray) -> dict:
    """Serialize trigrams and their counts, encoding each word as an index into the distinct keys."""
    order, starts = _sort_and_group_keys(word_keys := trigrams.ravel())
    words = word_keys[order[starts]]
    indices = np.empty_like(order)
    indices[order] = np.arange(len(words)).repeat(np.diff(starts, append=len(order)))
    first, middle, last = indices.reshape(trigrams.shape).T
    suffixes = last * len(words) + middle
    order = argsort_hashes(suffixes << 63 - (len(words) ** 2).bit_length())
    packed = pack(suffixes[order], first[order], counts[order])
    return {"size": len(trigrams), "packed": packed, "words": _pack_words(words, coded)}


def _pack_words(words: np.ndarray, coded: np.ndarray) -> bytes:
    """Serialize sorted word keys using the dictionary `coded`.

    The layout is a header of three sizes, the dictionary indices, then the remaining full keys.
    """
    indices = np.searchsorted(coded, words)
    in_dictionary = indices < len(coded)
    in_dictionary[in_dictionary] = coded[indices[in_dictionary]] == words[in_dictionary]
    codes = pack(indices[in_dictionary])
    literals = words[~in_dictionary]
    header = _WORDS_HEADER.pack(len(words) - len(literals), len(literals), len(codes))
    return header + codes + pack(literals)


def _unpack_words(packed: bytes, coded: np.ndarray) -> np.ndarray:
    code_count, literal_count, code_bytes = _WORDS_HEADER.unpack_from(packed)
    payload = packed[_WORDS_HEADER.size :]
    (indices,) = unpack(payload[:code_bytes], code_count, 1)
    (literals,) = unpack(payload[code_bytes:], literal_count, 1)
    return np.sort(np.concatenate([coded[indices], literals]), kind="stable")


def _unpack_trigrams(row: dict, coded: np.ndarray) -> KeyedCounts:
    """Deserialize a block into trigram keys, counts and word keys."""
    words = _unpack_words(row["words"], coded)
    suffixes, first, counts = unpack(row["packed"], row["size"], 3)
    last, middle = np.divmod(suffixes, len(words))
    trigrams = words[np.column_stack([first, middle, last])]
    return hash_ngrams(trigrams), counts, trigrams


def _merge_shards(
    batches: Batches, coded: Broadcast, shards: int, min_count: int
) -> Batches:
    """Emit final bigram and trigram counts, then packed partial sums for each word shard."""
    word_sums = []
    for rows in rows_by_shard(batches):
        parts = (_unpack_trigrams(row, coded.value) for row in rows)
        count_batches, sums = _finalize_shard(*sum_by_key(parts), min_count)
        yield from count_batches
        word_sums += sums
    if word_sums:
        words, sums = sum_by_key(word_sums)
        groups = indices_by_shard(assign_shards(words, shards))
        yield _build_word_batch(
            (shard, words[indices], sums[indices]) for shard, indices in groups
        )


def _finalize_shard(
    keys: np.ndarray, counts: np.ndarray, trigrams: np.ndarray, min_count: int
) -> tuple[list[pa.RecordBatch], list[KeyedCounts]]:
    """Return a shard's output batches and its partial sums of the unigram `count` and `left`."""
    order, starts = _sort_and_group_keys(hash_ngrams(trigrams[:, 1:]))
    bigrams = trigrams[order[starts], 1:]
    bigram_counts = np.add.reduceat(counts[order], starts)
    left = np.diff(starts, append=len(keys))

    def hash_context_and_suffix(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hash_ngrams(ngrams[:, :-1]), hash_ngrams(ngrams[:, 1:])

    mask = counts >= min_count
    batches = [
        _build_counts_batch(
            3, keys[mask], counts[mask], 0, *hash_context_and_suffix(trigrams[mask])
        )
    ]
    mask = bigram_counts >= min_count
    batches.append(
        _build_counts_batch(
            2,
            hash_ngrams(bigrams[mask]),
            bigram_counts[mask],
            left[mask],
            *hash_context_and_suffix(bigrams[mask]),
        )
    )
    for n, adjusted in ((3, counts), (2, left)):
        batches.append(
            _build_counts_batch(
                -n, np.arange(5), np.bincount(adjusted[adjusted < 5], minlength=5)
            )
        )

    first_words, left_sums = sum_by_key([(bigrams[:, 0], left)])
    last_words, left_counts = np.unique(bigrams[:, 1], return_counts=True)
    return batches, [
        (first_words, np.outer(left_sums, [1, 0])),
        (last_words, np.outer(left_counts, [0, 1])),
    ]


def _build_word_batch(shards: Iterable[_WordSums]) -> pa.RecordBatch:
    parts = [(shard, len(words), pack(words, *sums.T)) for shard, words, sums in shards]
    shard_ids, sizes, packed = zip(*parts)
    return _build_counts_batch(1, shard_ids, sizes).set_column(
        6, "packed", pa.array(packed)
    )


def _map_word_shards(
    counts: DataFrame, func: Callable[[Batches], Batches]
) -> DataFrame:
    blocks = counts.filter("order = 1").selectExpr(
        "key AS shard", "count AS size", "packed"
    )
    partitioned = blocks.repartition("shard").sortWithinPartitions("shard")
    return map_batches(partitioned, func, _COUNTS_SCHEMA)


def _sum_word_counts(batches: Batches) -> Iterator[_WordSums]:
    for rows in rows_by_shard(batches):
        first = next(rows)
        parts = (unpack(row["packed"], row["size"], 3) for row in chain([first], rows))
        yield first["shard"], *sum_by_key(
            (keys, np.column_stack(values)) for keys, *values in parts
        )


def _combine_word_counts(batches: Batches) -> Batches:
    for shard in _sum_word_counts(batches):
        yield _build_word_batch([shard])


def _emit_unigram_counts(batches: Batches) -> Batches:
    for _, words, sums in _sum_word_counts(batches):
        yield _build_counts_batch(1, words, *sums.T)


def sum_by_key(parts: Iterable[KeyedCounts]) -> KeyedCounts:
    """Sum counts by key incrementally, so memory scales with distinct keys even under skew."""

    def merge_buffer(buffer: list[KeyedCounts]) -> KeyedCounts:
        columns = list(zip(*buffer))
        buffer.clear()
        # Concatenate one column at a time to avoid holding two full copies of the data.
        keys, counts, *extras = [
            np.concatenate(columns.pop(0)) for _ in range(len(columns))
        ]
        order, starts = _sort_and_group_keys(keys)
        unique_indices = order[starts]
        keys = keys[unique_indices]
        counts = np.add.reduceat(counts.take(order, axis=0), starts)
        return keys, counts, *[column.take(unique_indices, axis=0) for column in extras]

    buffer, num_pending = [], 0
    for part in parts:
        buffer.append(part)
        num_pending += len(part[0])
        if num_pending >= _KEYS_PER_BLOCK:
            buffer, num_pending = [merge_buffer(buffer)], 0
    return merge_buffer(buffer)


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start of each run of equal sorted keys."""
    order = argsort_hashes(keys)
    return order, run_starts(keys[order])


def _build_counts_batch(
    order: int,
    keys: np.ndarray,
    counts: np.ndarray,
    left: np.ndarray | int = 0,
    context: np.ndarray | int = 0,
    suffix: np.ndarray | int = 0,
) -> pa.RecordBatch:
    columns = np.broadcast_arrays(order, keys, counts, left, context, suffix)
    names = ["order", "key", "count", "left", "context", "suffix", "packed"]
    return pa.record_batch(
        [*map(np.copy, columns), pa.nulls(len(keys), pa.binary())], names
    )
