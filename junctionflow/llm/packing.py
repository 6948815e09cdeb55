"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimize the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006). This keeps many different gap sizes available, so later pieces tend to find an exact fit.

Texts are tokenized once. The packing step shuffles only the lengths of pieces shorter than a full
sequence, into shards of bounded size that share the same length distribution.
"""

from collections.abc import Iterable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.llm.runtime import (
    Batches,
    chunk_batches,
    map_batches,
    map_groups,
    stored,
    to_utf8_bytes,
)
from junctionflow.llm.tokens import ID_BYTES, encoder_for, pack_ids
from junctionflow.sources.files import Location

_PLACEMENT_SCHEMA = "serial long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    shard_pieces: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's tokens, followed by `end_id`, into sequences of up to `capacity` tokens.

    Only documents that exceed `capacity` are split. The first piece may be shorter, and the rest
    are full length. Returns one row per piece with the document ID, `piece` (zero-based), `start`
    in the document, `length`, `ids` (little-endian uint32), `sequence_id` and `offset` in that
    sequence.

    Null or empty text produces only `end_id`. Duplicate rows are packed separately, null IDs are
    preserved, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Location(spark, tokenizer_file).read_text()
    )
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    tokenized = map_batches(
        texts,
        partial(_cut, definition=tokenizer_json, end_id=end_id, capacity=capacity),
        f"id {id_type}, piece int, start long, length long, ids binary",
    )
    pieces = stored(tokenized.withColumn("serial", F.monotonically_increasing_id()))

    full_pieces = pieces.filter(F.col("length") == capacity)
    short_pieces = pieces.filter(F.col("length") < capacity)
    packed = short_pieces.join(
        _place(short_pieces, capacity, shard_pieces), "serial"
    ).unionByName(
        full_pieces.withColumns(
            {"sequence_id": F.col("serial"), "offset": F.lit(0).cast("long")}
        )
    )
    columns = "piece", "start", "length", "ids", "sequence_id", "offset"
    return packed.select(F.col("id").alias(id_column), *columns)


def assemble_sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate `pack_documents` output per sequence into `ids` and `documents` with offsets."""
    entry = F.struct("offset", F.col(id_column).alias("id"), "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(entry)).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    documents = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select("sequence_id", ids.alias("ids"), documents.alias("documents"))


def pack_sum_of_squares(
    lengths: Iterable[int], capacity: int, any_fit: bool = False
) -> list[tuple[int, int]]:
    """Pack items in order and return a (bin ID, offset) pair for each.

    A bin's ID is the index of its first item. Ties go to the tightest fit, so a new bin is opened
    only if it is strictly better. With `any_fit`, it is opened only if the item fits no open bin.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin at each gap size. Empty bins are
    # always available, and neither empty nor full bins count toward the sum.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2**50 if any_fit else 0, 0
    placements = []
    for item_index, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        bin_id = open_bins[old_gap].pop() if old_gap < capacity else item_index
        open_bins[new_gap].append(bin_id)
        placements.append((bin_id, capacity - old_gap))
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(open_bins[gap])
            remove_cost[gap], add_cost[gap] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
    return placements


def _cut(
    batches: Batches, definition: Broadcast, end_id: int, capacity: int
) -> Batches:
    encoder = encoder_for(definition.value)
    end_token = pack_ids([end_id])
    for batch in chunk_batches(batches, "text"):
        pieces = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            ids = encoder.encode(text.decode(errors="replace")) + end_token
            count = len(ids) // ID_BYTES
            for piece, stop in enumerate(
                range((count - 1) % capacity + 1, count + 1, capacity)
            ):
                start = max(0, stop - capacity)
                piece_tokens = ids[start * ID_BYTES : stop * ID_BYTES]
                pieces.append((row_index, piece, start, stop - start, piece_tokens))
        row_indices, piece_indices, *other_columns = map(pa.array, zip(*pieces))
        yield pa.record_batch(
            [
                batch["id"].take(row_indices),
                piece_indices.cast(pa.int32()),
                *other_columns,
            ],
            ["id", "piece", "start", "length", "ids"],
        )


def _place(short_pieces: DataFrame, capacity: int, shard_pieces: int) -> DataFrame:
    num_shards = max(1, ceil(short_pieces.count() / shard_pieces))
    shard = F.pmod(F.xxhash64("serial"), F.lit(num_shards)).alias("shard")
    lengths = short_pieces.select(shard, "serial", "length")
    return map_groups(
        lengths, ["shard"], partial(_pack_shard, capacity=capacity), _PLACEMENT_SCHEMA
    )


def _pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack pieces in decreasing length order, so the shortest fill the remaining gaps.

    The standard algorithm opens bins for future pieces that may never arrive in a finite shard.
    The any-fit variant is therefore run too, and the packing with fewer sequences is returned.
    """
    pieces = pieces.sort_by([("length", "descending"), ("serial", "ascending")])
    serials = pieces["serial"].to_numpy()
    lengths = pieces["length"].to_pylist()
    packings = [
        np.array(pack_sum_of_squares(lengths, capacity, any_fit)).T
        for any_fit in (False, True)
    ]
    bin_ids, offsets = min(packings, key=lambda packing: len(np.unique(packing[0])))
    return pa.table(
        {"serial": serials, "sequence_id": serials[bin_ids], "offset": offsets}
    )
