"""Tests for sequence packing: ids against the tokenizer, placements against the packing rule."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from junctionflow.llm import packing
from junctionflow.llm.queries import packed_pieces, read_table, tokenizer_file
from junctionflow.llm.tokens import Encoder, pack_ids
from tests.llm.corpora import with_conflicting_columns, prose, table
from tests.support import collect_dicts

TOKENIZER_PATH = Path(urlparse(tokenizer_file()).path)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = Encoder(TOKENIZER_PATH.read_text("utf-8"))
FRAGMENTS = [
    *"aZé×ǅ7²._-\n\t\r\x1c\x85\xa0中😀",
    "\u0301",
    "\u180e",
    "\u2003",
    " ",
    "  ",
]
FRAGMENTS += ["'s", "'ll", "'", "the", "<|endoftext|>"]


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text())
def test_cached_encoding_matches_tokenizer(text):
    assert ENCODER.encode(text) == pack_ids(reference_token_ids(text))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_path = TOKENIZER_PATH.with_name("word_bpe_49k.json")
    text = "It's  TWO lines.\nReally!"
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_path.read_text("utf-8")).encode(text) == pack_ids(expected)


@pytest.mark.parametrize("thrifty", [False, True])
def test_each_placement_minimises_sum_of_squares(thrifty):
    lengths = random.Random(5).choices(range(1, 21), k=400)
    bin_loads = Counter()

    def sum_of_squares(bin_id: int, length: int) -> int:
        gap_counts = Counter(
            20 - load for load in (bin_loads + Counter({bin_id: length})).values()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    placements = packing.pack_sum_of_squares(lengths, 20, thrifty)
    for item, (length, (bin_id, offset)) in enumerate(zip(lengths, placements)):
        candidates = [other for other, load in bin_loads.items() if load + length <= 20]
        if not (thrifty and candidates):
            candidates.append(item)
        assert bin_id in candidates and offset == bin_loads[bin_id]
        assert sum_of_squares(bin_id, length) == min(
            sum_of_squares(other, length) for other in candidates
        )
        bin_loads[bin_id] += length


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    expected = []
    for doc in collect_dicts(read_table(spark, sample_dir, "documents")):
        ids = [*reference_token_ids(doc["text"]), 2]
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [
            (
                doc["doc_id"],
                piece,
                start,
                end - start,
                zlib.crc32(pack_ids(ids[start:end])),
            )
            for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    pieces = collect_dicts(packed_pieces(spark, sample_dir))
    sequence_lengths = defaultdict(int)
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 1024
    assert len(sequence_lengths) <= 1.005 * ceil(sum(sequence_lengths.values()) / 1024)


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, prose(4, 20_000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file(), 2, capacity=64, shard_pieces=2
    )
    token_counts = Counter()
    for sequence in collect_dicts(packing.assemble_sequences(pieces_df)):
        ids = memoryview(sequence["ids"]).cast("I").tolist()
        assert len(ids) <= 64
        ends = [doc["offset"] for doc in sequence["documents"][1:]] + [len(ids)]
        for doc, end in zip(sequence["documents"], ends):
            token_counts.update(
                (doc["id"], token) for token in ids[doc["offset"] : end]
            )
    assert token_counts == Counter(
        (n, token) for n, text in rows for token in [*reference_token_ids(text), 2]
    )
