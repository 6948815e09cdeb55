"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from typing import NamedTuple, Self

import numpy as np

from junctionflow.llm.arrays import expand_runs, lengths_to_offsets, mix64

WHITE_SPACE = b"\t\n\x0b\x0c\r "

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Byte spans delimited by ASCII whitespace. Text i has words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Self:
        # Pad so every word has a leading space and 8-byte reads from within it stay in bounds.
        data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 32) | (codes - np.uint8(9) < 5)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        hash_sums = mix64(self.read(self.starts, self.lengths))
        if len(long_words := np.flatnonzero(self.lengths > 8)):
            block_counts = (self.lengths[long_words] - 1) // 8
            run_ids, positions = expand_runs(block_counts)
            word_indices = long_words[run_ids]
            byte_offsets = 8 * (positions + 1)
            blocks = self.read(
                self.starts[word_indices] + byte_offsets,
                self.lengths[word_indices] - byte_offsets,
            )
            block_hashes = mix64(
                blocks + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO
            )
            hash_sums[long_words] += np.add.reduceat(
                block_hashes, lengths_to_offsets(block_counts)[:-1]
            )
        return mix64(hash_sums + self.lengths.astype(np.uint64))

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each span of `data` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
