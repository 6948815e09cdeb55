"""Encode text as little-endian uint32 token ids using a `tokenizers` definition."""

import json
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

ID_BYTES = 4

# Unicode White_Space characters and Latin letters.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
# A byte-level tokenizer never merges across the end of a word, nor letters with ASCII punctuation.
_SEGMENT_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+(?:[{_LETTERS}]++(?![^\\x00-\\x7f])|[^{_WHITESPACE_CHARS}]++)|[{_WHITESPACE_CHARS}]++"
)
_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_LENGTH = 40


class Encoder(dict[str, bytes]):
    """A caching encoder whose output matches the tokenizer's with `add_special_tokens=False`.

    If the tokenizer encodes segments independently, each distinct segment is encoded once and
    cached. Other tokenizers fall back to encoding the whole text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._added = [token["content"] for token in config.get("added_tokens", [])]
        self._by_stretch = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )

    def encode(self, text: str) -> bytes:
        if not self._by_stretch or any(token in text for token in self._added):
            return self._encode_whole(text)
        return b"".join(map(self.__getitem__, _SEGMENT_PATTERN.findall(text)))

    def __missing__(self, segment: str) -> bytes:
        ids = self._encode_whole(segment)
        if len(self) >= _MAX_CACHED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newer half.
            for _ in range(len(self) // 2):
                self.popitem()
        if len(segment) <= _MAX_CACHED_LENGTH:
            self[segment] = ids
        return ids

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, reusing its segment cache across tasks."""
    return Encoder(definition)
