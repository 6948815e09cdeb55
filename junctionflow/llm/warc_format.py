"""Serialisation and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from urllib.parse import quote

Fields = dict[str, list[str]]

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def escape_header_uri(uri: str) -> str:
    """Percent-encode the URI characters that would break a header line."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), uri)


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Compress a record as a separate gzip member, so readers can seek to any record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", level=1, wbits=31)


def read_records(archive: bytes) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Records are delimited by `Content-Length`, so a block may hold any bytes, even another archive.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:20]!r}")
        lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a record has no length or is cut short")
        yield fields, block


def parse_fields(lines: bytes) -> Fields:
    """Parse `name: value` lines into lists keyed by lowercase name, unfolding indented lines."""
    fields: Fields = {}
    values = [""]
    for line in lines.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")):
            values[-1] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


def split_http(message: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, header fields and raw body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    first_line, _, lines = header.partition(b"\n")
    return (
        first_line.decode(errors="replace").strip(),
        parse_fields(lines),
        b"".join(body),
    )
