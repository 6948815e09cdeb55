"""Write pages to WARC archives and read archives back as one nested row per capture.

A capture is a response or revisit record together with the request and metadata records linked to
it by `WARC-Concurrent-To`. Captures are assembled by joining on record ids, so their records may
appear in any order and in different files.
"""

import hashlib
import uuid
import zlib
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.distributed.joins import salted_join
from junctionflow.llm import warc_format
from junctionflow.llm.runtime import (
    Batches,
    freeing_shuffles,
    chunk_batches,
    map_batches,
    stored,
    to_utf8_bytes,
)
from junctionflow.llm.warc_format import Fields
from junctionflow.sources.files import Location

PAGE_ID = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAIN_TYPES = ("response", "revisit", "resource")
_URL_PATTERN = r"^(?:[^:/?#]+:)?(?://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)"
_RECORD_SCHEMA = pa.schema(
    {
        "type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "first_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES, _BATCH_RECORDS = 4 * 2**20, 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_megabytes: int = 32,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a request, a response and a metadata record per page, as `.warc.gz` in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is the response, and the others become revisit records that refer to it and have no payload.
    The id is stored in the metadata record as `page-id`. Each file holds about `file_megabytes` of
    payload data.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. A null id sorts lowest
    and is omitted from the metadata. Rows with the same id, URL and HTML produce one capture. Other
    columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.coalesce(url_column, F.lit("about:blank")).alias("url"),
        to_utf8_bytes(html_column).alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    rows = rows.withColumn(
        "capture", F.unhex(F.md5(F.to_json(F.struct("id", "url", "sha1"))))
    )

    candidates = stored(
        rows.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = candidates.groupBy("sha1").agg(
        F.max(F.struct("id", "capture", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(
        candidates, originals.where("copies > 1"), ["sha1"], "capture"
    )
    revisits = (
        duplicates.where("capture != original.capture")
        .select("capture", "original")
        .distinct()
    )

    # Deduplicate first to avoid skew: a shuffle join would send all identical rows to one task.
    deduplicated = rows.dropDuplicates(["capture"]).join(
        stored(revisits), "capture", "left"
    )
    captures = deduplicated.select(
        F.col("id").cast("string"),
        *["url", "payload", "capture", "original"],
        F.regexp_extract("url", _URL_PATTERN, 1).alias("host"),
        F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = map_batches(
        captures, partial(_serialise_batches, date=date), "members binary"
    )
    _write_members(members, folder, file_megabytes)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files as one row per record. Fail on corrupt files.

    `first_line` and `fields` come from the HTTP message, or from a metadata record's own fields.
    `payload_bytes` and `payload_digest` are computed from the payload. Revisits have no payload, so
    they use the digest in their header. If `payloads` is false, the `payload` column is null.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(folder).select("path", "content")
    records = map_batches(
        files,
        partial(_parse_batches, payloads=payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.withColumn("date", F.try_to_timestamp("date"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with nested `request`, `response`, `metadata` and `original`.

    `response` is the response, revisit or resource record. Links are followed in both directions,
    and metadata may also be linked through the request. Multiple metadata records are merged. If
    there are multiple requests, the one with the smallest id is used. An orphaned request or
    metadata record is returned in its own row. For a revisit, `original` describes the referenced
    capture, if it is present in `records`. Records are deduplicated by id, and those with other
    types or no id are dropped.
    """
    records = stored(
        records.select(*_RECORD_SCHEMA.names).where(F.col("record_id").isNotNull())
    )
    responses = records.where(F.col("type").isin(*_MAIN_TYPES))
    related_records = stored(_get_related_records(records))

    response = F.struct(*[name for name in records.columns if name != "concurrent_to"])
    main_records = responses.dropDuplicates(["record_id"]).select(
        "record_id", response.alias("response")
    )
    captures = main_records.join(related_records, "record_id", "full")

    original = F.struct(
        "record_id", "target_uri", "payload_bytes", "payload_digest", "metadata"
    )
    originals = (
        responses.where("type != 'revisit'")
        .dropDuplicates(["record_id"])
        .join(related_records, "record_id", "left")
        .select(F.col("record_id").alias("refers_to"), original.alias("original"))
    )
    revisits = records.where("type = 'revisit'").groupBy("record_id")
    revisits = revisits.agg(F.min("refers_to").alias("refers_to"))
    resolved = salted_join(revisits, originals, ["refers_to"], "record_id").drop(
        "refers_to"
    )
    return captures.join(resolved, "record_id", "left").withColumnRenamed(
        "record_id", "capture_id"
    )


def _get_related_records(records: DataFrame) -> DataFrame:
    """Return each capture's `request` and `metadata`, keyed by its main record's `record_id`."""
    declared_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links = declared_links.union(declared_links.select("other", "record_id"))
    main_ids = (
        records.where(F.col("type").isin(*_MAIN_TYPES))
        .select("record_id")
        .toDF("other")
    )
    direct = stored(
        links.join(main_ids, "other", "left_semi").withColumnRenamed("other", "capture")
    )
    requests = direct.join(records.where("type = 'request'"), "record_id", "left_semi")
    indirect = links.join(
        requests.withColumnRenamed("record_id", "other"), "other"
    ).drop("other")

    linked = records.where("type IN ('request', 'metadata')").join(
        direct.unionByName(indirect.where("record_id != capture")), "record_id", "left"
    )
    entries = F.map_entries("fields")
    is_request = F.col("type") == "request"
    request = F.struct("record_id", "target_uri", "date", "first_line", "fields")
    aggregated = linked.groupBy(
        F.coalesce("capture", "record_id").alias("record_id")
    ).agg(
        F.min_by(request, F.when(is_request, F.col("record_id"))).alias("request"),
        F.sort_array(F.flatten(F.collect_set(F.when(~is_request, entries)))).alias(
            "entries"
        ),
    )
    first_entry_per_key = F.filter(
        "entries",
        lambda entry, i: ~entry["key"].eqNullSafe(F.get("entries", i - 1)["key"]),
    )
    metadata = F.map_from_entries(first_entry_per_key).alias("metadata")
    return aggregated.select("record_id", "request", metadata)


def _write_members(members: DataFrame, folder: str, rows_per_file: int) -> None:
    """Write concatenated gzip members with Spark's text writer, which commits each task only once.

    The writer appends a line separator to every row. Each row already ends in a zero byte (the most
    significant byte of its small final record's length), so that byte is stripped and used as the
    separator.
    """
    spark = members.sparkSession
    content = F.expr("substring(members, 1, length(members) - 1)").cast("string")
    with freeing_shuffles(spark):
        writer = members.select(content).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.text(folder, compression="none", lineSep="\0")

    def rename_part_file(name: str) -> None:
        archive = Location(spark, f"{folder}/{name.removesuffix('.txt')}.warc.gz")
        Location(spark, f"{folder}/{name}").move_to(archive)

    part_files = [
        name for name in Location(spark, folder).children() if name.endswith(".txt")
    ]
    run_concurrently(spark, [partial(rename_part_file, name) for name in part_files])


def _serialise_batches(batches: Batches, date: str) -> Batches:
    for batch in chunk_batches(batches, "payload"):
        members = b"".join(_serialise_capture(page, date) for page in batch.to_pylist())
        yield pa.record_batch({"members": [members]})


def _serialise_capture(page: dict, date: str) -> bytes:
    """Serialise a capture's three records, with content-based ids that are stable on task retry."""

    def make_record_id(capture: bytes, record_type: str) -> str:
        digest = hashlib.md5(capture + f"{date} {record_type}".encode()).digest()
        return f"<urn:uuid:{uuid.UUID(bytes=digest, version=3)}>"

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields |= {
            "WARC-Target-URI": url,
            **extra_fields,
            "Content-Type": f"application/{content_type}",
        }
        return warc_format.compress_record(fields, block)

    capture = page["capture"]
    payload = page["payload"]
    url, host, path = (
        warc_format.escape_header_uri(page[name]) for name in ("url", "host", "path")
    )
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    response += b"Content-Length: %d\r\n\r\n" % len(payload)
    metadata = (
        ""
        if page["id"] is None
        else f"{PAGE_ID}: {warc_format.escape_header_uri(page['id'])}\r\n"
    )

    main_type = "response"
    main_fields = {"WARC-Payload-Digest": f"sha1:{warc_format.digest(payload)}"}
    if original := page["original"]:
        main_type, payload = "revisit", b""
        main_fields["WARC-Profile"] = _REVISIT_PROFILE
        main_fields["WARC-Refers-To"] = make_record_id(original["capture"], "response")
        main_fields["WARC-Refers-To-Target-URI"] = warc_format.escape_header_uri(
            original["url"]
        )
        main_fields["WARC-Refers-To-Date"] = date
    main_id = make_record_id(capture, "response")
    link_fields = {"WARC-Concurrent-To": main_id}
    return (
        build_record(
            "request",
            make_record_id(capture, "request"),
            "http;msgtype=request",
            request,
            link_fields,
        )
        + build_record(
            main_type, main_id, "http;msgtype=response", response + payload, main_fields
        )
        + build_record(
            "metadata",
            make_record_id(capture, "metadata"),
            "warc-fields",
            metadata.encode(),
            link_fields,
        )
    )


def _parse_batches(batches: Batches, payloads: bool) -> Batches:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for fields, block in warc_format.read_records(content.as_py()):
                    rows.append(_record_to_row(fields, block, payloads))
                    buffered_bytes += len(block)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(header: Fields, block: bytes, with_payload: bool) -> dict:
    def get_header(name: str) -> str | None:
        return header[name][0].strip("<>") if name in header else None

    first_line, fields, payload = None, {}, block
    content_type = (get_header("content-type") or "").lower()
    if content_type.startswith("application/http"):
        first_line, fields, payload = warc_format.split_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = warc_format.parse_fields(block), b""

    row = {
        "type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "concurrent_to": [
            value.strip("<>") for value in header.get("warc-concurrent-to", [])
        ],
        "refers_to": get_header("warc-refers-to"),
        "target_uri": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "first_line": first_line,
        "fields": [(name, ", ".join(values)) for name, values in fields.items()],
    }
    if row["type"] == "revisit":
        return row | {
            "payload_digest": (get_header("warc-payload-digest") or "").removeprefix(
                "sha1:"
            )
        }
    if row["type"] in _MAIN_TYPES:
        row |= {
            "payload_bytes": len(payload),
            "payload_digest": warc_format.digest(payload),
        }
    return row | {"payload": payload if with_payload else None}
