"""Read and write deduplicated WARC archives, storing each payload once and its duplicates as revisit records.

Deduplication shuffles only headers, keyed by payload digest. Tasks then write ``.warc.gz`` files with one gzip member
per record. Each task attempt uses unique file names, and only files from successful attempts are committed to the
manifest, so executor loss causes no missing or duplicate records. Tasks access the folder through ``pyarrow.fs``, so
it may be on a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from obsync.llm.batches import rebatch_by_bytes, encode_utf8
from obsync.llm.joins import salted_join, join_sparse, aggregate_with_salts
from obsync.llm.warc_records import (
    CorruptArchiveError,
    Record,
    format_record,
    parse_records,
)
from obsync.sinks.files import Files
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import Table

# The standard WARC profile URI for revisits with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "manifest"
_DIGEST_PREFIX = "sha256:"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and return the manifest (``path``, ``records``).

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads of at least
    ``min_revisit_bytes``, the smallest page id is written as the response and the other ids as revisits. Rows with a
    null id are written as responses and never referenced. Duplicate rows produce duplicate records. A missing URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.

    ``captured_at`` must be in UTC. Rerunning overwrites the manifest without deleting any files. Each record is built
    in memory, which takes a few times its size. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%S}Z"
    pages = pages.select(
        col("page_id").cast("long"), "url", encode_utf8("html")
    ).withColumn("digest", sha2("text", 256))
    text_bytes = octet_length(concat_ws("", "digest", "original_url"))
    pages = join_sparse(
        pages,
        _find_revisits(pages, min_revisit_bytes),
        "left",
        ["page_id", "digest"],
        text_bytes,
    )
    output_uri = Files(spark, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, warc_date)
            for batch in rebatch_by_bytes(batches)
            for page in batch.to_pylist()
        )
        for first_record in records:
            path = f"{output_uri}/{uuid4().hex}.warc.gz"
            record_count = _write_archive(
                path, chain([first_record], records), warc_date, archive_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    manifest_df = pages.mapInArrow(write_partition, "path string, records long")
    return Table(spark, f"{folder}/{_MANIFEST}").replace(manifest_df)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the files listed in the folder's manifest.

    Falls back to all .warc and .warc.gz files in the folder if there is no manifest. ``payload_digest`` (SHA-256),
    ``payload_bytes`` and ``payload`` are derived from the bytes read, and are null for revisits. A corrupt archive
    fails the job. Files are streamed, so they may be of any size.
    """
    manifest = Table(spark, f"{folder}/{_MANIFEST}")
    if manifest.exists():
        paths_df = manifest.read().select("path")
    else:
        reader = spark.read.options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
        )
        paths_df = reader.format("binaryFile").load(folder).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from _read_archive(path, payloads)

    return paths_df.repartition(max(1, paths_df.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all record headers, filling each revisit's payload digest and size from its original response.

    The original is the response with the same ``stated_digest``, with ties broken by smallest page id. ``refers_to``
    and ``original_record`` hold its page id and record id, and are null if the original is not in ``records``.
    """
    headers_df = materialise(records.drop("payload"))
    response = struct(
        col("page_id").isNull(),
        "page_id",
        "record_id",
        "payload_digest",
        "payload_bytes",
    )
    is_revisit = col("record_type") == "revisit"
    originals_df = aggregate_with_salts(
        headers_df,
        ["stated_digest"],
        F.min(when(~is_revisit, response)).alias("original"),
        F.max(is_revisit).alias("is_revisited"),
        salt_by="record_id",
    )
    joined_df = salted_join(
        headers_df,
        originals_df.where("is_revisited"),
        ["stated_digest"],
        "left",
        salt_by="record_id",
    )
    original = when(is_revisit, col("original"))
    return joined_df.select(
        "page_id",
        coalesce("payload_bytes", original["payload_bytes"]).alias("payload_bytes"),
        coalesce("payload_digest", original["payload_digest"]).alias("payload_digest"),
        "record_type",
        original["page_id"].alias("refers_to"),
        original["record_id"].alias("original_record"),
        "record_id",
        "url",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per record. Revisits use their original's HTML, or null if it is missing."""
    records = materialise(records)
    responses_df = records.where("record_type = 'response'")
    revisits_df = records.where("record_type = 'revisit'").drop("payload")
    payloads_df = responses_df.groupBy("stated_digest").agg(
        first("payload").alias("payload")
    )
    referenced_df = aggregate_with_salts(
        revisits_df, ["stated_digest"], salt_by="record_id"
    ).join(payloads_df, "stated_digest")
    restored_df = salted_join(
        revisits_df, referenced_df, ["stated_digest"], "left", salt_by="record_id"
    )
    return responses_df.unionByName(restored_df).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``digest``, ``original_id`` and ``original_url`` for pages that duplicate another's payload."""
    eligible_df = pages.where(
        col("page_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    headers_df = materialise(eligible_df.select("page_id", "url", "digest"))
    first_page = F.min(struct("page_id", "url")).alias("first")
    last_id = F.max("page_id").alias("last_id")
    originals_df = aggregate_with_salts(
        headers_df, ["digest"], first_page, last_id, salt_by="page_id"
    ).where("first.page_id != last_id")
    revisits_df = salted_join(
        headers_df.drop("url"), originals_df, ["digest"], salt_by="page_id"
    ).where("page_id != first.page_id")
    return revisits_df.selectExpr(
        "page_id", "digest", "first.page_id AS original_id", "first.url AS original_url"
    ).distinct()


def _format_page_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["original_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _DIGEST_PREFIX + page["digest"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["original_id"], page["original_url"], page["digest"], warc_date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['text'])}\r\n\r\n"
    return format_record(
        fields, http_headers.encode() + (b"" if is_revisit else page["text"])
    )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses its own s3a scheme and does not percent-encode paths, so normalise the URI for PyArrow.
    return FileSystem.from_uri(quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@"))


def _write_archive(
    uri: str, records: Iterable[bytes], warc_date: str, target_bytes: int
) -> int:
    """Write records until they are exhausted or the file reaches ``target_bytes``, and return the record count."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, _, filename = path.rpartition("/")
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        bytes_written = file.write(
            gzip.compress(
                format_record(
                    warcinfo, b"software: obsync\r\nformat: WARC File Format 1.1\r\n"
                )
            )
        )
        record_count = 0
        for record in records:
            bytes_written += file.write(gzip.compress(record, compresslevel=1, mtime=0))
            record_count += 1
            if bytes_written >= target_bytes:
                break
    return record_count


def _read_archive(uri: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(uri)
    rows, batch_bytes = [], 0
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression="detect"), 1 << 20
    ) as stream:
        for record in parse_records(stream):
            if record.fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(record, payloads))
                batch_bytes += len(record.block) + sum(map(len, record.fields.values()))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record, include_payload: bool) -> dict:
    fields = record.fields
    page_id = fields.get("warc-page-id", "")
    stated_digest = fields.get("warc-payload-digest")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id.removeprefix("-").isdigit() else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": stated_digest,
    }
    if row["record_type"] == "revisit":
        return row
    payload = record.payload
    digest = hashlib.sha256(payload).hexdigest()
    actual_digest = _DIGEST_PREFIX + digest
    if (
        stated_digest
        and stated_digest.startswith(_DIGEST_PREFIX)
        and len(stated_digest) == len(actual_digest)
        and stated_digest.lower() != actual_digest
    ):
        raise CorruptArchiveError(
            f"the payload of {row['record_id']} does not match its digest"
        )
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload if include_payload else None,
    }
