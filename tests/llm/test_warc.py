import gzip
import hashlib
import io
import shutil
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from obsync.llm.warc import (
    read_archives,
    resolve_revisits,
    restore_pages,
    write_archives,
)
from obsync.llm.warc_records import CorruptArchiveError, format_record, parse_records
from tests.llm.corpus import NO_BROADCAST_CONF, documents
from tests.support import collect_sorted_rows, settings

SCHEMA = "page_id long, url string, html string"
TIMESTAMP = datetime(2024, 5, 6, 7, 8, 9)
# Synthetic payload that mimics a record terminator followed by the headers of a new record.
FAKE_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)

# (page_id, url, html, expected original page ID if the record is a revisit)
PAGES = [
    (5, "http://a.example/5", "é" * 50, -3),
    (-3, "http://a.example/a b\r\nWARC-Type: x", "é" * 50, None),
    (7, None, "é" * 50, -3),
    (7, None, "é" * 50, -3),
    (None, "http://a.example/", "é" * 50, None),
    *(
        (n, "http://b.example/", html, None)
        for n, html in enumerate(["x" * 99, "x" * 99, None, ""], start=10)
    ),
    (20, "http://c.example/", FAKE_WARC_HEADERS, None),
    (21, "http://c.example/", FAKE_WARC_HEADERS, 20),
    (30, "http://d.example/", "long " * 500_000, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "a b%20"
    with settings(spark, NO_BROADCAST_CONF):
        write_archives(
            documents(spark, [page[:3] for page in PAGES], SCHEMA),
            str(archive_dir),
            TIMESTAMP,
            archive_bytes=1500,
        )
    return archive_dir


def test_revisits_resolve_to_lowest_page_id_and_restore_html(spark, folder):
    records_df = read_archives(spark, str(folder))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in PAGES
        for payload in [(html or "").encode()]
    ]
    assert Counter(
        row[:5] for row in collect_sorted_rows(resolve_revisits(records_df))
    ) == Counter(expected)
    restored_rows = collect_sorted_rows(restore_pages(records_df), "page_id", "html")
    assert Counter(restored_rows) == Counter(
        (page_id, html or "") for page_id, _, html, _ in PAGES
    )


def test_each_record_is_a_gzip_member_and_revisits_reference_original_without_payload(
    folder,
):
    records = []
    for path in folder.glob("*.warc.gz"):
        remaining_bytes = path.read_bytes()
        while remaining_bytes:
            decompressor = zlib.decompressobj(wbits=31)
            (record,) = parse_records(
                io.BytesIO(decompressor.decompress(remaining_bytes))
            )
            records.append(record)
            remaining_bytes = decompressor.unused_data
    type_counts = Counter(record.fields["warc-type"] for record in records)
    assert (type_counts["response"], type_counts["revisit"]) == (8, 4) and type_counts[
        "warcinfo"
    ] > 2
    fields_by_id = {
        record.fields["warc-record-id"]: record.fields for record in records
    }
    for revisit in (
        record for record in records if record.fields["warc-type"] == "revisit"
    ):
        original = fields_by_id[revisit.fields["warc-refers-to"]]
        assert (original["warc-type"], revisit.payload) == ("response", b"")
        assert original["warc-payload-digest"] == revisit.fields["warc-payload-digest"]
        assert (
            original["warc-target-uri"] == revisit.fields["warc-refers-to-target-uri"]
        )
        assert (
            original["warc-date"]
            == revisit.fields["warc-refers-to-date"]
            == "2024-05-06T07:08:09Z"
        )


def test_empty_input_returns_no_records_and_files_from_failed_attempts_are_ignored(
    spark, folder, tmp_path
):
    shutil.copy(next(folder.glob("*.warc.gz")), tmp_path)
    write_archives(documents(spark, [], SCHEMA), str(tmp_path), TIMESTAMP)
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_reads_third_party_archives_and_raises_on_corrupt_payload(spark, tmp_path):
    def make_record(
        warc_type: str, record_id: str, digest: str, block: bytes = b""
    ) -> bytes:
        return format_record(
            {
                "warc-type": warc_type,
                "WARC-Record-ID": record_id,
                "WARC-Payload-Digest": digest,
            },
            block,
        )

    (tmp_path / "a.warc").write_bytes(
        make_record("response", "a", "sha1:A", b"text")
        + make_record("request", "b", "sha1:B")
    )
    revisits = make_record("revisit", "c", "sha1:A") + make_record(
        "revisit", "d", "sha1:D"
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(revisits))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path), payloads=False))
    actual = collect_sorted_rows(
        resolved_df, "record_id", "original_record", "payload_bytes"
    )
    assert actual == [("a", None, 4), ("c", "a", 4), ("d", None, None)]

    # Simulate corruption with a truncated record and a digest mismatch.
    with pytest.raises(CorruptArchiveError, match="cut off"):
        list(
            parse_records(
                io.BytesIO(make_record("response", "a", "sha1:A", b"text")[:-6])
            )
        )
    (tmp_path / "c.warc").write_bytes(
        make_record("response", "e", "sha256:" + "0" * 64, b"text")
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()
