"""Serialise and parse individual WARC 1.1 (ISO 28500) records."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """An archive is cut off, is no WARC file, or holds a payload that does not match its digest."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lower-case name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body if the content block is an HTTP message, otherwise the whole block."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        separator = _HTTP_HEADER_END.search(self.block)
        return self.block[separator.end() :] if separator else b""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields whose value is None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, holding one in memory at a time."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version_line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        content_length = fields.get("content-length", "")
        if not content_length.isdigit() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise CorruptArchiveError(
                f"the record {fields.get('warc-record-id')} is cut off"
            )
        yield Record(fields, block)
