"""Read and write WARC 1.1 records (ISO 28500). Each record is written as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_MAX_HEADER_LINE = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is corrupt or is not a WARC file."""


class Record(NamedTuple):
    """A WARC record. Field names are lowercased, and the values of a repeated field are joined with spaces."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[str | None, int | None, bytes]:
        """Return the HTTP header, status code and payload. A non-HTTP block is returned whole as the payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, None, self.block
        separator = _BLANK_LINE.search(self.block)
        status = _STATUS.match(self.block)
        header_end, payload_start = (
            separator.span() if separator else (len(self.block), len(self.block))
        )
        return (
            self.block[:header_end].decode("latin-1"),
            status and int(status[1]),
            self.block[payload_start:],
        )


def format_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    header = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )
    return zlib.compress(record, compression_level, _GZIP_WRAPPER)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream records from a plain or gzipped archive, holding one in memory at a time."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    try:
        while line := stream.readline(_MAX_HEADER_LINE):
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = int(fields["content-length"])
                if length < 0 or len(block := stream.read(length)) < length:
                    raise EOFError("a record is cut short")
                yield Record(fields, block)
            elif line.strip():
                raise ValueError(f"a record cannot begin with {line[:20]!r}")
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcError(f"Damaged archive: {error}") from error


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_HEADER_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] not in " \t":
            name, _, line = line.partition(":")
            name = name.lower()
        fields[name] = (
            f"{fields[name]} {line.strip()}" if fields.get(name) else line.strip()
        )
    return fields


def sha1_label(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def sha1_hex(label: str) -> str | None:
    """Convert a `sha1:`-prefixed Base32 or hex digest to lowercase hex. Return None for any other format."""
    algorithm, _, value = label.lower().partition(":")
    if algorithm == "sha1" and re.fullmatch("[a-z2-7]{32}", value):
        return base64.b32decode(value.upper()).hex()
    return value if algorithm == "sha1" and len(value) == 40 else None
