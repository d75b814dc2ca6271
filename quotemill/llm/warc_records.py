"""The bytes of WARC 1.1 records (ISO 28500), for use inside tasks."""

import gzip
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple

_RECORD_TERMINATOR = b"\r\n\r\n"
_GZIP_LEVEL = 4


class Record(NamedTuple):
    """A record's header fields, by their names in lower case, and its content."""

    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """The body of an HTTP message as it was sent, or else the whole content."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_RECORD_TERMINATOR)[2]
        return self.block


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return b32encode(sha1(content, usedforsecurity=False).digest()).decode()


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own. Fields whose value is None are left out."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([head, _RECORD_TERMINATOR, block, _RECORD_TERMINATOR]),
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_archive(parts: Iterable[bytes | memoryview]) -> Iterator[Record]:
    """The records of an uncompressed archive, cut anywhere. A damaged one raises an error."""
    stream = io.BufferedReader(_ChunkReader(parts))
    for line in map(bytes.strip, stream):
        if line:
            if not line.startswith(b"WARC/"):
                raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
            headers = _read_headers(stream)
            length = int(headers["content-length"])
            block = stream.read(length)
            if len(block) < length:
                raise ValueError(
                    f"The record {headers.get('warc-record-id')} is cut short."
                )
            yield Record(headers, block)


class _ChunkReader(io.RawIOBase):
    """Parts read as one stream, with only one of them held at a time."""

    def __init__(self, parts: Iterable[bytes | memoryview]):
        self._parts = map(memoryview, filter(len, parts))
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        part = self._rest or next(self._parts, b"")
        size = min(len(target), len(part))
        target[:size], self._rest = part[:size], part[size:]
        return size


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if "content-length" not in headers:
        raise ValueError(f"The record {headers.get('warc-record-id')} has no length.")
    return headers
