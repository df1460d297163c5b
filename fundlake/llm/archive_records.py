"""Web archive record I/O: reading legacy ARC files, and reading and writing WARC files.

An ARC file (Burner and Kahle, 1996) begins with a ``filedesc://`` record whose content declares the
version. Each record is one header line, with version-dependent fields, followed by the number of
bytes declared in that line. WARC (ISO 28500) uses named headers instead of the header line.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import takewhile
from uuid import NAMESPACE_URL, uuid5

from fundlake.llm import task_files

# Header patterns for both ARC versions. Legacy crawlers left spaces in URLs and content types.
_COMMON_FIELDS = (
    rb"(?P<url>.+?) (?P<ip>[\da-fA-F.:-]+) (?P<date>\d{14}|\d{12}) (?P<type>.*)"
)
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-)"
        + rb" (?P<filename>\S+) (?P<length>\d{1,18})\r?\n"
    ),
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(rb"[^\x21-\x7e]")
_READ_SIZE = 1 << 20


@dataclass(frozen=True)
class Capture:
    """The record at index ``position`` of an ARC file, with its derived WARC metadata."""

    archive: str
    position: int
    fields: Mapping[str, bytes]
    date: str
    content: bytes

    @cached_property
    def url(self) -> str:
        """The URL, with spaces, control characters and non-ASCII bytes percent-encoded."""
        escaped = _UNSAFE_IN_URI.sub(
            lambda match: b"%%%02X" % ord(match[0]), self.fields["url"]
        )
        return escaped.decode()

    @cached_property
    def record_type(self) -> str:
        """``warcinfo`` for a filedesc record, ``response`` for HTTP, otherwise ``resource``."""
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.content.startswith(b"HTTP/") else "resource"

    @cached_property
    def http_head(self) -> bytes:
        """The HTTP status line and headers before the payload; empty for non-response records."""
        return http_head(self.content) if self.record_type == "response" else b""

    @cached_property
    def payload_digest(self) -> bytes:
        return hashlib.sha1(memoryview(self.content)[len(self.http_head) :]).digest()

    @property
    def record_id(self) -> str:
        """A name-based UUID, deterministic across runs and environments."""
        name = f"{self.archive} {self.position} {self.url} {self.date} {self.payload_digest.hex()}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class CorruptRecord:
    """An unreadable section of an ARC file."""

    reason: str


def read_arc(location: str) -> Iterator[Capture | CorruptRecord]:
    """Yield the records of an uncompressed or gzipped ARC file.

    After a malformed header line, reading resumes at the next valid one. Reading stops at a
    truncated record or a decompression error.
    """
    filename = location.rpartition("/")[2]
    version = 1
    position = 0
    in_sync = True
    with _open_decompressed(location) as stream:
        try:
            while line := stream.readline(_READ_SIZE):
                if header := _parse_arc_header(line, version):
                    content = _read_exactly(stream, int(header[0]["length"]))
                    capture = Capture(filename, position, *header, content)
                    if capture.record_type == "warcinfo":
                        version = 2 if content.startswith(b"2 ") else 1
                    yield capture
                    position, in_sync = position + 1, True
                elif in_sync and line.strip():
                    yield CorruptRecord(
                        f"malformed header line before record {position}"
                    )
                    in_sync = False
        except (EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield CorruptRecord(f"unreadable from record {position} on: {error}")


def build_warc_record(
    capture: Capture, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialise a capture as a WARC record, or as a payload-free revisit if given ``original``."""
    block = capture.http_head if original else capture.content
    declared_type = " ".join(capture.fields["type"].decode("latin-1").split())
    headers = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
    }
    if capture.record_type != "warcinfo":
        headers["WARC-Target-URI"] = capture.url
        headers["WARC-Payload-Digest"] = _format_warc_digest(capture.payload_digest)
        if capture.fields["ip"] not in (b"-", b"0", b"0.0.0.0"):
            headers["WARC-IP-Address"] = capture.fields["ip"].decode()
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Truncated"] = "length"
        headers["WARC-Refers-To"] = original["record_id"]
        headers["WARC-Refers-To-Target-URI"] = original["url"]
        headers["WARC-Refers-To-Date"] = original["date"]
    headers["WARC-Block-Digest"] = _format_warc_digest(hashlib.sha1(block).digest())
    headers["Content-Type"] = _HTTP_RESPONSE if capture.http_head else declared_type
    headers["Content-Length"] = len(block)
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block)


def read_warc(location: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) per record of a plain or gzipped WARC file; raise if it is corrupt."""
    with _open_decompressed(location) as stream:
        while line := stream.readline(_READ_SIZE):
            if line.startswith(b"WARC/"):
                headers = parse_headers(line + b"".join(takewhile(bytes.strip, stream)))
                yield headers, _read_exactly(stream, int(headers["content-length"]))
            elif line.strip():
                raise ValueError(
                    f"{location} has {line[:40]!r} where a record should begin"
                )


def http_head(message: bytes) -> bytes:
    """Return the status line and headers of an HTTP message, including the trailing blank line."""
    separator = _BLANK_LINE.search(message)
    return message[: separator.end()] if separator else message


def parse_headers(head: bytes) -> dict[str, str]:
    """Parse headers after the first line, keyed by lower-case name; keep the last duplicate."""
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def hex_digest(warc_digest: str | None) -> str | None:
    """Convert a WARC digest such as ``sha1:3I42H3S6...`` to unprefixed lower-case hexadecimal."""
    if warc_digest is None:
        return None
    algorithm, _, value = warc_digest.lower().partition(":")
    is_base32 = algorithm == "sha1" and len(value) == 32
    return base64.b32decode(value.upper()).hex() if is_base32 else value


def _format_warc_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_arc_header(line: bytes, version: int) -> tuple[dict[str, bytes], str] | None:
    """Return a header line's fields and ISO 8601 UTC timestamp, or None if it is invalid."""
    # The filedesc header is read before the version is known, so try both formats.
    for candidate in (2, 1) if line.startswith(b"filedesc:") else (version,):
        if match := _HEADER_LINES[candidate].fullmatch(line):
            digits = match["date"].decode()
            with suppress(ValueError):
                timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
                return match.groupdict(), f"{timestamp.isoformat()}Z"
    return None


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, to avoid preallocating for a corrupt length."""
    chunks = []
    while length > 0:
        chunks.append(stream.read(min(length, _READ_SIZE)))
        if not chunks[-1]:
            raise EOFError(f"the last {length} declared bytes are missing")
        length -= len(chunks[-1])
    return b"".join(chunks)


@contextmanager
def _open_decompressed(location: str) -> Iterator[io.BufferedIOBase]:
    with io.BufferedReader(task_files.open_input_file(location), _READ_SIZE) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek()[:2] == _GZIP_MAGIC
            else stream
        )
