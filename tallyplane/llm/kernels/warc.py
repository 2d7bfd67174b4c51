"""Serialize and parse WARC (Web ARChive, ISO 28500) records."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return _BLANK_LINE.join([_LINE_END.join(map(str.encode, lines)), block, b""])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (with lowercased names) and content block of each record in the stream."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version_line[:20]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                headers[name] = value.strip(" \t")
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is cut short"
            )
        yield headers, block


def split_http(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP head (``None`` if absent) and the undecoded payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, _, payload = block.partition(_BLANK_LINE)
    if b"\n\n" in head:
        head, _, payload = block.partition(b"\n\n")
    return head.decode("latin-1"), payload
