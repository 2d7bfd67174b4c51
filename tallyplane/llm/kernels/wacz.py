"""Executor-side I/O for WACZ web archives: write archives, list indexes and read byte ranges."""

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from tallyplane.kernels.batches import split_batches
from tallyplane.llm.kernels.warc import (
    format_record,
    parse_records,
    payload_digest,
    split_http,
)
from tallyplane.llm.kernels.zip_directory import DEFLATED, STORED, Member, read_members

INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "status": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

_DATA = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_LEVEL = 3
_PAGES_PER_ARCHIVE = 200_000
_BATCH_ROWS, _BATCH_BYTES = 1024, 8 * 2**20


def write_drafts(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: datetime,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to hidden, uniquely named staging archives, rolling over when full.

    Yields each file's staging path (``draft``) and final path (``archive``).
    """
    pages = _rows(batches)
    for file_index, first_page in enumerate(pages):
        staging_path = f"{folder}/_{uuid.uuid4().hex}"
        filesystem, path = _resolve_filesystem(staging_path)
        with filesystem.open_output_stream(path) as file, zipfile.ZipFile(
            file, "w"
        ) as zip_file:
            _fill_archive(
                zip_file, chain([first_page], pages), captured_at, archive_bytes
            )
        final_path = (
            f"{folder}/part-{TaskContext.get().partitionId():05d}-{file_index:03d}.wacz"
        )
        yield pa.record_batch({"draft": [staging_path], "archive": [final_path]})


def publish_drafts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename each ``draft`` to its ``archive`` path, unless an earlier task attempt already did."""
    for batch in batches:
        for row in batch.to_pylist():
            (filesystem, src), (_, dst) = _resolve_filesystem(
                row["draft"]
            ), _resolve_filesystem(row["archive"])
            try:
                filesystem.move(src, dst)
            except OSError:
                if not filesystem.get_file_info(dst).is_file:
                    raise
        yield batch


def list_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the index entries of each archive in ``path``, with absolute file offsets."""
    entries = (
        entry for row in _rows(batches) for entry in _read_index_entries(row["path"])
    )
    return _to_record_batches(entries, INDEX_SCHEMA)


def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records referenced by index entries, which must be sorted by archive and offset."""

    def iter_records() -> Iterator[dict]:
        for archive, entries in groupby(_rows(batches), itemgetter("archive")):
            with _open_archive(archive) as file:
                for member, offset, length in _merge_byte_ranges(entries):
                    stream = _decompress_stream(file.get_stream(offset, length), member)
                    for headers, block in parse_records(stream):
                        head, payload = split_http(headers, block)
                        fields = (
                            archive,
                            headers,
                            head,
                            payload,
                            payload_digest(payload),
                        )
                        yield dict(zip(RECORD_SCHEMA.names, fields, strict=True))

    return _to_record_batches(iter_records(), RECORD_SCHEMA)


def _fill_archive(
    zip_file: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    archive_bytes: int,
) -> None:
    """Write pages up to the size or page limit, then write the sorted index and the manifest."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with zip_file.open(zipfile.ZipInfo(_DATA), "w", force_zip64=True) as warc_file:
        for page in pages:
            url, digest = _to_target_uri(page["url"]), payload_digest(page["payload"])
            record = gzip.compress(
                _page_record(page, url, digest, date), _GZIP_LEVEL, mtime=0
            )
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original_id"] else "text/html",
                "status": "200",
                "digest": f"sha1:{digest}",
                "offset": offset,
                "length": len(record),
                "filename": _DATA.rpartition("/")[2],
            }
            index_lines.append(f"{_sort_key(url)} {timestamp} {json.dumps(entry)}\n")
            offset += warc_file.write(record)
            checksum.update(record)
            if offset >= archive_bytes or len(index_lines) == _PAGES_PER_ARCHIVE:
                break
    index = "".join(sorted(index_lines)).encode()
    zip_file.writestr(zipfile.ZipInfo(_INDEX), index)

    contents = [(_DATA, checksum, offset), (_INDEX, hashlib.sha256(index), len(index))]
    resources = [
        {
            "name": path.split("/")[1],
            "path": path,
            "hash": f"sha256:{sha.hexdigest()}",
            "bytes": n,
        }
        for path, sha, n in contents
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    zip_file.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))


def _page_record(page: dict, url: str, digest: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    head = _HTTP_HEAD.format(len(page["payload"])).encode()
    if not page["original_id"]:
        return format_record(headers, head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": _to_target_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, head)


def _to_target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_PUNCTUATION) if url else "about:blank"


def _sort_key(url: str) -> str:
    """Return the SURT-style index sort key: the URL with its hostname labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _read_index_entries(archive: str) -> Iterator[dict]:
    with _open_archive(archive) as file:
        members = list(read_members(file))
        warc_ranges = {}
        for member in (
            member for member in members if re.search(r"\.warc(\.gz)?$", member.name)
        ):
            if member.method != STORED:
                raise ValueError(
                    f"{member.name} is not stored, so it cannot be read by range"
                )
            warc_ranges[member.name.removeprefix("archive/")] = {
                "archive": archive,
                "member": member.name,
                "offset": member.data_offset(file),
                "length": member.stored_bytes,
            }
        unindexed = dict(warc_ranges)
        for member in (
            member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
        ):
            for line in _open_member(file, member):
                if line.strip() and not line.startswith(b"!"):
                    name, entry = _parse_index_entry(line.decode(), warc_ranges)
                    unindexed.pop(name, None)
                    yield entry
        yield from unindexed.values()


def _parse_index_entry(line: str, whole: dict[str, dict]) -> tuple[str, dict]:
    try:
        _, timestamp, json_block = line.split(" ", 2)
        fields = json.loads(json_block)
        name = fields["filename"].removeprefix("archive/")
        member = whole[name]
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (KeyError, ValueError) as error:
        raise ValueError(f"the index line {line[:200]!r} names no record") from error
    if not 0 <= offset <= offset + length <= member["length"]:
        raise ValueError(f"the index line {line[:200]!r} points outside its member")
    metadata = {
        key: str(fields[key]) for key in ("url", "mime", "status") if key in fields
    }
    location = {
        "offset": member["offset"] + offset,
        "length": length,
        "timestamp": timestamp,
    }
    return name, member | metadata | location


def _open_member(file: pa.NativeFile, member: Member) -> BinaryIO:
    stream = file.get_stream(member.data_offset(file), member.stored_bytes)
    if member.method == DEFLATED:
        stream = pa.BufferReader(zlib.decompress(stream.read(), -zlib.MAX_WBITS))
    elif member.method != STORED:
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    return _decompress_stream(stream, member.name)


def _decompress_stream(stream: pa.NativeFile, name: str) -> BinaryIO:
    decompressed = (
        pa.CompressedInputStream(stream, "gzip") if name.endswith(".gz") else stream
    )
    return io.BufferedReader(decompressed, 2**16)


def _merge_byte_ranges(entries: Iterable[dict]) -> Iterator[tuple[str, int, int]]:
    """Coalesce adjacent or overlapping ranges into a single read, so no record is read twice."""
    for member, member_entries in groupby(entries, itemgetter("member")):
        start = end = 0
        for entry in member_entries:
            if entry["offset"] > end:
                if end > start:
                    yield member, start, end - start
                start = entry["offset"]
            end = max(end, entry["offset"] + entry["length"])
        if end > start:
            yield member, start, end - start


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(archive)
    try:
        with filesystem.open_input_file(path) as file:
            yield file
    except (OSError, ValueError, zlib.error) as error:
        raise OSError(f"cannot read {archive}: {error}") from error


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in split_batches(batches, _BATCH_ROWS)
        for row in batch.to_pylist()
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += len(row.get("payload", b""))
        if len(pending) == _BATCH_ROWS or pending_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)
