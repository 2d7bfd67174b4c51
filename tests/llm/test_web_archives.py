import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest

from tallyplane.llm.kernels import wacz
from tallyplane.llm.kernels.warc import format_record
from tallyplane.llm.kernels.zip_directory import read_members
from tallyplane.llm.queries import archived_pages
from tallyplane.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tallyplane.sources.tables import create_local_dataframe
from tests.llm import texts
from tests.support import assert_rows_equal, read_table_rows

_PAGES_SCHEMA = "page_id long, url string, html string"


def _digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _write_archive(
    path, compression=zipfile.ZIP_STORED, skip: int = 0, damage: int | None = None
) -> None:
    """Write a synthetic WACZ file that mimics third-party output, starting at byte offset ``skip``."""
    headers = [
        {"WARC-Type": "resource", "WARC-Target-URI": f"urn:{n}"} for n in range(4)
    ]
    records = [
        format_record(fields, b"body %d" % n) for n, fields in enumerate(headers)
    ]
    compressed = [gzip.compress(record) for record in records[:3]]
    if damage is not None:
        compressed[damage] = bytes(len(compressed[damage]))
    index_lines = ["!meta 0 {}"]
    for n, record in enumerate(compressed):
        byte_range = {
            "offset": str(sum(map(len, compressed[:n]))),
            "length": str(len(record)),
        }
        index_lines.append(
            f"{n} 2020 {json.dumps({'url': f'urn:{n}', 'filename': 'é.warc.gz'} | byte_range)}"
        )
    with open(path, "wb") as file:
        file.seek(skip)
        with zipfile.ZipFile(file, "w") as archive:
            archive.comment = (
                b"PK\x05\x06 is only the start of this comment, and not a record"
            )
            archive.writestr("archive/é.warc.gz", b"".join(compressed), compression)
            archive.writestr("archive/unindexed.warc", records[3])
            archive.writestr(
                "indexes/a.cdx.gz", gzip.compress("\n".join(index_lines[:2]).encode())
            )
            archive.writestr(
                "indexes/b.cdxj", "\n".join(index_lines[2:]), zipfile.ZIP_DEFLATED
            )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages")
    max_id_by_html = {
        page["html"]: page["page_id"]
        for page in sorted(pages, key=lambda p: p["page_id"])
    }
    expected = [
        (page_id, len(html.encode()), _digest(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in ((page["page_id"], page["html"]) for page in pages)
    ]
    assert_rows_equal(archived_pages(spark, sample_dir), expected)


def test_only_one_task_attempt_is_committed(spark, tmp_path, monkeypatch):
    write_drafts = wacz.write_drafts
    publish_drafts = wacz.publish_drafts

    def write_with_abandoned_attempt(batches, **options):
        buffered_batches = list(batches)
        yield from write_drafts(iter(buffered_batches), **options)
        list(write_drafts(iter(buffered_batches), **options | {"archive_bytes": 1}))

    monkeypatch.setattr(wacz, "write_drafts", write_with_abandoned_attempt)
    monkeypatch.setattr(
        wacz, "publish_drafts", lambda rows: publish_drafts(publish_drafts(rows))
    )
    pages = create_local_dataframe(
        spark, [(n, None, f"page {n}") for n in range(5)], _PAGES_SCHEMA
    ).coalesce(1)
    assert write_archives(pages, str(tmp_path)) == 1
    actual = read_records(read_index(spark, str(tmp_path))).select("page_id")
    assert_rows_equal(actual, [(str(n),) for n in range(5)])


def test_edge_case_pages_round_trip_byte_for_byte(any_limits, tmp_path):
    # The last page body and its URL are crafted to look like parts of a WARC record.
    bodies = [
        *texts.EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ]
    rows = [
        (n, "http://example.org/é x\r\nWARC-Type: z", html)
        for n, html in enumerate(bodies)
    ]
    rows += [
        (-1, None, None),
        (None, "", "a"),
        *((n, "u", "hot") for n in (*range(20, 60), 59)),
    ]
    pages = texts.with_conflicting_columns(
        create_local_dataframe(any_limits, rows, _PAGES_SCHEMA)
    )
    subdir = "a b%20"
    num_archives = write_archives(pages, f"{tmp_path}/{subdir}", archive_bytes=2000)
    paths = list((tmp_path / subdir).glob("*.wacz"))
    assert len(paths) == num_archives > 8 and not any(
        zipfile.ZipFile(path).testzip() for path in paths
    )

    records = read_records(read_index(any_limits, f"{tmp_path}/{subdir}"))
    responses = records.filter("record_type = 'response'").selectExpr(
        "page_id", "string(payload)"
    )
    assert_rows_equal(
        responses,
        [(str(n), html) for n, html in (*enumerate(bodies), *[(59, "hot")] * 2)],
    )
    revisits = resolve_revisits(records).filter("record_type = 'revisit'")
    expected = [
        ("-1", "0", ""),
        (None, "4", "a"),
        *((str(n), "59", "hot") for n in range(20, 59)),
    ]
    assert_rows_equal(
        revisits.select(
            "page_id", "original_page_id", "payload_bytes", "payload_digest"
        ),
        [
            (page_id, original_id, len(html), _digest(html))
            for page_id, original_id, html in expected
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_local_dataframe(
        spark, [(n, "u", "x" * (2 + n % 2)) for n in range(4)], _PAGES_SCHEMA
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    records = read_records(read_index(spark, str(tmp_path)))
    assert_rows_equal(
        records.filter("record_type = 'revisit'").select("page_id"), [("1",)]
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


@pytest.mark.parametrize("skip", [0, 5 * 2**30])
def test_reads_third_party_archives_including_offsets_over_4_gib(spark, tmp_path, skip):
    _write_archive(tmp_path / "crawl.wacz", skip=skip)
    records = read_records(read_index(spark, str(tmp_path))).selectExpr(
        "url", "string(payload)"
    )
    assert_rows_equal(records, [(f"urn:{n}", f"body {n}") for n in range(4)])


def test_zip64_sizes_and_counts(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    contents = {f"{n}.txt": b"x" * 7 * n for n in range(5)}
    with zipfile.ZipFile(tmp_path / "wide.zip", "w") as archive:
        for name, content in contents.items():
            archive.writestr(name, content)
    with pa.OSFile(str(tmp_path / "wide.zip")) as file:
        actual = {
            m.name: file.read_at(m.stored_bytes, m.data_offset(file))
            for m in read_members(file)
        }
    assert actual == contents


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    _write_archive(tmp_path / "crawl.wacz", damage=1)
    entries = read_index(spark, str(tmp_path))
    selected = read_records(entries.filter("url != 'urn:1'")).select("url")
    assert_rows_equal(selected, [("urn:0",), ("urn:2",)])
    with pytest.raises(Exception, match="cannot read .*crawl.wacz"):
        read_records(entries).collect()


def test_unreadable_archive_error_includes_filename(spark, tmp_path):
    _write_archive(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "deflated.wacz").read_bytes()[:100])
    for name, reason in [("deflated", "is not stored"), ("cut", "no ZIP directory")]:
        with pytest.raises(Exception, match=f"{name}.wacz.*{reason}"):
            read_index(spark, f"{tmp_path}/{name}.wacz").collect()


def test_empty_table_writes_no_archives(spark, tmp_path):
    assert (
        write_archives(create_local_dataframe(spark, [], _PAGES_SCHEMA), str(tmp_path))
        == 0
    )
    assert (
        resolve_revisits(read_records(read_index(spark, str(tmp_path)))).collect() == []
    )
