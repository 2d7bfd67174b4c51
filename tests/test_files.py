"""Tests for readers and writers using files on disk. The malformed records are synthetic."""

import csv
import io
import math

import pytest
from pyspark.sql import functions as F

from tallyplane.jobs.csv_ingest import ingest_csv
from tallyplane.jobs.csv_statistics import mean_job
from tallyplane.operators.ranking import with_row_id
from tallyplane.operators.validation import assign_folds_in_file_order
from tallyplane.sources import csv_files, delimited, text_files
from tallyplane.sources.csv_files import DEFAULT_CSV, SINGLE_LINE_CSV, CsvFormat
from tallyplane.sources.file_order import (
    SCAN_POSITION_COLUMNS,
    path_sort_key,
    scan_order,
)
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, read_part_files, write_files

LINES_SCHEMA = "file_name string, line_id bigint, line string"
STRICT_CSV = CsvFormat(strict_quotes=True)


@pytest.mark.parametrize("layout", [DEFAULT_CSV, STRICT_CSV])
def test_ingest_parses_quotes_and_quarantines_wrong_field_counts(
    spark, tmp_path, layout
):
    text = 'id,name\n1,"a, ""b""\nc\\"\n\n2\n3,x,y\n4,\n'
    source = write_files(tmp_path / "in", {"a b+c.csv": text})
    valid_df, quarantined_df = ingest_csv(spark, source, str(tmp_path / "out"), layout)
    assert_rows_equal(
        valid_df, [("1", 'a, "b"\nc\\', "a b+c.csv"), ("4", None, "a b+c.csv")]
    )
    actual = quarantined_df.select("file_name", csv_files.MALFORMED)
    assert_rows_equal(actual, [("a b+c.csv", "2"), ("a b+c.csv", "3,x,y")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("layout", [DEFAULT_CSV, SINGLE_LINE_CSV, STRICT_CSV])
def test_reads_csv_column_by_position(spark, tmp_path, line_end, layout):
    records = ["id,price", '"a,b",10', "short", "c, 20 ,extra", 'd,"30"', ""]
    source = write_files(tmp_path, {"a.csv": line_end.join(records)})
    actual = csv_files.scan_csv_column(spark, source, 1, layout).select("value")
    assert_rows_equal(actual, [("price",), ("10",), (None,), (" 20 ",), ("30",)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_can_span_input_splits(cramped, tmp_path, line_end):
    notes = ["plain", "two\nlines", '"\n"\n', "a\r\n\nb,c", 'say "hi"']
    rows = [(str(n), notes[n % 5], notes[n % 3]) for n in range(600)]
    rows[300] = ("300", "a field longer than a whole split\n" * 300, "end")
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("id", "first note", "last"), *rows]
    )
    source = write_files(tmp_path, {"big.csv": buffer.getvalue()})
    df = csv_files.scan_csv(cramped, source, STRICT_CSV, places=True)
    assert df.select(*SCAN_POSITION_COLUMNS[:2]).distinct().count() > 5
    expected = [(*row, None, "big.csv", index) for index, row in enumerate(rows)]
    assert_rows_equal(
        with_row_id(df, "pos", scan_order()).drop(*SCAN_POSITION_COLUMNS), expected
    )


def test_numeric_csv_allows_missing_values_and_special_characters_in_headers(
    spark, tmp_path
):
    text = f"id,GRE Score,a.b \r\n{2**62 + 1},1.5,\r\n2,NaN,-inf\r\n"
    actual = csv_files.scan_numeric_csv(
        spark, write_files(tmp_path, {"a.csv": text}), key="id"
    )
    assert actual.columns == ["id", "GRE Score", "a.b "]
    assert_rows_equal(actual, [(2**62 + 1, 1.5, None), (2, math.nan, -math.inf)])


@pytest.mark.parametrize(
    ("record", "message"), [("1,high", "y is not a number: 'high'"), ("1", "MALFORMED")]
)
def test_numeric_csv_rejects_invalid_records(spark, tmp_path, record, message):
    source = write_files(tmp_path, {"a.csv": f"x,y\n{record}\n"})
    with pytest.raises(Exception, match=message):
        csv_files.scan_numeric_csv(spark, source).select("x").collect()


def test_tsv_round_trip_is_lossless_and_overwrites_existing_output(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, -math.inf, math.nan, None]
    rows = list(zip(["a\tb", ' "q" ', "#c", "d\\", None], values, strict=True))
    df = create_local_dataframe(spark, rows, "name string, x double")
    csv_files.write_tsv(spark.range(50), str(tmp_path))
    csv_files.write_tsv(df, str(tmp_path))
    assert_rows_equal(csv_files.read_tsv(spark, str(tmp_path), df.schema), rows, rel=0)


def test_output_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"in/part-0.csv": "1\n", "other/notes.txt": "keep me"})
    for output in (tmp_path, tmp_path / "in", tmp_path / "in" / "out"):
        with pytest.raises(ValueError, match="overlaps the input"):
            mean_job(spark, str(tmp_path / "in"), str(output), 0)
    with pytest.raises(ValueError, match="overlaps the input"):
        mean_job(spark, str(tmp_path / "i*"), str(tmp_path / "in"), 0)
    with pytest.raises(FileExistsError, match="notes.txt"):
        mean_job(spark, str(tmp_path / "in"), str(tmp_path / "other"), 0)
    assert sorted(path.name for path in tmp_path.rglob("*.*")) == [
        "notes.txt",
        "part-0.csv",
    ]


def test_predictions_round_trip_preserves_order_and_nulls(any_limits, tmp_path):
    df = any_limits.range(0, 6, numPartitions=3).selectExpr(
        "id", "nullif(id / 2, 1) prediction"
    )
    csv_files.write_predictions(df, str(tmp_path), [F.desc("id")])
    assert read_part_files(tmp_path) == "2.5\n2.0\n1.5\n\n0.5\n0.0\n"
    expected = enumerate([2.5, 2.0, 1.5, None, 0.5, 0.0], 1)
    assert_rows_equal(csv_files.read_predictions(any_limits, str(tmp_path)), expected)


def test_load_table_ignores_quoting_and_overwrites_by_default(spark, tmp_path):
    source = write_files(
        tmp_path, {"a": 'h,h,h\n"x,y",1,extra\n\n pad ,,n/a\nh,h,h\n', "b": "h\n"}
    )
    expected = [
        ('"x', 'y"', 1),
        ("", None, None),
        (" pad ", "", None),
        ("h", "h", None),
    ]
    with delimited.scratch_table(
        spark, "sample", "a string, b string, c int"
    ) as table_name:
        delimited.load_table(spark, source, table_name)
        assert_rows_equal(delimited.load_table(spark, source, table_name), expected)
        assert_rows_equal(
            delimited.load_table(spark, source, table_name, overwrite=False),
            expected * 2,
        )
        assert spark.sql(f"SELECT sum(c) FROM {table_name}").first()[0] == 2
    assert not spark.catalog.tableExists(table_name)


def test_multi_split_read_preserves_line_order_and_skips_header_once(cramped, tmp_path):
    files = {
        "big.txt": [f"é {n}" if n % 7 else "" for n in range(3000)],
        "small.txt": ["h", "x"],
    }
    source = write_files(
        tmp_path / "in", {k: "\n".join(v) + "\n" for k, v in files.items()}
    )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    expected_body = [
        (line, name) for name, line_number, line in expected if line_number > 1
    ]
    with text_files.text_body(cramped, source) as actual:
        assert_rows_equal(actual, expected_body)

    text_files.copy_text(cramped, source, str(tmp_path / "copy"))
    assert len(list((tmp_path / "copy").rglob("part-*"))) > 5
    for folder in (source, str(tmp_path / "copy")):
        assert_rows_equal(text_files.read_text_files(cramped, folder), expected)


def test_large_file_is_written_in_parts_with_repeated_header(cramped, tmp_path):
    rows = [
        ("big", line_id, f"row {line_id}" if line_id else "header")
        for line_id in range(90)
    ]
    output_dir = tmp_path / "out"
    text_files.write_text_files(
        create_local_dataframe(cramped, rows, LINES_SCHEMA),
        str(output_dir),
        repeat_header=True,
    )
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.rglob("part-*"))
    ]
    assert [lines[0] for lines in parts] == ["header"] * 3
    assert [line for lines in parts for line in lines[1:]] == [
        row[2] for row in rows[1:]
    ]


def test_part_files_sort_numerically(spark):
    paths = [("/out/part-00009-a",), ("/out/part-99999-a",), ("/out/part-100000-a",)]
    df = create_local_dataframe(spark, paths[::-1], "path string")
    assert df.orderBy(path_sort_key(F.col("path"))).collect() == paths


@pytest.mark.parametrize("layout", [DEFAULT_CSV, SINGLE_LINE_CSV, STRICT_CSV])
def test_rejects_files_with_mismatched_column_order(spark, tmp_path, layout):
    files = {"a.csv": "price,nights\n100,2\n", "b.csv": "nights,price\n2,100\n"}
    source = write_files(tmp_path, files)
    dfs = csv_files.scan_csv(spark, source, layout), csv_files.scan_numeric_csv(
        spark, source
    )
    for df in dfs:
        with pytest.raises(Exception, match="header does not conform"):
            df.select("price").collect()


@pytest.mark.parametrize("layout", [DEFAULT_CSV, SINGLE_LINE_CSV, STRICT_CSV])
@pytest.mark.parametrize(
    ("header", "names"),
    [(",a,A", ["_c0", "a1", "A2"]), ('\ufeffa,"b,", c', ["a", "b,", " c"])],
)
def test_edge_case_headers_produce_valid_column_names(
    spark, tmp_path, layout, header, names
):
    source = write_files(tmp_path, {"a.csv": f"{header}\n1,2,3\n"})
    df = csv_files.scan_csv(spark, source, layout)
    assert df.columns[:3] == names
    assert_rows_equal(df, [("1", "2", "3", None, "a.csv")])


@pytest.mark.parametrize(
    "damage", ['1,5" nail\n2,x\n3,7" nail\n', '1,"never closed\n2,x\n']
)
def test_strict_scan_rejects_stray_quotes(spark, tmp_path, damage):
    source = write_files(tmp_path, {"a.csv": f"id,name\n{damage}"})
    with pytest.raises(Exception, match="a stray quote in .*a.csv"):
        csv_files.scan_csv(spark, source, STRICT_CSV).collect()


def test_copy_and_read_preserve_leading_byte_order_mark(any_limits, tmp_path):
    files = {
        "ended": "\ufeffa\n\ufeffb\n" * 900,
        "open": "\ufeff\ufeffa\nb",
        "plain": "a\n\n",
    }
    source = write_files(tmp_path / "in", files)
    text_files.copy_text(any_limits, source, str(tmp_path / "copy"))
    expected = [
        (name, *line)
        for name in files
        for line in enumerate(files[name].splitlines(), 1)
    ]
    assert_rows_equal(
        text_files.read_text_files(any_limits, str(tmp_path / "copy")), expected
    )
    parts = sorted((tmp_path / "copy" / "file_name=ended").rglob("part-*"))
    assert b"".join(part.read_bytes() for part in parts) == files["ended"].encode()


def test_folds_are_assigned_in_file_and_split_order(cramped, tmp_path):
    values_by_file = {
        "a.csv": range(7),
        "b.csv": range(7, 2999),
        "c.csv": range(2999, 3004),
    }
    files = {
        name: "\n".join(["n", *map(str, values)])
        for name, values in values_by_file.items()
    }
    df = csv_files.scan_numeric_csv(cramped, write_files(tmp_path, files)).filter(
        "n % 2 = 0"
    )
    expected = [(2.0 * n, n // 300 if n < 1500 else -1) for n in range(1502)]
    assert_rows_equal(assign_folds_in_file_order(df), expected)
