"""Tests that run each CLI command on small synthetic files."""

import math

import pytest

from tallyplane.cli import main
from tests.support import assert_rows_equal, read_part_files, write_files


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses its printed table into rows of cells."""

    def run_command(*args):
        main([str(arg) for arg in args])
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.split("|")[1:-1]] for line in table_lines[1:]
        ]

    return run_command


@pytest.fixture
def exports(tmp_path):
    files = {
        "a.csv": 'name,price\n"x\ny",1\nz,3\n',
        "b.csv": "name,price\nu,5\nv,n/a\nw,7\n",
    }
    return write_files(tmp_path / "exports", files)


def test_variance_overwrites_mean_output(run, exports, tmp_path):
    run("mean", exports, tmp_path / "out", "--field", 1)
    assert read_part_files(tmp_path / "out") == "4\t4.0\n"
    run("variance", exports, tmp_path / "out", "--field", 1)
    assert read_part_files(tmp_path / "out") == f"4\t4.0\t{20 / 3}\t6.0\n"


def test_merged_summaries_match_describe(run, exports, tmp_path):
    for name in "ab":
        run(
            "summaries",
            f"{exports}/{name}.csv",
            tmp_path / "summaries" / name,
            "--field",
            1,
        )
    (merged_stats,) = run(
        "merge-summaries", tmp_path / "summaries" / "*", tmp_path / "out"
    )
    (direct_stats,) = run("describe", exports, "price")
    assert list(map(float, merged_stats[:3])) == pytest.approx(
        list(map(float, direct_stats))
    )
    with pytest.raises(Exception, match="price is not a number: 'n/a'"):
        run("describe", exports, "price", "--strict")


def test_ingest_counts_quarantined_records(run, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": "x,y\n1,2\n3\n"})
    assert run("ingest", source, tmp_path / "table") == [["a.csv", "1"]]


def test_copy_and_preview(run, exports, tmp_path):
    run("copy", exports, tmp_path / "copy")
    last_lines = run("preview", tmp_path / "copy", "--tail", "--lines", 1)
    assert last_lines == [["a.csv", "4", "z,3"], ["b.csv", "4", "w,7"]]


def test_artist_report(run, tmp_path):
    source = write_files(
        tmp_path, {"a.csv": "header\n1,,A,,X,,pop; rock,5,1,\n2,,B,,X,,pop,3,9,\n"}
    )
    assert sorted(run("artist-report", source, "reported_artists")) == [
        ["countries", "X", "2"],
        ["tag_artists", "A", "2"],
        ["tag_artists", "B", "1"],
        ["top_artist", "B", "9"],
        ["top_tag", "pop", "2"],
    ]


def test_train_and_score(run, tmp_path):
    files = {"train.csv": "x,y\n1,1\n1,1\n,8\n1,3\n1,3\n", "test.csv": "x\n4\nnan\n1\n"}
    write_files(tmp_path, files)
    paths = [tmp_path / name for name in ("train.csv", "test.csv", "out")]
    folds = run("train-and-score", *paths, "--folds", 2)
    assert_rows_equal(
        [map(float, fold) for fold in folds],
        [(0.0, 2.0, 2.0, 2.0), (1.0, 2.0, 2.0, 2.0)],
    )
    assert read_part_files(tmp_path / "out") == "8.0\n\n2.0\n"
    with pytest.raises(ValueError, match="2 columns for 1 features"):
        run("train-and-score", paths[0], paths[0], paths[2])
    with pytest.raises(SystemExit):
        run("train-and-score", *paths[:2])


def test_tfidf(spark, run, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv": 'Review,Rating\n"Good,  good",5\nbad,1\n'}
    )
    run("tfidf", source, "Review", tmp_path / "out")
    tfidf_df = spark.read.parquet(str(tmp_path / "out"))
    assert tfidf_df.columns == ["doc_id", "t_", "t_bad", "t_good"]
    idf = math.log(2)
    assert_rows_equal(tfidf_df, [(0, idf / 3, 0.0, 2 * idf / 3), (1, 0.0, idf, 0.0)])


def test_listed_query_runs_and_writes_output(spark, run, capsys, odd_dir, tmp_path):
    main(["queries"])
    assert "\ntag_most_popular: The most used tag" in capsys.readouterr().out
    ((tag, count),) = run("query", "tag_most_popular", odd_dir, "--output", tmp_path)
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(tag, int(count))])


def test_query_does_not_overwrite_existing_output(run, odd_dir, tmp_path):
    write_files(tmp_path, {"part-00000": "earlier"})
    with pytest.raises(FileExistsError, match="not empty"):
        run("query", "tag_most_popular", odd_dir, "--output", tmp_path)
    assert read_part_files(tmp_path) == "earlier"
