"""Run the library's jobs on files: ``python -m tallyplane <command> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyplane.jobs import artists, csv_statistics
from tallyplane.jobs.csv_ingest import ingest_csv
from tallyplane.jobs.tfidf_export import tfidf_job
from tallyplane.jobs.train_and_score import train_and_score
from tallyplane.operators.ranking import preview
from tallyplane.plans.catalog import discover_queries
from tallyplane.session import build_session
from tallyplane.sources.csv_files import CsvFormat
from tallyplane.sources.outputs import (
    require_disjoint_paths,
    require_empty,
    write_new_table,
)
from tallyplane.sources.text_files import copy_text, read_text_files

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _mean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the count and mean of one field of CSV files."""
    return csv_statistics.mean_job(
        spark, args.source, args.output, args.field, _build_csv_format(args)
    )


def _variance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the count, mean and variance of one field of CSV files."""
    return csv_statistics.variance_job(
        spark, args.source, args.output, args.field, _build_csv_format(args)
    )


def _summaries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a mergeable summary of one field for each CSV file."""
    return csv_statistics.summaries_job(
        spark, args.source, args.output, args.field, _build_csv_format(args)
    )


def _merge_summaries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge summaries that earlier runs wrote, without reading their CSV files again."""
    return csv_statistics.merge_summaries_job(spark, args.source, args.output)


def _describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the count, mean and variance of a CSV column named by its header."""
    return csv_statistics.named_column_moments(
        spark, args.source, args.column, args.strict, _build_csv_format(args)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into a new Parquet folder, and count the quarantined records."""
    result = ingest_csv(spark, args.source, args.output, _build_csv_format(args))
    return result.quarantined.groupBy("file_name").count()


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy text files to a new folder."""
    copy_text(spark, args.source, args.destination)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the first or last lines of every text file."""
    lines = read_text_files(spark, args.source)
    preview_df = preview(lines, "line_no", args.lines, args.tail, by=["file_name"])
    return preview_df.drop("place").orderBy("file_name", "line_no")


def _artist_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load an artists dump into a table, replacing its rows, and show the popularity charts."""
    return artists.popularity_report(
        artists.load_artists(spark, args.source, args.table)
    )


def _train_and_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate and fit least squares, then write a prediction for each test row."""
    return train_and_score(spark, args.train, args.test, args.output, args.folds)


def _tfidf(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the document-by-term TF-IDF matrix of a CSV column as Parquet."""
    matrix = tfidf_job(
        spark,
        args.source,
        args.column,
        args.output,
        args.terms,
        _build_csv_format(args),
    )
    return matrix.orderBy("doc_id")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    if args.output:
        require_disjoint_paths(spark, args.output, args.tables)
        require_empty(spark, args.output)
    result = discover_queries()[args.name](spark, args.tables)
    return write_new_table(result, args.output) if args.output else result


def _format_query_list() -> str:
    queries = discover_queries().items()
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries
    )


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(args.sep, not args.single_line, args.strict_quotes)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyplane", description="Run a job on files, with Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="command", required=True
    )

    def add_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        return subparser

    def add_csv_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, "source", *positional)
        subparser.add_argument("--sep", default=",", help="the field separator")
        subparser.add_argument(
            "--single-line",
            action="store_true",
            help="no field holds a line break, so several tasks can share a large file",
        )
        subparser.add_argument(
            "--strict-quotes",
            action="store_true",
            help="quotes follow RFC 4180, so tasks can share a large file despite line breaks",
        )
        return subparser

    for name, command in [
        ("mean", _mean),
        ("variance", _variance),
        ("summaries", _summaries),
    ]:
        add_csv_command(name, command, "output").add_argument(
            "--field",
            type=int,
            default=csv_statistics.PRICE_FIELD,
            help="position, from 0",
        )
    add_command("merge-summaries", _merge_summaries, "source", "output")
    add_csv_command("describe", _describe, "column").add_argument(
        "--strict", action="store_true", help="fail on a value that is not a number"
    )
    add_csv_command("ingest", _ingest, "output")
    add_command("copy", _copy, "source", "destination")
    preview_parser = add_command("preview", _preview, "source")
    preview_parser.add_argument("--lines", type=int, default=20, help="lines per file")
    preview_parser.add_argument(
        "--tail", action="store_true", help="take them from the end"
    )
    add_command("artist-report", _artist_report, "source", "table").set_defaults(
        show=200
    )
    add_command(
        "train-and-score", _train_and_score, "train", "test", "output"
    ).add_argument("--folds", type=int, default=5, help="number of validation folds")
    add_csv_command("tfidf", _tfidf, "column", "output").add_argument(
        "--terms", type=int, default=100, help="size of the vocabulary"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("tables")
    query_parser.add_argument(
        "--output", help="a new or empty folder for the result, as Parquet"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        print(_format_query_list())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyplane").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None:
        result.show(args.show, truncate=False)
