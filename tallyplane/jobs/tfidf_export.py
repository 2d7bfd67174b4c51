"""Compute the TF-IDF matrix of a text column in CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.text import quoted
from tallyplane.operators.ranking import with_row_id
from tallyplane.operators.term_matrices import tfidf_matrix
from tallyplane.sources.csv_files import DEFAULT_CSV, CsvFormat, scan_csv
from tallyplane.sources.file_order import FILE_NAME, SCAN_POSITION_COLUMNS, scan_order
from tallyplane.sources.outputs import require_disjoint_paths, overwrite_table


def tfidf_job(
    spark: SparkSession,
    source: str,
    text_col: str,
    output: str,
    vocab_size: int = 100,
    layout: CsvFormat = DEFAULT_CSV,
) -> DataFrame:
    """Write the document-term matrix of ``text_col`` as Parquet, and read it back.

    Rows are sorted by ``doc_id``, a zero-based id assigned by file name and then position in the
    file. Each ``t_<term>`` column holds one term's scores. Existing output is overwritten.
    """
    require_disjoint_paths(spark, output, source)
    records = scan_csv(spark, source, layout, places=True)
    texts = records.select(
        F.col(quoted(text_col)).alias("text"), FILE_NAME, *SCAN_POSITION_COLUMNS
    )
    docs = with_row_id(texts, "doc_id", [FILE_NAME, *scan_order()])
    return overwrite_table(
        tfidf_matrix(docs, "doc_id", "text", vocab_size, is_sorted=True), output
    )
