"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes the session, the previous stage's output, and the directory of Parquet tables.
It preserves all input columns, regardless of their names. Stages that shorten the text update
``n_chars``. Null text is treated as empty, and empty input produces empty output. See each
operator for how it handles null ids and duplicate rows.

Run it with ``spark-submit corpus_pipeline.py <tables directory> <output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.llm.decontamination import remove_contamination
from tallyplane.llm.mixing import cycled_weights, mix_sources
from tallyplane.llm.near_duplicates import drop_near_duplicates
from tallyplane.llm.queries import RECIPE, SOURCE_WEIGHTS, quality_model, read_corpus
from tallyplane.llm.repeated_passages import remove_repeated_passages
from tallyplane.session import build_session
from tallyplane.sources.outputs import (
    require_disjoint_paths,
    require_empty,
    write_new_table,
)
from tallyplane.sources.tables import table_path
from tallyplane.workspace import create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    return quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the first document that has it."""
    return _with_recomputed_n_chars(remove_repeated_passages(docs))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text spans that overlap with an item in the benchmark table in ``sf_dir``."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _with_recomputed_n_chars(remove_contamination(docs, benchmark))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` numbers the repeats."""
    return mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS), RECIPE)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_text),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result to the shared scratch directory."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new or empty folder for the mix, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    require_disjoint_paths(spark, args.output, args.tables)
    require_empty(spark, args.output)
    write_new_table(run(spark, args.tables), args.output)


def _with_recomputed_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


if __name__ == "__main__":
    main()
