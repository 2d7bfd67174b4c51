"""Predefined queries over a directory with the documents, labels, benchmark and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.llm import web_archives
from tallyplane.llm.decontamination import find_contamination
from tallyplane.llm.language_model import train_language_model
from tallyplane.llm.mixing import MixConfig, cycled_weights, plan_mix
from tallyplane.llm.near_duplicates import near_duplicate_classes
from tallyplane.llm.quality import QualityModel, fit_quality_model
from tallyplane.llm.repeated_passages import find_repeated_passages
from tallyplane.llm.rows import text_or_empty
from tallyplane.llm.token_counts import count_tokens
from tallyplane.sources.tables import repartition_for_parallelism, table_path
from tallyplane.workspace import create_scratch_folder

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
RECIPE = MixConfig(volume=1.5, max_epochs=2)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table with all its columns, repartitioning it if parallelism would be too low."""
    path = table_path(data_dir, table_name)
    return repartition_for_parallelism(spark.read.parquet(path), path)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the smallest id among its exact and near duplicates."""
    return near_duplicate_classes(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    item_ids = F.sort_array(F.col("items").cast("array<string>"))
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on two thirds of the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~_in_fold(1, of=3)
    )
    return fit_quality_model(read_corpus(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag the third whose labels were held out."""
    return (
        quality_model(spark, data_dir)
        .score(read_corpus(spark, data_dir))
        .select(
            "doc_id",
            _in_fold(1, of=3).alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    return count_tokens(read_corpus(spark, data_dir), TOKENIZER).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document containing them."""
    deduplicated = find_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.size("spans").alias("n_spans"), "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix 1.5 times the size of the corpus, with at most two copies of each document."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS), RECIPE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    held_out = _in_fold(2, of=7).alias("held_out")
    docs = read_corpus(spark, data_dir).select("doc_id", held_out, "text")
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, deduplicating identical payloads, and list the archived records."""
    folder = create_scratch_folder(spark, "archives")
    web_archives.write_archives(read_corpus(spark, data_dir, "pages"), folder)
    records = web_archives.read_records(web_archives.read_index(spark, folder))
    return web_archives.resolve_revisits(records).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").cast("long").alias("refers_to"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of a document's id maps to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
