"""Select each group's most representative document by cosine similarity to the group centroid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.numbers import rounded_sort_key
from tallyplane.functions.text import NON_EMPTY_TOKENIZER, Tokenizer
from tallyplane.kernels.sparse import dots_with_group_sum
from tallyplane.operators.joins import join_lookup
from tallyplane.operators.ranking import first_per_group
from tallyplane.operators.text_vectors import document_vectors
from tallyplane.settings import tile_rows
from tallyplane.workspace import checkpoint


def find_representative_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    group_col: str,
    tokenizer: Tokenizer = NON_EMPTY_TOKENIZER,
) -> DataFrame:
    """Return the document closest to each group's centroid, with ``n_docs`` and its ``cosine``.

    Documents with a null group or a zero vector are excluded. The rest are shuffled once, by
    group. Large groups are salted into slices, and each slice receives the other slices' sums for
    its terms.
    """
    doc_vectors = document_vectors(
        docs.select(id_col, group_col, text_col), id_col, text_col, tokenizer
    ).frame
    vectors = doc_vectors.toDF("id", "group", "features").filter("group IS NOT NULL")
    salted = _assign_slices(vectors)
    combined = salted.unionByName(
        _sums_of_other_slices(salted), allowMissingColumns=True
    )
    dot_products = checkpoint(
        combined.repartition("group", "slice")
        .sortWithinPartitions("group", "slice")
        .mapInArrow(
            dots_with_group_sum, combined.selectExpr("group", "id", "0D AS dot").schema
        )
        .filter("id IS NOT NULL")
    )
    # The squared norm of a vector sum equals the sum of each vector's dot product with it.
    group_stats = dot_products.groupBy("group").agg(
        F.count("*").alias("n_docs"), F.sum("dot").alias("square")
    )
    similarities = join_lookup(
        dot_products, group_stats, ["group"], weight="n_docs"
    ).selectExpr("group", "n_docs", "id", "dot / sqrt(square) AS cosine")
    representatives = first_per_group(
        similarities, ["group"], [rounded_sort_key("cosine").desc(), "id"]
    )
    return representatives.toDF(group_col, "n_docs", id_col, "cosine")


def _assign_slices(vectors: DataFrame) -> DataFrame:
    """Add a salt column ``slice`` to split large groups; it is -1 for groups that fit in one task."""
    rows_per_slice = tile_rows(vectors.sparkSession)
    large_groups = (
        vectors.groupBy("group").count().filter(F.col("count") > rows_per_slice)
    )
    with_counts = join_lookup(
        vectors, large_groups, ["group"], weight="count", how="left"
    )
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / rows_per_slice))
    return with_counts.withColumn("slice", F.coalesce(salt, F.lit(-1))).drop("count")


def _sums_of_other_slices(salted: DataFrame) -> DataFrame:
    """For each slice and term, return its sum over the group's other slices as a one-entry vector."""
    entries = F.inline(F.arrays_zip("features.indices", "features.values")).alias(
        "index", "value"
    )
    slice_sums = checkpoint(
        salted.filter("slice >= 0")
        .select("group", "slice", entries)
        .groupBy("group", "slice", "index")
        .agg(F.sum("value").alias("own"))
    )
    group_sums = slice_sums.groupBy("group", "index").agg(
        F.sum("own").alias("total"), F.count("*").alias("slices")
    )
    shared_terms = join_lookup(
        slice_sums, group_sums.filter("slices > 1"), ["group", "index"], weight="slices"
    )
    other_slices_expr = (
        "struct(array(index) AS indices, array(total - own) AS values) AS features"
    )
    return shared_terms.selectExpr("group", "slice", other_slices_expr)
