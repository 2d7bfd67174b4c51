"""Popularity rankings for entities with a metric, a category and a delimited list of tags.

All rankings sort null metrics last and break ties by text in code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.text import is_non_empty
from tallyplane.operators.ranking import top_k, top_k_per_group
from tallyplane.operators.reshape import non_empty_items


def ranking_order(metric: str, *ties: str) -> list[Column]:
    """Return the sort order: ``metric`` descending, then ``ties`` ascending, nulls last."""
    return [F.desc_nulls_last(metric), *map(F.asc_nulls_last, ties)]


def top_entity(df: DataFrame, entity: str, metric: str) -> DataFrame:
    """Return the entity and metric of the single row with the highest metric."""
    return top_k(df.select(entity, metric), ranking_order(metric, entity), 1)


def count_tags(df: DataFrame, tags: str, sep: str = ";") -> DataFrame:
    """Count the occurrences of each non-empty ``tag`` as ``tag_cnt``."""
    exploded_df = non_empty_items(df.select(tags), tags, "tag", sep)
    return exploded_df.groupBy("tag").agg(F.count("*").alias("tag_cnt"))


def top_tags(df: DataFrame, tags: str, k: int = 1, sep: str = ";") -> DataFrame:
    """Return the ``k`` most frequent tags. Also supports streaming in complete output mode."""
    return top_k(count_tags(df, tags, sep), ranking_order("tag_cnt", "tag"), k)


def top_entities_in_top_tags(
    df: DataFrame,
    entity: str,
    metric: str,
    tags: str,
    n_tags: int = 10,
    n_rows: int = 10,
    sep: str = ";",
) -> DataFrame:
    """Return the entities in the top ``n_rows`` occurrences of the ``n_tags`` most frequent tags.

    An entity with several of those tags occupies several ``places``, so the result may have fewer
    than ``n_rows`` entities. For a separate ranking per tag, see :func:`top_entities_per_tag`.
    """
    top_tags_df = top_tags(df, tags, n_tags, sep)
    return top_entities_in_chart(df, entity, metric, tags, top_tags_df, n_rows, sep)


def top_entities_in_chart(
    df: DataFrame,
    entity: str,
    metric: str,
    tags: str,
    top_tags_df: DataFrame,
    n_rows: int = 10,
    sep: str = ";",
) -> DataFrame:
    """Compute :func:`top_entities_in_top_tags` from a precomputed :func:`top_tags` result."""
    exploded_df = non_empty_items(df.select(entity, metric, tags), tags, "tag", sep)
    filtered_df = exploded_df.join(F.broadcast(top_tags_df), "tag", "left_semi")
    top_rows = top_k(filtered_df, ranking_order(metric, entity), n_rows)
    return top_rows.groupBy(entity).agg(F.count("*").alias("places"))


def top_n_distribution(
    df: DataFrame, category: str, metric: str, ties: Sequence[str] = (), n: int = 100
) -> DataFrame:
    """Count the top ``n`` categorized rows per category as ``cnt``, in descending order."""
    categorized_df = df.filter(is_non_empty(category))
    top_rows = top_k(categorized_df, ranking_order(metric, *ties, category), n)
    counts = top_rows.groupBy(category).agg(F.count("*").alias("cnt"))
    return counts.orderBy(*ranking_order("cnt", category))


def top_entities_per_tag(
    df: DataFrame, entity: str, metric: str, tags: str, k: int = 10, sep: str = ";"
) -> DataFrame:
    """Return the top ``k`` distinct entities per tag, ranked by their maximum metric."""
    exploded_df = non_empty_items(df.select(entity, metric, tags), tags, "tag", sep)
    max_metrics = exploded_df.groupBy("tag", entity).agg(F.max(metric).alias(metric))
    return top_k_per_group(max_metrics, ["tag"], ranking_order(metric, entity), k)
