"""Mix sources to target weights with pivotal sampling, using only DataFrame operations.

All documents in a source have the same expected number of copies. The integer part is always
included. Fractional parts use pairwise dependent rounding: mass (expected word count) moves from
one document to the other, randomly and without bias, until one of them rounds to zero or one copy.
The other is the residual and is paired with the next document. Bounded-size groups run in parallel
and each passes its residual up an aggregation tree, so a source of any size deviates from its
target by at most half a document. See Deville and Tille, "Unequal probability sampling without
replacement through a splitting method" (1998).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.llm.rows import (
    column,
    document_key,
    split_hot_keys,
    text_or_empty,
    unpack,
)
from tallyplane.operators.joins import null_safe_join
from tallyplane.operators.ranking import first_per_group, number_rows
from tallyplane.settings import SHUFFLE_PARTITIONS, tile_rows
from tallyplane.workspace import checkpoint, measure


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``volume`` times the corpus word count.

    ``max_epochs`` caps the copies per document. ``fan_in`` is the approximate number of documents
    or residuals processed by each node of the aggregation tree.
    """

    volume: float = 1.0
    max_epochs: int = 4
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError(
                "volume, max_epochs and fan_in must be at least 0, 1 and 2"
            )


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    numbered = number_rows(sources, [F.asc_nulls_last("source")]).frame
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("pos") % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Sizes and ``taken`` count words separated by ASCII whitespace. The configured volume is
    allocated in proportion to each ``source``'s ``weight`` in ``weights``. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Null
    is its own source. Sources without a positive weight and null or empty texts are not sampled.

    The result depends on the rows and the seed, not on row order or partitioning. Rows with the
    same id, source and text are each counted and split their copies evenly. Ids may be null or
    non-unique.
    """
    plan, max_duplicates = _plan_copies(
        docs, weights, config, id_col, text_col, source_col
    )
    copies = F.expr("(copies + copy - 1) div rows")
    return _replicate_rows(plan, F.col("rows"), max_duplicates).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each document according to :func:`plan_mix`, with a 1-based index in ``copy``."""
    plan, max_duplicates = _plan_copies(
        docs, weights, config, id_col, text_col, source_col
    )
    key = _key(docs, id_col, text_col, source_col)
    deduplicated = first_per_group(
        docs.select(key, F.struct("*").alias("row")), ["doc"], ["doc"]
    )
    sampled = deduplicated.join(plan.filter("copies > 0"), "doc")
    replicated = _replicate_rows(
        sampled, F.col("copies"), max_duplicates * config.max_epochs
    )
    return unpack(replicated, {"copy": F.col("copy")})


def _replicate_rows(df: DataFrame, copies: Column, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times (1 to ``max_copies``), numbered in the ``copy`` column.

    Rows with many copies are split into chunks and spread across tasks.
    """
    spark, start = df.sparkSession, F.col("first")
    chunk_size = F.lit(tile_rows(spark)).cast("long")
    chunks = df.withColumn("first", F.explode(F.sequence(F.lit(1), copies, chunk_size)))
    if max_copies > tile_rows(spark):
        n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
        repartitioned = chunks.filter(copies > chunk_size).repartition(
            n_partitions, "doc", "first"
        )
        chunks = chunks.filter(copies <= chunk_size).union(repartitioned)
    return chunks.withColumn(
        "copy", F.explode(F.sequence(start, F.least(start + chunk_size - 1, copies)))
    )


def _key(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> Column:
    return document_key(
        docs, id_col, column(source_col), text_or_empty(text_col)
    ).alias("doc")


def _plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    id_col: str,
    text_col: str,
    source_col: str,
) -> tuple[DataFrame, int]:
    """Return distinct documents with their ``copies`` and ``rows`` counts, plus the maximum ``rows``."""
    doc_sizes = docs.select(
        _key(docs, id_col, text_col, source_col),
        column(id_col).alias("id"),
        column(source_col).alias("source"),
        F.regexp_count(text_or_empty(text_col), F.lit(r"\S+"))
        .cast("long")
        .alias("size"),
    )
    doc_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    measured = measure(doc_counts, most=F.max("rows"))
    distinct_docs = measured.frame
    max_duplicates = measured.totals["most"] or 0
    sources = distinct_docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    plan = split_hot_keys(
        _allocate_source_targets(sources, weights, config), "units"
    ).join(distinct_docs, ["source"])

    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    expected_copies = F.least(epochs, F.lit(config.max_epochs)) * F.col("rows")
    plan = plan.withColumns(
        {"whole": F.floor(expected_copies), "fraction": expected_copies % 1}
    )
    rounded_up = _sample_fractional_copies(
        plan.filter("fraction > 0"), config
    ).withColumn("extra", F.lit(1))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return (
        plan.join(rounded_up, "doc", "left").withColumn("copies", copies),
        max_duplicates,
    )


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``target``, raising the words per unit weight until the volume is allocated."""
    valid_weights = weights.filter("weight > 0 AND weight < double('infinity')")
    source_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = checkpoint(
        null_safe_join(sources, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs

    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_words, capped_words, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return weighted.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _sample_fractional_copies(fractional: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents whose fractional copy rounds up. Runs one aggregation per tree level."""
    doc_hash = F.xxhash64(F.lit(config.seed), "doc")
    width = F.ceil(F.col("units") / config.fan_in)
    mass = F.col("fraction") * F.col("size")
    pending = fractional.select(
        "source",
        width.alias("width"),
        F.pmod(doc_hash, width).alias("node"),
        F.struct("size", doc_hash.alias("luck"), "doc", mass.alias("mass")).alias(
            "unit"
        ),
    )
    selected_dfs = []
    while True:
        # Sort the longest documents first so that the residual tends to be a short one.
        nodes = pending.groupBy("source", "width", "node").agg(
            F.sort_array(F.collect_list("unit"), asc=False).alias("units")
        )
        level = measure(
            nodes.select(
                "source",
                "width",
                "node",
                _pivotal_sample(F.col("units")).alias("outcome"),
            ),
            widest=F.max("width"),
        )
        outcomes = level.frame.select("source", "width", "node", "outcome.*")
        selected_at_root = outcomes.filter(
            "width = 1 AND 2 * unit.mass >= unit.size"
        ).select("unit.doc")
        selected_dfs += [
            outcomes.select(F.explode("filled").alias("doc")),
            selected_at_root,
        ]
        if level.totals["widest"] in (None, 1):
            return reduce(DataFrame.union, selected_dfs)
        pending = outcomes.filter("width > 1").select(
            "source",
            F.ceil(F.col("width") / config.fan_in).alias("width"),
            F.floor(F.col("node") / config.fan_in).alias("node"),
            "unit",
        )


def _pivotal_sample(units: Column) -> Column:
    """Return a struct of the documents rounded up (``filled``) and the residual ``unit``."""

    def get_max_transfer(recipient: Column, donor: Column) -> Column:
        return F.least(recipient["size"] - recipient["mass"], donor["mass"])

    def transfer_mass(selected: Column, recipient: Column, donor: Column) -> Column:
        mass = recipient["mass"] + donor["mass"]
        return F.when(
            mass >= recipient["size"],
            build_state(
                F.array_append(selected, recipient["doc"]),
                donor,
                mass - recipient["size"],
            ),
        ).otherwise(build_state(selected, recipient, mass))

    def build_state(selected: Column, unit: Column, mass: Column) -> Column:
        return F.struct(
            selected.alias("filled"), unit.withField("mass", mass).alias("unit")
        )

    def round_pair(acc: Column, unit: Column) -> Column:
        selected, residual = acc["filled"], acc["unit"]
        gain = get_max_transfer(residual, unit)
        loss = get_max_transfer(unit, residual)
        uniform = F.xxhash64(residual["luck"], unit["luck"]) / 2.0**64 + 0.5
        return F.when(
            uniform * (gain + loss) < loss, transfer_mass(selected, residual, unit)
        ).otherwise(transfer_mass(selected, unit, residual))

    initial_state = build_state(F.slice(units["doc"], 1, 0), units[0], units[0]["mass"])
    return F.aggregate(F.slice(units, 2, F.size(units)), initial_state, round_pair)
