import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyplane.llm.mixing import MixConfig, cycled_weights, mix_sources, plan_mix
from tallyplane.llm.queries import source_mix
from tallyplane.sources.tables import create_local_dataframe
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

_DOCS = "doc_id long, source string, text string"
_WEIGHTS = "source string, weight double"


def _expected_target_sizes(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sources)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= newly_capped


def _assert_meets_targets(plan: list, docs: list[tuple]) -> None:
    sizes = defaultdict(int)
    rows_by_source = defaultdict(list)
    for _, source, text in docs:
        sizes[source] += len(texts.tokenize_on_whitespace(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    expected = [
        (doc_id, len(texts.tokenize_on_whitespace(text))) for doc_id, _, text in docs
    ]
    assert_rows_equal([(row.doc_id, row.size) for row in plan], expected)
    for source, target in _expected_target_sizes(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert all(
            row.copies <= 2 and row.taken == row.copies * row.size for row in rows
        )
        abs_error = abs(sum(row.taken for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2 + 1e-6


def test_sample_mix_meets_targets(spark, sample_dir):
    docs = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_table_rows(sample_dir, "documents")
    ]
    plan = source_mix(spark, sample_dir)
    _assert_meets_targets(plan.collect(), docs)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan))


def test_handles_edge_case_rows_with_small_fan_in(cramped):
    sources = ["hot", "hot", "hot", "É", "a", "B", None]
    rows = [(n, sources[n % 7], "word\t" * (1 + n % 13)) for n in range(400)]
    rows += [(None, "blank", None), (None, "blank", " "), (400, "tiny", "a b c")]
    rows += [(401, "hot", "same row again")] * 7 + [(401, "hot", "same id")]
    docs = texts.with_conflicting_columns(create_local_dataframe(cramped, rows, _DOCS))
    weights = cycled_weights(docs, (3, 1, 2))
    config = MixConfig(1.5, max_epochs=2, fan_in=5)
    plan = plan_mix(docs, weights, config).collect()
    _assert_meets_targets(plan, rows)

    mixed_rows = mix_sources(docs.repartition(5), weights, config).collect()
    planned = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(
        row.doc_id for row in mixed_rows
    ) == planned and texts.conflicting_columns_preserved(mixed_rows)


def test_heavily_duplicated_row_is_spread_across_partitions(cramped):
    docs = create_local_dataframe(
        cramped, [(1, "a", "same")] * 200 + [(2, "a", "other")], _DOCS
    )
    weights = create_local_dataframe(cramped, [("a", 1.0)], _WEIGHTS)
    config = MixConfig(2, max_epochs=2)
    mixed_rows = (
        mix_sources(docs, weights, config)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_rows_equal(
        [(r.doc_id, r.copy) for r in mixed_rows if r.doc_id == 2], [(2, 1), (2, 2)]
    )
    hot_key_rows = [row for row in mixed_rows if row.doc_id == 1]
    assert sorted(row.copy for row in hot_key_rows) == list(range(1, 401))
    assert len({row.task for row in hot_key_rows}) == 3


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "only", "word " * (1, 30)[n % 2]) for n in range(8000)] + [
        (-1, "unwanted", "a")
    ]
    weights = create_local_dataframe(
        spark, [("only", 1.0), ("absent", 5.0), ("unwanted", None)], _WEIGHTS
    )
    docs = create_local_dataframe(spark, rows, _DOCS)
    first_plan, second_plan = (
        plan_mix(docs, weights, MixConfig(0.3, seed=seed)) for seed in (1, 2)
    )
    sampling_rates = first_plan.groupBy("source", "size").agg(F.avg("copies")).collect()
    assert {row[:2]: row[2] for row in sampling_rates} == pytest.approx(
        {("only", 1): 0.3, ("only", 30): 0.3, ("unwanted", 1): 0}, abs=0.025
    )
    assert not first_plan.exceptAll(second_plan).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_table_without_words_returns_empty_mix(spark, rows):
    docs = create_local_dataframe(spark, rows, _DOCS)
    assert mix_sources(docs, cycled_weights(docs, (1,))).collect() == []
