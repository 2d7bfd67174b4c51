import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyplane.llm import near_duplicates
from tallyplane.llm.components import connected_components
from tallyplane.llm.crowded_groups import crossing_tiles, refine_candidate_groups
from tallyplane.llm.kernels import minhash
from tallyplane.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyplane.llm.queries import document_classes
from tallyplane.llm.rows import KEY_TYPE
from tallyplane.sources.tables import create_local_dataframe
from tests.llm import texts
from tests.llm.texts import make_documents_df, replace_random_words, random_words
from tests.support import assert_rows_equal, read_table_rows


def _shingle_counts(text: str | None) -> Counter:
    words = texts.words_of(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def _probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def _expected_clusters(corpus: list[str | None]) -> list[int]:
    bags, roots = list(map(_shingle_counts, corpus)), list(range(len(corpus)))
    shingle_hashes = [set(map(hash, bag)) for bag in bags]
    for i, j in combinations(range(len(corpus)), 2):
        has_overlap = not shingle_hashes[i].isdisjoint(shingle_hashes[j])
        if corpus[i] == corpus[j] or (
            has_overlap and _probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-12
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def _candidate_pairs(
    spark, corpus: list[list[str]], cluster_ids: list[int]
) -> set[tuple[int, int]]:
    """Return the pairs that share a tile when the corpus is one skewed group with block size three."""
    rows = [((i, 0), " ".join(words), cluster_ids[i]) for i, words in enumerate(corpus)]
    clustered = create_local_dataframe(
        spark, rows, f"doc {KEY_TYPE}, text string, class long"
    )
    members = clustered.selectExpr("0 AS leader", "doc", "1 AS places")
    doc_ids_by_tile = defaultdict(list)
    for doc, tile in crossing_tiles(
        refine_candidate_groups(members, clustered, 5, 5, 0.8), 0.8, 3
    ).collect():
        doc_ids_by_tile[tile].append(doc.id)
    return {
        pair
        for doc_ids in doc_ids_by_tile.values()
        for pair in combinations(sorted(doc_ids), 2)
    }


def test_signatures_estimate_probability_jaccard_similarity():
    pairs = [
        (random_words(1, 200), replace_random_words(random_words(1, 200), 2, 8)),
        (random_words(3, 300, vocabulary=2), random_words(4, 100, vocabulary=2)),
        (
            random_words(5, 20) * 6 + random_words(6, 50),
            random_words(5, 20) + random_words(6, 50),
        ),
        (random_words(7, 5), random_words(7, 6)),
    ]
    for pair in pairs:
        text_pair = [" ".join(words) for words in pair]
        shingles, weights, offsets = minhash.compute_weighted_shingles(
            pa.array(text_pair), 5
        )
        bags = zip(
            np.split(shingles, offsets[1:2]),
            np.split(weights, offsets[1:2]),
            strict=True,
        )
        signature_a, signature_b = minhash.compute_signatures(
            shingles, weights, offsets, 8000
        )
        expected = _probability_jaccard(*map(_shingle_counts, text_pair))
        assert minhash.probability_jaccard(*bags) == pytest.approx(expected)
        assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.025)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    ids = [row["doc_id"] for row in rows]
    roots = _expected_clusters([row["text"] for row in rows])
    expected = [(ids[i], ids[root], i != root) for i, root in enumerate(roots)]
    assert_rows_equal(document_classes(spark, sample_dir), expected)


def test_finds_all_matches_in_groups_larger_than_tile_size(cramped):
    """Distant variants skew a cluster's LSH buckets, but their own near duplicates must still be found."""
    original = random_words(1, 200)
    passage = random_words(2, 100)
    variants = [
        replace_random_words(original, seed, 1 + seed % 3) for seed in range(40)
    ]
    outliers = [replace_random_words(original, seed, 7) for seed in range(100, 115)]
    overlapping = [passage + random_words(seed, 20) for seed in range(200, 230)]
    near_dups = [words + ["more"] for words in outliers[:5] + overlapping[:10]]
    corpus = [
        " ".join(words)
        for words in outliers + variants + overlapping + near_dups + [original] * 30
    ]
    actual = near_duplicate_classes(
        make_documents_df(cramped, corpus), likeness=MinHashConfig(tile_texts=4)
    )
    assert_rows_equal(
        actual.select("doc_id", "class_id"), enumerate(_expected_clusters(corpus))
    )


def test_shared_passage_alone_triggers_no_cross_block_comparisons(cramped, monkeypatch):
    overlapping = [
        random_words(1, 100) + random_words(seed, 30) for seed in range(200, 260)
    ]
    corpus = [
        " ".join(words)
        for words in [*overlapping, overlapping[0][:-5], overlapping[1] + ["more"]]
    ]
    compared_ids = set()

    def spy_crossing_tiles(members, *args):
        compared_ids.update(row.id for row in members.select("doc.id").collect())
        return crossing_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "crossing_tiles", spy_crossing_tiles)
    actual = near_duplicate_classes(
        make_documents_df(cramped, corpus), likeness=MinHashConfig(tile_texts=4)
    )
    assert_rows_equal(actual.filter("is_duplicate"), [(60, 0, True), (61, 1, True)])
    assert compared_ids == {0, 1, 60, 61}


def test_candidate_pruning_keeps_all_similar_pairs(spark):
    """Check templated pages, edits and excerpts, with many pairs at or near the similarity threshold."""
    template = random_words(1, 84)
    original = random_words(2, 104)
    corpus = [
        template + random_words(100 + suffix_length, suffix_length)
        for suffix_length in range(26)
    ]
    corpus += [template + random_words(3, 6) * repeats for repeats in range(1, 6)]
    corpus += [replace_random_words(original, seed, seed % 4) for seed in range(20)]
    corpus += [
        original[start : start + length]
        for start in (0, 9, 20)
        for length in (70, 83, 84)
    ]
    bags = [_shingle_counts(" ".join(words)) for words in corpus]
    pairs = combinations(range(len(corpus)), 2)
    similar_pairs = {
        (i, j)
        for i, j in pairs
        if _probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-12
    }
    assert (
        {(0, 20), (9, 11)}
        <= similar_pairs
        <= _candidate_pairs(spark, corpus, list(range(len(corpus))))
    )


def test_prunes_candidates_between_distinct_clusters_and_templated_pages(spark):
    passage = random_words(1, 120)
    template = random_words(2, 170)
    originals = [passage + random_words(seed, 80) for seed in (3, 4)]
    variants = [
        replace_random_words(originals[seed // 50], seed, 1) for seed in range(100)
    ]
    outliers = [
        replace_random_words(originals[seed % 2], seed, 6) for seed in range(100, 110)
    ]
    pages = [template + random_words(seed, 30) for seed in range(200, 400)]
    cluster_ids = [i // 50 for i in range(100)] + list(range(100, 311))
    candidates = _candidate_pairs(
        spark, [*variants, *outliers, *pages, template], cluster_ids
    )
    assert not any(i < 50 <= j < 100 for i, j in candidates)
    assert all((page_id, 310) in candidates for page_id in range(110, 310))
    assert sum(i >= 110 for i, _ in candidates) < 4 * len(pages)


def test_handles_edge_case_texts_ids_and_conflicting_columns(spark):
    long_text = " ".join(random_words(1, 60_000))
    short_text = " ".join(random_words(2, 40))
    corpus = [
        *texts.EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " end",
        "A!",
        *[short_text] * 3,
        "b",
        "c",
        "c",
    ]
    ids = [*range(len(corpus) - 6), 50, 50, None, 60, 60, None]
    docs = texts.with_conflicting_columns(make_documents_df(spark, corpus, ids))

    duplicates = (
        near_duplicate_classes(docs).filter("is_duplicate").select("doc_id", "class_id")
    )
    assert_rows_equal(duplicates, [(1, 0), (10, 9), (11, 5), (None, 50), (None, 60)])
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, *range(2, 10), 50, 60, 60]
    assert texts.conflicting_columns_preserved(deduplicated)


def test_empty_table_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_paths_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)]
    edges += [(node + 1, node) for node in range(200, 300)] + [
        (500, n) for n in range(400, 500)
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, parent long")
    )
    node_ranges = [(0, 199), (200, 300), (400, 500)]
    assert_rows_equal(
        actual,
        [(node, low) for low, high in node_ranges for node in range(low + 1, high + 1)],
    )
