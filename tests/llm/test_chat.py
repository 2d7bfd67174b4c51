"""Tests for chat formatting. All messages are synthetic."""

import math
import random
import re
from statistics import mean

from pyspark.sql import functions as F

from tallyplane.llm.chat import (
    as_reply_chains,
    format_branches,
    extract_loss_span_texts,
    parse_turns,
)
from tallyplane.sources.tables import create_local_dataframe
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan

_MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def _parse_formatted_chats(formatted):
    loss_span_texts = extract_loss_span_texts(F.col("text"), F.col("loss_spans"))
    return formatted.withColumns(
        {"turns": parse_turns("text"), "masked": loss_span_texts}
    ).collect()


def test_top_branches_match_reference_tree_traversal(any_limits):
    rng, rows, expected = random.Random(0), [], []
    for tree in range(12):
        paths, scores = {}, [float(rng.randrange(4)) for _ in range(1 + 4 * tree)]
        for node, score in enumerate(scores):
            parent = rng.randrange(max(node - 3, 0), node) if node else None
            paths[node] = [*paths.get(parent, []), node]
            rows.append((tree, node, parent, "user", str(node), score))
        internal_nodes = {path[-2] for path in paths.values() if len(path) > 1}
        ranked = sorted(
            (-mean(scores[node] for node in path), -len(path), leaf)
            for leaf, path in paths.items()
            if leaf not in internal_nodes
        )
        for rank, (score, _, leaf) in enumerate(ranked[:3], 1):
            expected.append((tree, rank, leaf, -score, paths[leaf]))
    rng.shuffle(rows)
    formatted = format_branches(
        create_local_dataframe(any_limits, rows, _MESSAGES_SCHEMA), branches=3
    )
    actual = [
        (*row[:4], [int(turn.text) for turn in row.turns])
        for row in _parse_formatted_chats(formatted)
    ]
    assert_rows_equal(actual, expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(formatted)
    )


def test_handles_cycles_orphans_nulls_and_duplicates(spark):
    rows = [
        *((1, n, (n + 1) % 3, "user", "in a cycle", 9.0) for n in range(3)),
        (1, 3, 0, "user", "below a cycle", 9.0),
        (1, 4, 4, "user", "its own parent", 9.0),
        (1, 5, 99, "user", "orphan", math.nan),
        *[(1, 6, 5, "assistant", "better", 2.0)] * 2,
        (1, 6, 3, "assistant", "worse", 1.0),
        (None, 1, None, None, None, None),
        (None, None, 1, "assistant", None, None),
    ]
    messages = texts.with_conflicting_columns(
        create_local_dataframe(spark, rows, _MESSAGES_SCHEMA)
    )
    branches = _parse_formatted_chats(format_branches(messages, branches=9))
    actual = [(row.tree_id, row.score, row.turns, row.masked) for row in branches]
    expected = [
        (1, 2.0, [("user", "orphan"), ("assistant", "better")], ["better"]),
        (None, None, [("", ""), ("assistant", "")], [""]),
    ]
    assert_rows_equal(actual, expected)


def test_arbitrary_text_round_trips_in_long_conversation(spark):
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    rng = random.Random(0)
    contents = ["".join(rng.choices(fragments, k=n % 7)) for n in range(1100)]
    contents += [text or "" for text in texts.EDGE_CASE_TEXTS]
    turns = [
        (("user", "assistant", "<text>\n")[n % 3], text)
        for n, text in enumerate(contents)
    ]
    turns_df = create_local_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], _TURNS_SCHEMA
    )
    (row,) = _parse_formatted_chats(format_branches(as_reply_chains(turns_df)))
    assert row.turns == turns and row.masked == contents[1::3]
    assert [row.text.count(marker) for marker in fragments[:3]] == [len(turns)] * 3


def test_preserves_rows_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 5, "user", "b"),
        *[(1, 5, "assistant", "é")] * 2,
    ]
    turns = texts.with_conflicting_columns(
        create_local_dataframe(spark, rows, _TURNS_SCHEMA)
    )
    (row,) = format_branches(as_reply_chains(turns)).collect()
    assistant_turn = "<turn>assistant<text>é</turn>\n"
    user_template = "<turn>user<text>{}</turn>\n"
    assert row.text == 2 * assistant_turn + user_template.format(
        "b"
    ) + user_template.format("d")
    assert [row.text.encode()[start:end] for start, end in row.loss_spans] == [
        "é".encode()
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        format_branches(
            as_reply_chains(create_local_dataframe(spark, [], _TURNS_SCHEMA))
        ).collect()
        == []
    )
