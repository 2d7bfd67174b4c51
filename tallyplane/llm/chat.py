"""Convert reply trees into training conversations using only DataFrame operations.

Messages have the columns ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
``score``. Every root-to-leaf path is a branch. Roots are found by pointer jumping, so a tree of
depth d takes about log2(d) self-joins, none of which shuffle message text.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a line feed. Any of these three
markers inside a role or content is escaped by inserting a backslash after its ``<``, in addition to
any already there. Nothing else is changed, and :func:`parse_turns` reverses the encoding exactly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyplane.llm.rows import column, text_or_empty
from tallyplane.operators.ranking import first_per_group, top_k_per_group
from tallyplane.workspace import measure_iteration

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def as_reply_chains(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Convert linear conversations to messages, with each turn replying to the previous one.

    Every row becomes a turn, including duplicates. Null turn numbers sort last, and ties are broken
    by role and text.
    """
    normalized = turns.select(
        column(conversation_col).alias("tree_id"),
        column(turn_col).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    turn_window = Window.partitionBy("tree_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered = normalized.withColumn(
        "message_id", F.row_number().over(turn_window)
    ).drop("turn")
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return numbered.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def format_branches(
    messages: DataFrame, branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` branches of each tree as training conversations.

    Returns the columns ``tree_id``, ``rank``, ``leaf_id``, ``score``, ``text`` and ``loss_spans``.

    A branch's score is the mean of its message scores, ignoring null and NaN. Unscored branches rank
    last. Ties go to the longer branch, then to the smaller leaf id. ``loss_spans`` holds the ``start``
    and ``end`` of the content of each ``trained_role`` turn, as UTF-8 byte offsets into ``text``.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root
    and are excluded. Null roles and texts become empty strings, and null is a valid tree or message
    id. Rows are deduplicated by tree and message id, keeping the one with the highest score.
    """
    # Match the stored node type exactly, so that joins need no cast and therefore no extra shuffle.
    node_type = messages.select("tree_id", "message_id").schema.toNullable()
    parent_key = F.struct("tree_id", "parent_id").cast(node_type)
    normalized = messages.select(
        F.struct("tree_id", "message_id").cast(node_type).alias("node"),
        F.when(F.isnotnull("parent_id"), parent_key).alias("up"),
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    dedup_order = [F.desc_nulls_last("score"), F.asc_nulls_last("up")]
    edges = first_per_group(
        normalized.select("node", "up", "score"), ["node"], dedup_order
    )
    leaves, jump_tables = _build_jump_tables(edges)

    rank_order = [F.desc_nulls_last("score"), F.desc("depth"), F.asc("node")]
    top_leaves = top_k_per_group(leaves, ["node.tree_id"], rank_order, branches, "rank")
    deduplicated = first_per_group(normalized, ["node"], [*dedup_order, "role", "text"])
    turns = _expand_branches(top_leaves, jump_tables).join(
        deduplicated.select("node", "role", "text"), "node"
    )
    return _render(turns, trained_role)


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, f"{_OPEN}|{_TEXT}")
        return F.struct(
            _unescape(parts[1]).alias("role"), _unescape(parts[2]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def extract_loss_span_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                text_bytes, span["start"] + 1, span["end"] - span["start"]
            )
            return _unescape(span_bytes.cast("string"))

        return F.transform(spans, extract_span)

    # Passing the bytes through a lambda encodes the text once, not once per span.
    return F.transform(F.array(text.cast("binary")), extract_spans)[0]


def _build_jump_tables(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the leaves, with each branch's ``depth`` and ``score``, and the jump tables.

    Table k maps a ``node`` to its 2^k-th ancestor, ``up``. A message is resolved once it reaches its
    root. If an iteration resolves none, all remaining messages are in or below cycles.
    """
    initial = edges.select(
        "node",
        "up",
        F.lit(1).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    )
    state = measure_iteration(initial, climbing=F.count("up"))
    prev_pending_count = None
    parents = state.frame.select(F.col("up").alias("node")).distinct()
    resolved_dfs = []
    jump_tables = []
    while True:
        pending = state.frame.filter("up IS NOT NULL")
        resolved_dfs.append(state.frame.filter("up IS NULL"))
        if state.totals["climbing"] in (0, prev_pending_count):
            break
        jump_tables.append(pending.select("node", "up"))
        ancestors = reduce(DataFrame.union, resolved_dfs, pending).select(
            F.struct("*").alias("above")
        )
        path_totals = [
            (F.col(name) + F.coalesce(f"above.{name}", F.lit(0))).alias(name)
            for name in ("depth", "total", "scored")
        ]
        joined = pending.join(ancestors, F.col("up") == F.col("above.node"), "left")
        prev_pending_count = state.totals["climbing"]
        state = measure_iteration(
            joined.select("node", "above.up", *path_totals), climbing=F.count("up")
        )

    leaves = reduce(DataFrame.union, resolved_dfs).join(parents, "node", "left_anti")
    return (
        leaves.select("node", "depth", F.try_divide("total", "scored").alias("score")),
        jump_tables,
    )


def _expand_branches(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message in its ``branch``, with ``place`` 1 at the root.

    Applying the longest jumps first lets the row count double up to its final size without exceeding it.
    """
    branch = F.struct(
        "node.tree_id", "rank", F.col("node.message_id").alias("leaf_id"), "score"
    )
    branch_nodes = leaves.select(
        branch.alias("branch"), "node", F.col("depth").alias("place")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("up").alias("node"), (F.col("place") - 2**level).alias("place")
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "place"), ancestor))
        branch_nodes = (
            branch_nodes.join(jump_table, "node", "left")
            .select("branch", node_and_ancestor)
            .filter("place > 0")
        )
    return branch_nodes


def _render(turns: DataFrame, trained_role: str) -> DataFrame:
    header = F.concat(F.lit(_OPEN), _escape(F.col("role")), F.lit(_TEXT))
    escaped = turns.select(
        "branch.*",
        "place",
        "role",
        header.alias("head"),
        _escape(F.col("text")).alias("text"),
    )
    turn_size = F.octet_length("head") + F.octet_length("text") + len(_CLOSE)
    branch_window = Window.partitionBy("tree_id", "rank").orderBy("place")
    cumulative_window = branch_window.rowsBetween(Window.unboundedPreceding, 0)
    with_offsets = escaped.withColumn(
        "end", (F.sum(turn_size).over(cumulative_window) - len(_CLOSE)).cast("int")
    )

    rendered_turn = F.struct(
        "place", F.concat("head", "text", F.lit(_CLOSE)).alias("turn")
    )
    span = F.struct((F.col("end") - F.octet_length("text")).alias("start"), "end")
    loss_span = F.when(F.col("role") == trained_role, span)
    return with_offsets.groupBy("tree_id", "rank", "leaf_id", "score").agg(
        F.array_join(F.sort_array(F.collect_list(rendered_turn))["turn"], "").alias(
            "text"
        ),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")
