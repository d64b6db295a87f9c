"""Select the best root-to-leaf paths in reply trees by pointer jumping: each self-join doubles the distance covered.

The upward traversal carries only ids and running sums, and computes each leaf's path length and score. The leaves are
ranked, and only the selected paths are expanded, using the jump tables from each iteration. A tree of depth d takes
about 2 log2(d) joins on ids. Text is joined last: a normal-sized tree in a single task, where it can be formatted
without another shuffle, and an oversized tree per message.

Edge cases: a message whose parent is null or missing is a root. Messages with a null id, and those in or descended from
a cycle, are excluded from all paths. Rows with the same id in a conversation are deduplicated to the minimum by parent,
role, text and score. A null ``conv_id`` forms its own conversation, and a null score counts as 0. Score ties go to the
smaller leaf id. Other columns are ignored. Empty input returns empty output.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.rows import nulls_last
from tallymill.operators.ordered import with_previous
from tallymill.operators.skew import find_hot_keys, skew_join
from tallymill.sources.scratch import ScratchSpace, materialize, release_shuffles

_SLICE_BITS = 16


class ReplyTrees(NamedTuple):
    """Reply trees with structure stored separately from content, so that path selection shuffles no text.

    ``links`` has one row for each ``conv_id`` and ``message_id``, with its ``parent_id`` and ``score``. ``turns`` has
    one or more rows for each, with a ``role`` and a ``text``.
    """

    links: DataFrame
    turns: DataFrame


def as_trees(messages: DataFrame) -> ReplyTrees:
    """Build trees from a table of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``."""
    parent = (
        F.col("parent_id")
        .cast(messages.select("message_id").schema[0].dataType)
        .alias("parent_id")
    )
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    min_record = F.min(F.struct(parent, "role", "text", score)).alias("least")
    by_id = messages.filter("message_id IS NOT NULL").groupBy("conv_id", "message_id")
    deduplicated = materialize(
        by_id.agg(min_record).select("conv_id", "message_id", "least.*")
    )
    return ReplyTrees(
        deduplicated.drop("role", "text"), deduplicated.drop("parent_id", "score")
    )


def as_chains(turns: DataFrame) -> ReplyTrees:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to chains of consecutive replies.

    All rows are retained. Rows with the same turn form one message, and null turns sort last.
    """
    turns = turns.select(
        "conv_id", nulls_last("turn").alias("message_id"), "role", "text"
    )
    ids = turns.select("conv_id", "message_id").distinct()
    slice_id = F.shiftright("message_id", _SLICE_BITS)
    linked = with_previous(ids, ["conv_id"], ["message_id"], slice_id, ["message_id"])
    return ReplyTrees(
        linked.selectExpr(
            "conv_id", "message_id", "previous.message_id AS parent_id", "0d AS score"
        ),
        turns,
    )


def best_paths(messages: DataFrame | ReplyTrees, branches: int | None = 1) -> DataFrame:
    """Return the turns on each conversation's top ``branches`` paths, or on all paths if ``None``.

    A ``messages`` DataFrame is converted with :func:`as_trees`. A path is keyed by ``conv_id`` and ``leaf_id``.
    ``path_score`` is the mean score of its messages and ``branch`` is its rank by that score. Each row has a zero-based
    ``depth``, a ``role`` and a ``text``.
    """
    return reduce(DataFrame.union, paths_by_tree_size(messages, branches)).drop(
        "path_length"
    )


def paths_by_tree_size(
    messages: DataFrame | ReplyTrees, branches: int | None
) -> list[DataFrame]:
    """Return the rows of :func:`best_paths` with ``path_length``, split into normal-sized and any oversized trees.

    The first DataFrame is partitioned by ``conv_id``; a union would lose that partitioning.
    """
    links, turns = messages if isinstance(messages, ReplyTrees) else as_trees(messages)
    with ScratchSpace(links.sparkSession) as scratch:
        steps = materialize(_select_path_steps(links, branches, scratch))
    release_shuffles(turns.sparkSession)
    hot_keys = find_hot_keys(
        turns.select("conv_id").union(steps.select("conv_id")), ["conv_id"]
    )
    if hot_keys is None:
        return [_join_turns_by_tree(steps, turns)]
    return [
        _join_turns_by_tree(
            steps.filter(~hot_keys.is_hot), turns.filter(~hot_keys.is_hot)
        ),
        _join_turns_by_message(
            steps.filter(hot_keys.is_hot), turns.filter(hot_keys.is_hot)
        ),
    ]


def _join_turns_by_tree(steps: DataFrame, turns: DataFrame) -> DataFrame:
    combined = turns.unionByName(steps, allowMissingColumns=True).repartition("conv_id")
    with_positions = combined.withColumn(
        "places",
        F.collect_list("place").over(Window.partitionBy("conv_id", "message_id")),
    )
    return with_positions.filter("place IS NULL").select(
        "conv_id", F.inline("places"), "role", "text"
    )


def _join_turns_by_message(steps: DataFrame, turns: DataFrame) -> DataFrame:
    join_key = _node_key("message_id").alias("node")
    joined = skew_join(
        steps.select(join_key, "place"),
        turns.select(join_key, "role", "text"),
        ["node"],
        ["place"],
    )
    return joined.select("node.conv_id", "place.*", "role", "text")


def _node_key(id_column: str) -> Column:
    return F.struct("conv_id", F.col(id_column).alias("id"))


def _select_path_steps(
    links: DataFrame, branches: int | None, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per message on each selected path, with the path details and depth in ``place``."""
    nodes = scratch.keep(
        links.select(
            _node_key("message_id").alias("node"),
            _node_key("parent_id").alias("parent"),
            "score",
        )
    )
    root_paths, jump_tables = _traverse_to_roots(nodes, scratch)
    leaves = root_paths.join(
        nodes.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("path_score"), "node.id"
    )
    scored = leaves.withColumn("path_score", F.expr("score / turns"))
    ranked = scored.withColumn("branch", F.row_number().over(rank_window))
    selected = (
        ranked if branches is None else ranked.filter(F.col("branch") <= branches)
    )
    path_expr = (
        "struct(node.id AS leaf_id, branch, path_score, turns AS path_length) AS path"
    )
    steps = _with_ancestors(
        selected.selectExpr(path_expr, "node", "turns - 1 AS depth"),
        jump_tables,
        scratch,
    )
    return steps.selectExpr(
        "node.conv_id", "node.id AS message_id", "struct(path.*, depth) AS place"
    )


def _traverse_to_roots(
    nodes: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node that reaches a root, with its path length (``turns``) and total ``score``, and one jump table
    per iteration j that maps nodes to their ancestor 2**j levels up (``above``)."""
    pending = nodes.selectExpr("node", "parent AS above", "1L AS turns", "score")
    resolved = []
    jump_tables = []
    pending_count = nodes.count()
    while True:
        ancestor_lookup = reduce(DataFrame.union, resolved, pending).selectExpr(
            "node AS above", "struct(*) AS onward"
        )
        advanced = scratch.keep(
            skew_join(
                pending, ancestor_lookup, ["above"], ["node"], how="left"
            ).selectExpr(
                "node",
                "onward.above",
                "turns + coalesce(onward.turns, 0) AS turns",
                "score + coalesce(onward.score, 0) AS score",
            )
        )
        jump_tables.append(pending.select("node", "above"))
        resolved.append(advanced.filter("above.id IS NULL"))
        pending = advanced.filter("above.id IS NOT NULL")
        # Each iteration resolves at least one remaining acyclic path, so no progress means only cycles are left.
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return (
                scratch.keep(reduce(DataFrame.union, resolved).drop("above")),
                jump_tables,
            )


def _with_ancestors(
    leaves: DataFrame, jump_tables: list[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Add every ancestor of each path's leaf. The longest jumps come first, so rows multiply only in the last joins."""
    steps = scratch.keep(leaves)
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor = f"array(struct(node, depth), struct(above AS node, depth - {1 << power} AS depth))"
        joined = skew_join(steps, jump_table, ["node"], ["path"], how="left")
        steps = scratch.keep(
            joined.selectExpr("path", f"inline({node_and_ancestor})").filter(
                "depth >= 0"
            )
        )
    return steps
