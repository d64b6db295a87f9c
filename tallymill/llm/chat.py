r"""Format selected reply-tree paths as conversations, with a loss mask over the assistant's text.

A conversation starts with ``<s>``, followed by its turns with no separator::

    [SYS]system text[/SYS][INST]user text[/INST]assistant text</s>[ROLE]any other role[TEXT]its text[/ROLE]

Control tokens inside a text or role are escaped by inserting a backslash after their first character, including tokens
that already have backslashes there. This stops text from closing or injecting a turn and makes escaping reversible.

Each conversation is one row, unless its path exceeds ``part_messages`` messages. Longer paths are split across rows, so
an arbitrarily long thread is formatted in parallel and never has to fit in one string.

Edge cases: a null text or role is treated as empty. Turns of the same message are ordered by role and text, nulls last,
and stay in one row. See :mod:`tallymill.llm.reply_trees` for other cases.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.reply_trees import ReplyTrees, paths_by_tree_size
from tallymill.llm.rows import let, text_or_empty

_BOS_TOKEN = "<s>"
# Opening and closing tokens for the standard roles, and the three tokens that delimit any other role's turn.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

_CLOSING_TOKENS = [_ROLE_END, *(closer for _, closer in _ROLE_DELIMITERS.values())]
_CONTROL_TOKENS = [
    _BOS_TOKEN,
    _ROLE,
    _TEXT,
    *_CLOSING_TOKENS,
    *(opener for opener, _ in _ROLE_DELIMITERS.values() if opener),
]
_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})" for token in _CONTROL_TOKENS
)
# Checking the first character before the alternation makes matching several times faster.
_BRACKET_LOOKAHEAD = r"(?=[<\[])"
_CONTROL_HEAD = f"{_BRACKET_LOOKAHEAD}({_CONTROL_PREFIX_PATTERN})"
_ANY_CLOSER = f"{_BRACKET_LOOKAHEAD}(?:{'|'.join(map(re.escape, _CLOSING_TOKENS))})"
_CHUNK_SIZE = 1024
_MESSAGES_PER_PART = 4096


def format_conversations(
    messages: DataFrame | ReplyTrees,
    branches: int | None = 1,
    part_messages: int = _MESSAGES_PER_PART,
) -> DataFrame:
    """Build the ``formatted`` text for each path selected by :func:`~tallymill.llm.reply_trees.best_paths`.

    Each path produces ``parts`` rows; concatenating them in ``part`` order gives the full conversation.
    ``loss_spans`` holds the ``start`` and exclusive ``end`` of each assistant text within the row, in code points.
    """
    return reduce(
        DataFrame.union, format_by_tree_size(messages, branches, part_messages)
    )


def format_by_tree_size(
    messages: DataFrame | ReplyTrees,
    branches: int | None = 1,
    part_messages: int = _MESSAGES_PER_PART,
) -> list[DataFrame]:
    """Return :func:`format_conversations` rows split by tree size, with regular trees partitioned by ``conv_id``."""
    if part_messages < 1:
        raise ValueError("a part needs at least one message")
    return [
        _format_paths(paths, part_messages)
        for paths in paths_by_tree_size(messages, branches)
    ]


def _format_paths(paths: DataFrame, part_messages: int) -> DataFrame:
    role = text_or_empty("role")
    opener = F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT))
    closer = F.lit(_ROLE_END)
    for name, delimiters in _ROLE_DELIMITERS.items():
        opener = F.when(role == name, delimiters[0]).otherwise(opener)
        closer = F.when(role == name, delimiters[1]).otherwise(closer)

    turns = paths.selectExpr(
        "*",
        f"depth div {part_messages} AS part",
        f"ceil(path_length / {part_messages}) AS parts",
    )
    turns = turns.withColumn("turn", F.concat(opener, escape(text_or_empty()), closer))
    prefix = F.when(F.col("part") == 0, _BOS_TOKEN).otherwise("")
    window = Window.partitionBy("conv_id", "leaf_id", "part").orderBy(
        *map(F.asc_nulls_last, ["depth", "role", "text"])
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn(
        "end", F.length(prefix) + F.sum(F.length("turn")).over(cumulative_window)
    )
    span = F.struct(
        (F.col("end") - F.length("turn")).alias("start"),
        (F.col("end") - F.length(closer)).alias("end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"]
    return turns.groupBy(
        "conv_id", "leaf_id", "branch", "path_score", "part", "parts"
    ).agg(
        F.concat(prefix, F.array_join(sorted_turns, "")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == "assistant", span))).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_HEAD, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_HEAD + r"\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation or part back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(
            F.substr(F.substring_index(turn, _TEXT, 1), F.lit(len(_ROLE) + 1))
        )
        cases = F.when(
            turn.startswith(_ROLE),
            _turn_struct(role, F.substring_index(turn, _TEXT, -1)),
        )
        for name, (opener, _) in _ROLE_DELIMITERS.items():
            cases = cases.when(
                turn.startswith(opener),
                _turn_struct(F.lit(name), F.substr(turn, F.lit(len(opener) + 1))),
            )
        return cases

    start_pos = F.when(formatted.startswith(_BOS_TOKEN), len(_BOS_TOKEN) + 1).otherwise(
        1
    )
    raw_turns = F.split(F.substr(formatted, start_pos), _ANY_CLOSER)
    return let(
        raw_turns,
        lambda turns: F.transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated with no separator."""

    def extract(chunks: Column, span: Column) -> Column:
        first_chunk = F.floor(span["start"] / _CHUNK_SIZE)
        length = span["end"] - span["start"]
        span_chunks = F.slice(
            chunks,
            first_chunk.cast("int") + 1,
            F.floor(length / _CHUNK_SIZE).cast("int") + 2,
        )
        return unescape(
            F.substr(
                F.array_join(span_chunks, ""), span["start"] % _CHUNK_SIZE + 1, length
            )
        )

    # Seeking to a character offset scans the string from its start, so split long conversations into chunks first.
    all_chunks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return let(
        all_chunks,
        lambda chunks: F.array_join(
            F.transform(loss_spans, lambda span: extract(chunks, span)), ""
        ),
    )


def _turn_struct(role: Column, escaped_text: Column) -> Column:
    return F.struct(role.alias("role"), unescape(escaped_text).alias("text"))
