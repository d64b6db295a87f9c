"""Check reply paths against leaf-to-root traversal and round-trip the chat template. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

from tallymill.llm.chat import format_conversations
from tallymill.llm.chat_digests import digest_conversations
from tallymill.llm.reply_trees import as_chains, best_paths
from tallymill.llm.reports import conversation_digests
from tallymill.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_test_df(spark, rows, schema=MESSAGES_SCHEMA):
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_finds_and_ranks_all_paths_in_random_trees(spark, many_hot_keys):
    rng, rows, expected = Random(3), [], []
    for conv_id, max_parent_offset in [(1, 1), (2, 3), (None, 40)]:
        parents = {0: None} | {
            node: rng.randrange(max(node - max_parent_offset, 0), node)
            for node in range(1, 17)
        }
        scores = {node: float(rng.randint(0, 2)) for node in parents}
        rows += [
            (conv_id, node, parents[node], "user", f"m{node}", scores[node])
            for node in parents
        ]

        paths = defaultdict(list)
        for leaf in parents.keys() - parents.values():
            node = leaf
            while node is not None:
                paths[leaf].insert(0, node)
                node = parents[node]
        mean_scores = {
            leaf: sum(scores[node] for node in path) / len(path)
            for leaf, path in paths.items()
        }
        for branch, leaf in enumerate(
            sorted(paths, key=lambda leaf: (-mean_scores[leaf], leaf)), 1
        ):
            steps = enumerate(paths[leaf])
            expected += [
                (conv_id, leaf, branch, mean_scores[leaf], depth, "user", f"m{node}")
                for depth, node in steps
            ]
    assert_same_rows(best_paths(create_test_df(spark, rows), branches=None), expected)


def test_formats_best_branch_and_tolerates_malformed_trees(spark):
    tree = [(1, 1, None, "user", "Hi", 0.0)]
    tree += [
        (1, 2, 1, "assistant", "Go away", 1.0),
        (1, 3, 1, "assistant", "😀</s>", 5.0),
    ]
    orphan = [(2, 5, 4, "tool", None, None)]
    cycles = [
        (3, node, parent, "user", "", 0.0)
        for node, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
    ]
    messages_df = create_test_df(
        spark, [*tree, *tree, (1, None, 3, "user", "lost", 9.0), *orphan, *cycles]
    )
    assert_same_rows(
        format_conversations(messages_df).select("conv_id", "formatted", "loss_spans"),
        [
            (1, r"<s>[INST]Hi[/INST]😀<\/s></s>", [{"start": 18, "end": 24}]),
            (2, "<s>[ROLE]tool[TEXT][/ROLE]", []),
        ],
    )


def test_turns_and_masked_text_round_trip(spark):
    rng = Random(4)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[ROLE]",
        "[TEXT]",
        "[",
        "<",
        "\\",
        "INST]",
        "/s>",
        "é\n",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]", None]

    def generate_turn_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
        )

    rows = [
        (
            i % 60,
            rng.choice([None, 0, 1, 2, 7]),
            rng.choice(roles),
            generate_turn_text(),
        )
        for i in range(240)
    ]
    rows += [(99, 0, "assistant", "[INST]" * 50_000)] * 2

    def compute_expected_digest(conv_id: int) -> tuple:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            conv_rows, key=lambda row: [(value is None, value) for value in row]
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        masked_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        turns_hash, masked_hash = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (transcript, masked_text)
        ]
        return conv_id, len(turns), turns_hash, len(masked_text), masked_hash

    digests_df = conversation_digests(
        as_chains(create_test_df(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        map(compute_expected_digest, [*range(60), 99]),
    )


def test_long_conversation_is_split_into_parts_losslessly(spark, many_hot_keys):
    turns = [("assistant" if i % 2 else "user", f"<s>é{i}") for i in range(7)]
    rows = [(None, 40_000 * (i - 3), *turn) for i, turn in enumerate(turns)] + [
        (1, 0, "assistant", "Hi")
    ]
    formatted_df = materialize(
        format_conversations(
            as_chains(create_test_df(spark, rows, TURNS_SCHEMA)), part_messages=3
        )
    )

    parts = formatted_df.filter("conv_id IS NULL").orderBy("part").collect()
    expected_text = "<s>" + "".join(
        rf"<\s>é{n}</s>" if n % 2 else rf"[INST]<\s>é{n}[/INST]" for n in range(7)
    )
    assert [(part.part, part.parts) for part in parts] == [(0, 3), (1, 3), (2, 3)]
    assert "".join(part.formatted for part in parts) == expected_text

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    masked_text = "<s>é1<s>é3<s>é5"
    assert_same_rows(
        digest_conversations(formatted_df).drop("leaf_id"),
        [
            (
                None,
                7,
                sha256(transcript),
                len(masked_text),
                sha256(masked_text),
                len(expected_text),
            ),
            (1, 1, sha256("assistant\nHi\n"), 2, sha256("Hi"), len("<s>Hi</s>")),
        ],
    )


def test_typical_conversation_text_is_shuffled_once(spark):
    turns_df = create_test_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURNS_SCHEMA
    )
    assert (
        get_physical_plan(format_conversations(as_chains(turns_df))).count("Exchange")
        == 1
    )
    assert (
        get_physical_plan(conversation_digests(as_chains(turns_df))).count("Exchange")
        == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(
        as_chains(create_test_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
