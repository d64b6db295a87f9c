"""Check line deduplication against a brute-force comparison of each line with all earlier lines."""

from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import line_dedup
from tallymill.llm.edits import (
    anchor_hashes,
    deletion_variants,
    find_near_duplicates,
    within_edit_distance,
)
from tallymill.llm.line_dedup import SimilarityConfig, dedup_lines, drop_duplicate_lines
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows

SEQUENCES = st.lists(st.sampled_from([b"a", b"b"]), min_size=4, max_size=7)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, x in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def deduplicate_brute_force(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    tokenize, seen, candidates, result = (
        str.split if config.unit == "word" else list,
        set(),
        [],
        [],
    )
    for doc_id, text in sorted(rows):
        retained_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            meets_min_length = len(tokenize(line)) >= config.min_symbols
            if line.strip() and line in seen:
                exact_count += 1
            elif meets_min_length and any(
                edit_distance(tokenize(line), candidate) <= config.max_edits
                for candidate in candidates
            ):
                near_count += 1
            else:
                retained_lines.append(line)
            seen.add(line)
            candidates += [tokenize(line)] * meets_min_length
        result.append((doc_id, "\n".join(retained_lines), exact_count, near_count))
    return result


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 3))
def test_near_duplicates_share_an_anchor_and_a_deletion_variant(left, right, max_edits):
    is_near_duplicate = edit_distance(left, right) <= max_edits
    assert within_edit_distance(left, right, max_edits) == is_near_duplicate
    if is_near_duplicate:
        variants = [
            {
                variant_hash
                for hashes, _ in deletion_variants(sequence, max_edits)
                for variant_hash in hashes
            }
            for sequence in (left, right)
        ]
        assert variants[0] & variants[1] and set(anchor_hashes(left, max_edits)) & set(
            anchor_hashes(right, max_edits)
        )


def test_long_sequences_share_an_anchor_regardless_of_edit_position():
    rng = Random(14)
    for _ in range(20_000):
        max_edits = rng.randint(1, 3)
        original = [bytes([i]) for i in range(rng.randint(8, 50))]
        edited = list(original)
        for _ in range(max_edits):
            position = rng.randrange(len(edited) + 1)
            edited[position : position + rng.randint(0, 1)] = [b"new"] * rng.randint(
                0, 1
            )
        assert set(anchor_hashes(original, max_edits)) & set(
            anchor_hashes(edited, max_edits)
        )


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig("word", 1, 4), SimilarityConfig("character", 2, 6)],
    ids=str,
)
def test_deduplication_matches_brute_force(spark, many_hot_keys, likeness):
    rng = Random(9)
    separator = " " if likeness.unit == "word" else ""

    def generate_line() -> str:
        return separator.join(
            rng.choices("abé😀", k=rng.choice([0, *range(3, likeness.min_symbols + 5)]))
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(8)))
        for doc_id in rng.sample(range(-50, 50), 50)
    ]
    expected = deduplicate_brute_force(rows, likeness)
    assert sum(row[2] for row in expected) > 5 and sum(row[3] for row in expected) > 30
    deduplicated_df = dedup_lines(create_documents_df(spark, rows), likeness)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_exact_lines", "n_near_lines"),
        expected,
    )


def test_handles_edge_case_documents_and_very_long_lines(spark):
    long_line = generate_text(Random(10), 40_000, words_per_line=40_000)
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "first\n\n \nsecond"),
        (3, "first\n\n \nsecond"),
        (4, f"{long_line} end"),
    ]
    rows_with_duplicates = [
        (5, f"{long_line} END\nown\nown"),
        (6, "first\n\nsecond"),
        (None, "own\nlast"),
    ]
    docs_df = create_documents_df(spark, [*unchanged_rows, *rows_with_duplicates])
    deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts_df = deduplicated_df.filter("removed = 'removed'").select("doc_id", "text")
    assert_same_rows(texts_df, [*unchanged_rows, (5, "own"), (None, "last")])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=6), st.integers(0, 3))
def test_in_memory_variant_join_finds_all_near_duplicates(sequences, max_edits):
    distances = [
        [edit_distance(sequence, earlier) for earlier in sequences[:i]]
        for i, sequence in enumerate(sequences)
    ]
    expected = [i for i, row in enumerate(distances) if row and min(row) <= max_edits]
    assert find_near_duplicates(sequences, max_edits) == expected


def test_shuffles_variants_only_for_oversized_anchor_groups(spark):
    rng = Random(11)
    common_prefix, *other_prefixes = [generate_text(rng, 12) for _ in range(11)]
    texts = [f"{common_prefix} {i}" for i in range(20)] + [
        f"{prefix} {suffix}" for prefix in other_prefixes for suffix in "ab"
    ]
    rows = list(enumerate([*texts, f"first {common_prefix} 0"]))
    with (
        patch.object(line_dedup, "_MOST_VARIANTS_IN_MEMORY", 100),
        patch.object(
            line_dedup, "_variants", side_effect=line_dedup._variants
        ) as variants_spy,
        patch.object(line_dedup.ScratchSpace, "__exit__", return_value=None),
    ):
        deduplicated_df = dedup_lines(create_documents_df(spark, rows))
    assert variants_spy.call_args.args[0].count() == 20
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_exact_lines", "n_near_lines"),
        deduplicate_brute_force(rows, SimilarityConfig()),
    )
