"""Test the distributed hitting probability solver against a dense reference solver."""

import pytest

from tallymill.operators.markov import hitting_chances
from tests.support import assert_same_rows, solve_hitting_probabilities


def assert_hitting_probabilities_match(
    spark, transitions: dict[tuple[str, str], int], targets: tuple[str, ...]
):
    transitions_df = spark.createDataFrame(
        [(*edge, n) for edge, n in transitions.items()],
        ["origin", "destination", "moves"],
    )
    expected = [
        (target, state, probability)
        for target in targets
        for state, probability in (
            solve_hitting_probabilities(target, transitions) | {target: 1.0}
        ).items()
        if probability > 1e-14
    ]
    is_target = f"destination IN ({', '.join(map(repr, targets))})"
    assert_same_rows(
        hitting_chances(transitions_df, is_target), expected, tolerance=1e-8
    )


def test_chain_with_cycles_and_a_dead_end(spark, many_hot_keys):
    transitions = {
        ("a", "a"): 1000,
        ("a", "b"): 1,
        ("a", "c"): 2,
        ("a", "leave"): 7,
        ("b", "a"): 1,
        ("b", "buy"): 5,
    }
    transitions |= {("b", "leave"): 4, ("c", "leave"): 1, ("d", "b"): 3}
    assert_hitting_probabilities_match(spark, transitions, ("buy", "a"))


@pytest.mark.parametrize("pages", [2, 7, 60])
def test_bot_cycle_with_low_exit_probability(spark, pages):
    transitions = {
        (f"p{page}", f"p{(page + 1) % pages}"): 1_000_000 for page in range(pages)
    }
    assert_hitting_probabilities_match(
        spark, transitions | {("p0", "buy"): 1, ("p1", "leave"): 2}, ("buy",)
    )


def test_long_linear_chain(spark):
    transitions = {(f"p{page}", f"p{page + 1}"): 1 for page in range(500)}
    assert_hitting_probabilities_match(
        spark, transitions | {("p500", "buy"): 1, ("p500", "leave"): 3}, ("buy",)
    )


def test_bot_cycle_among_states_that_cannot_be_eliminated(spark):
    transitions = {
        (f"p{origin}", f"p{destination}"): 1 + origin
        for origin in range(5)
        for destination in range(5)
    }
    transitions |= dict.fromkeys([("p0", "p1"), ("p1", "p2"), ("p2", "p0")], 1_000_000)
    assert_hitting_probabilities_match(
        spark,
        transitions | {("p3", "buy"): 1, ("p1", "leave"): 2, ("lost", "leave"): 1},
        ("buy",),
    )
