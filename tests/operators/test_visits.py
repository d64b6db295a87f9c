"""Test visits and hitting probabilities for all states against a per-state dense reference solution."""

from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import patch

from tallymill.operators import visits
from tallymill.operators.visits import EXIT, GOAL, compute_visits_and_probabilities
from tests.support import assert_same_rows, solve_hitting_probabilities


def assert_visits_and_probabilities_match(spark, walks: list[list[str]]) -> None:
    transitions = Counter(edge for walk in walks for edge in pairwise(walk))
    start_counts = Counter(walk[0] for walk in walks)

    def compute_expected_visitors(state: str) -> float:
        probabilities = solve_hitting_probabilities(state, transitions) | {state: 1.0}
        return sum(
            count * probabilities[start] for start, count in start_counts.items()
        )

    expected = [
        (state, compute_expected_visitors(state), probability)
        for state, probability in solve_hitting_probabilities(GOAL, transitions).items()
    ]
    transitions_df = spark.createDataFrame(
        [(*edge, n) for edge, n in transitions.items()],
        ["origin", "destination", "moves"],
    )
    assert_same_rows(
        compute_visits_and_probabilities(transitions_df), expected, tolerance=1e-8
    )


def test_long_tail_states_are_excluded_from_all_pairs_solve(spark):
    rng = Random(5)

    def sample_state() -> str:
        return (
            f"common{rng.randrange(4)}"
            if rng.random() < 0.8
            else f"rare{rng.randrange(400)}"
        )

    walks = [
        [*(sample_state() for _ in range(rng.randint(1, 6))), rng.choice([GOAL, EXIT])]
        for _ in range(300)
    ]
    with patch.object(
        visits, "hitting_chances", wraps=visits.hitting_chances
    ) as solver_spy:
        assert_visits_and_probabilities_match(spark, walks)
    assert len({state for walk in walks for state in walk}) > 150
    assert solver_spy.call_args.args[0].select("origin").distinct().count() < 10


def test_all_states_eliminated_including_bot_cycle(spark, many_hot_keys):
    assert_visits_and_probabilities_match(
        spark,
        [
            ["a", "b"] * 10_000 + [GOAL],
            ["b", "b", EXIT],
            ["c", "d", "c", EXIT],
            ["e", GOAL],
        ],
    )


def test_core_state_without_incoming_transitions(spark):
    assert_visits_and_probabilities_match(
        spark, [["first", "second", GOAL], ["first", EXIT], ["second", EXIT]]
    )
