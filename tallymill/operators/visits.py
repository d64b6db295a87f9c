"""The expected number of walks that visit each state of a Markov chain, and its probability of reaching the goal.

An all-pairs solve is quadratic in the number of states, and states derived from free text are mostly a long tail of
rare values. Low-degree states are therefore eliminated first, in batches, and only the remaining core is solved for
all pairs. The eliminated states are then restored by back-substitution in reverse order. Each needs only the results
of its own neighbours, as in the selected inversion of a sparse matrix (Takahashi, Fagan and Chen, 1973).

The back-substituted quantity is ``returns``: the expected visits to a transition's origin by a walk from its
destination, divided by the number of transitions observed from that origin. From a state to itself, this is the
reciprocal of the number of walks that visit the state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.markov import hitting_chances
from tallymill.operators.skew import skew_join
from tallymill.sources.scratch import materialize

GOAL, EXIT = "goal", "exit"

_TRANSITION_KEYS = ["origin", "destination"]
_MAX_BYPASS_EDGES = 256
# Each pass must eliminate more than this fraction of the states, which keeps the number of passes logarithmic.
_MIN_ELIMINATION_FRACTION = 1 / 5


class _EliminationStep(NamedTuple):
    """The outgoing transitions of eliminated states (``leaving``), and the bypass edges from each of their
    predecessors to each of their successors (``detours``)."""

    leaving: DataFrame
    detours: DataFrame


def compute_visits_and_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Return each non-absorbing ``state``, the expected ``walks`` that visit it, and its goal probability ``chance``.

    ``transitions_df`` holds the transition counts (``moves``) from each ``origin`` to each ``destination`` (non-null
    strings) of complete observed walks, which end in :data:`GOAL` or :data:`EXIT`. The random walks match the observed
    walks in number and start states.
    """
    chain_df = _merge_transitions(transitions_df)
    steps = []
    while (
        states_df := _select_states_to_eliminate(chain_df, seed=len(steps))
    ) is not None:
        chain_df, step = _eliminate_states(chain_df, states_df)
        steps.append(step)

    returns_df, probabilities_df = _solve_chain(chain_df)
    for step in reversed(steps):
        returns_df = returns_df.union(materialize(_restore_returns(step, returns_df)))
        probabilities_df = probabilities_df.union(
            materialize(_restore_probabilities(step, probabilities_df))
        )
    walks_df = returns_df.filter("origin = destination").selectExpr(
        "origin AS state", "1 / returns AS walks"
    )
    return walks_df.join(probabilities_df, "state", "left").fillna(0.0, "chance")


def _merge_transitions(transitions_df: DataFrame) -> DataFrame:
    # Drop self-loops: they delay a walk but do not change which states it reaches.
    return materialize(
        transitions_df.filter("origin != destination")
        .groupBy(_TRANSITION_KEYS)
        .agg(F.expr("sum(double(moves)) AS moves"))
    )


def _state_stats(chain_df: DataFrame) -> DataFrame:
    """Count each state's outgoing transitions (``total``), the walks that start there (``starts``), and the bypass
    edges needed to eliminate it (``detours``)."""
    endpoints_df = chain_df.selectExpr(
        "stack(2, origin, true, destination, false) AS (state, is_out)", "moves"
    )
    agg_exprs = (
        "sum(if(is_out, moves, 0)) AS total",
        "sum(if(is_out, moves, -moves)) AS starts",
        "count_if(is_out) * count_if(NOT is_out) AS detours",
    )
    return (
        endpoints_df.groupBy("state").agg(*map(F.expr, agg_exprs)).filter("total > 0")
    )


def _join_states(
    end: str, transitions_df: DataFrame, states_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join transitions to ``states_df`` on the ``end`` column, either ``origin`` or ``destination``."""
    return skew_join(
        transitions_df,
        states_df.withColumnRenamed("state", end),
        [end],
        _TRANSITION_KEYS,
        how=how,
    )


def _select_states_to_eliminate(chain_df: DataFrame, seed: int) -> DataFrame | None:
    """Return an independent set of states that need few bypass edges, or None if it is too small for another pass."""
    states_df = materialize(_state_stats(chain_df))
    rank = F.struct("detours", F.xxhash64("state", F.lit(seed)).alias("draw"), "state")
    candidates_df = states_df.filter(F.col("detours") <= _MAX_BYPASS_EDGES)
    neighbours_df = _join_states(
        "origin", chain_df, candidates_df.select("state", rank.alias("first"))
    )
    neighbours_df = _join_states(
        "destination",
        neighbours_df,
        candidates_df.select("state", rank.alias("second")),
    )
    deferred_df = neighbours_df.selectExpr("greatest(first, second).state AS state")
    selected_df = materialize(
        candidates_df.join(deferred_df, "state", "left_anti").select("state", "total")
    )
    return (
        selected_df
        if selected_df.count() > max(_MIN_ELIMINATION_FRACTION * states_df.count(), 1)
        else None
    )


def _eliminate_states(
    chain_df: DataFrame, states_df: DataFrame
) -> tuple[DataFrame, _EliminationStep]:
    """Return the chain with the given states eliminated, and the data needed to restore them."""
    joined_df = _join_states(
        "origin", chain_df, states_df.selectExpr("state", "total AS from_total"), "left"
    )
    joined_df = materialize(
        _join_states(
            "destination",
            joined_df,
            states_df.selectExpr("state", "total AS to_total"),
            "left",
        )
    )
    outgoing_df = joined_df.filter("from_total IS NOT NULL").selectExpr(
        *_TRANSITION_KEYS, "from_total", "moves / from_total AS onward"
    )
    incoming_df = joined_df.filter("to_total IS NOT NULL").selectExpr(
        "origin", "destination AS via", "moves", "to_total"
    )
    bypass_df = incoming_df.join(
        outgoing_df.withColumnRenamed("origin", "via"), "via"
    ).selectExpr(
        *_TRANSITION_KEYS,
        "via",
        "onward",
        "moves / to_total AS inward",
        "moves * onward AS moves",
    )
    unaffected_df = joined_df.filter("from_total IS NULL AND to_total IS NULL")
    bypass_df = materialize(bypass_df)
    return _merge_transitions(
        unaffected_df.select(*_TRANSITION_KEYS, "moves").union(
            bypass_df.select(*_TRANSITION_KEYS, "moves")
        )
    ), _EliminationStep(outgoing_df, bypass_df)


def _solve_chain(chain_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``returns`` for every transition and state, and every non-zero goal probability (``chance``)."""
    states_df = _state_stats(chain_df)
    hitting_probs_df = hitting_chances(chain_df, f"destination != '{EXIT}'").filter(
        "state != target"
    )
    # A state with no incoming transitions is still visited by the walks that start there.
    hitting_probs_df = hitting_probs_df.union(
        states_df.selectExpr("state AS target", "state", "1d AS chance")
    )
    walks_df = (
        hitting_probs_df.join(states_df, "state")
        .groupBy("target")
        .agg(F.expr("sum(starts * chance) AS walks"))
    )
    returns_df = hitting_probs_df.join(
        walks_df.filter(F.col("target") != GOAL), "target"
    )
    return (
        returns_df.selectExpr(
            "target AS origin", "state AS destination", "chance / walks AS returns"
        ),
        hitting_probs_df.filter(F.col("target") == GOAL).select("state", "chance"),
    )


def _restore_returns(step: _EliminationStep, returns_df: DataFrame) -> DataFrame:
    """Back-substitute ``returns`` for the eliminated states and their incoming and outgoing transitions."""
    stack_args = "origin, via, onward * returns, via, destination, inward * returns, via, via, inward * onward * returns"
    bypass_returns_df = skew_join(step.detours, returns_df, _TRANSITION_KEYS, ["via"])
    later_visits_df = bypass_returns_df.selectExpr(
        f"stack(3, {stack_args}) AS (origin, destination, returns)"
    )
    first_visits_df = step.leaving.selectExpr(
        "origin", "origin AS destination", "1 / from_total AS returns"
    ).distinct()
    return (
        later_visits_df.union(first_visits_df)
        .groupBy(_TRANSITION_KEYS)
        .agg(F.sum("returns").alias("returns"))
    )


def _restore_probabilities(
    step: _EliminationStep, probabilities_df: DataFrame
) -> DataFrame:
    probability = F.expr(
        f"least(sum(onward * if(destination = '{GOAL}', 1, nvl(chance, 0))), 1) AS chance"
    )
    return (
        _join_states("destination", step.leaving, probabilities_df, "left")
        .groupBy(F.col("origin").alias("state"))
        .agg(probability)
    )
