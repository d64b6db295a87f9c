"""Markov chain hitting probabilities: how likely a random walk over observed transitions is to ever reach a target.

Propagating walks step by step would take one join per transition in the longest walk, which can mean millions for a bot
alternating between two pages. Two techniques keep the number of joins independent of walk length:

* Pass-through states are eliminated, which collapses linear paths and cycles in a logarithmic number of passes.
* The remaining linear system is solved with GMRES (Saad and Schultz, 1986) at one join per iteration. Typical traffic
  needs about 20 iterations, and a cycle adds about one per state, regardless of how often it is traversed.

The chain and all vectors stay distributed; only dot products are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.names import typed_literal
from tallymill.operators.skew import find_hot_keys, salted_join, skew_join, with_share
from tallymill.sources.scratch import RollingScratchSpace, materialize

_TOLERANCE = 1e-12


def hitting_chances(moves: DataFrame, is_target: str) -> DataFrame:
    """Return the probability (``chance``) that a walk from each ``state`` reaches each ``target``.

    The input holds transition counts (``moves``) from ``origin`` to ``destination`` (non-null strings); transition
    probabilities are proportional to these counts. Walks end in terminal states, which have no outgoing transitions.
    There should be few of them, and every state must be able to reach one. ``is_target`` is a SQL predicate on
    ``destination``. Pairs with a probability of exactly 0 are omitted.
    """
    targets_df = moves.filter(is_target).selectExpr(
        "destination AS target", "destination AS state", "1d AS chance"
    )
    transitions_df = materialize(
        with_share(
            _collapse_passthrough_states(moves, is_target), ["origin"], "moves", "share"
        )
    )
    direct_hits_df = transitions_df.filter(is_target).selectExpr(
        "destination AS target", "origin AS state", "array(share) AS basis"
    )
    return _solve(
        transitions_df.withColumnRenamed("destination", "state"), direct_hits_df
    ).union(targets_df.distinct())


def _collapse_passthrough_states(moves: DataFrame, is_target: str) -> DataFrame:
    """Return an equivalent chain that bypasses pass-through states (non-targets with one non-terminal successor)."""

    def merge_transitions(df: DataFrame) -> DataFrame:
        # Drop self-loops, which delay a walk but do not affect hitting probabilities.
        grouped = df.filter("origin != destination").groupBy(
            "origin", "destination", "goes_on"
        )
        return scratch.keep(
            grouped.agg(
                F.expr("sum(double(moves)) AS moves"),
                F.expr("any(met_passage) AS met_passage"),
            )
        )

    scratch = RollingScratchSpace(moves.sparkSession)
    non_terminal_df = moves.selectExpr(
        "origin AS destination", "true AS goes_on"
    ).distinct()
    flagged_df = skew_join(
        moves, non_terminal_df, ["destination"], ["origin"], how="left"
    )
    chain_df = merge_transitions(flagged_df.selectExpr("*", "false AS met_passage"))
    hot_keys = find_hot_keys(chain_df, ["destination"])
    for iteration in count():
        edge_sql = "struct(destination, goes_on, moves)"
        exits_sql = f"array_append(collect_list(if(goes_on, null, {edge_sql})), max(if(goes_on, {edge_sql}, null))) AS exits"
        passthrough_df = (
            chain_df.groupBy("origin")
            .agg(
                *map(
                    F.expr,
                    ["count(goes_on) AS ways_on", "sum(moves) AS total", exits_sql],
                )
            )
            .withColumnRenamed("origin", "destination")
            .filter(f"ways_on = 1 AND NOT ({is_target})")
        )
        # Bypassing all states of a cycle at once may only rotate it, so alternate passes bypass a random half.
        is_bypassed = f"total IS NOT NULL AND pmod(xxhash64(destination, {iteration}), {1 + iteration % 2}) = 0"
        rerouted_sql = "transform(exits, way -> struct(way.destination, way.goes_on, moves * way.moves / total AS moves))"
        chain_df = merge_transitions(
            salted_join(
                chain_df, passthrough_df, ["destination"], ["origin"], hot_keys, "left"
            ).selectExpr(
                "origin",
                f"inline(if({is_bypassed}, {rerouted_sql}, array({edge_sql})))",
                "total IS NOT NULL AS met_passage",
            )
        )
        if chain_df.filter("met_passage").isEmpty():
            return chain_df


def _solve(transitions_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Solve ``x = b + P @ x`` with GMRES, for transition matrix ``P`` and ``b`` given by each row's single ``basis`` entry.

    Each iteration multiplies the latest basis vector by ``P`` and orthogonalises the result against the basis.
    ``hessenberg`` stores each product's basis coefficients, so minimising the residual is a small dense problem.
    """
    if vectors_df.isEmpty():
        return vectors_df.selectExpr("target", "state", "0d AS chance")
    hot_keys = find_hot_keys(transitions_df, ["state"])
    scratch = RollingScratchSpace(transitions_df.sparkSession)
    hessenberg = np.zeros((1, 0))
    gram = np.zeros((0, 0))
    for basis_size in count(1):
        latest_df = vectors_df.selectExpr(
            "target", "state", "element_at(basis, -1) AS value"
        )
        matvec_df = salted_join(
            transitions_df, latest_df, ["state"], ["origin"], hot_keys
        ).filter("origin != target")
        combined_df = vectors_df.unionByName(
            matvec_df.selectExpr("target", "origin AS state", "share * value AS swept"),
            True,
        )
        vectors_df = scratch.keep(
            combined_df.groupBy("target", "state").agg(
                F.expr(f"nvl(max(basis), array_repeat(0d, {basis_size})) AS basis"),
                F.expr("nvl(sum(swept), 0) AS swept"),
            )
        )
        latest_dots, matvec_dots = _dot_products(vectors_df)
        gram = np.block([[gram, latest_dots[:-1, None]], [latest_dots]])
        norms = np.sqrt(np.diag(gram))
        # Set up the least-squares problem for the residual, with basis vectors scaled to unit norm.
        system = (
            (np.eye(basis_size, basis_size - 1) - hessenberg)
            * norms[:, None]
            / norms[:-1]
        )
        rhs = np.eye(basis_size)[0]
        solution = np.linalg.lstsq(system, rhs, rcond=None)[0]
        if np.linalg.norm(rhs - system @ solution) <= _TOLERANCE * np.linalg.norm(
            solution
        ):
            probability = F.least(
                _linear_combination([*solution * norms[0] / norms[:-1], 0]), F.lit(1.0)
            )
            return vectors_df.select(
                "target", "state", probability.alias("chance")
            ).filter("chance > 0")

        # Use the full Gram matrix rather than assuming an orthogonal basis, so rounding errors do not accumulate.
        projection = (
            np.linalg.solve(gram / np.outer(norms, norms), matvec_dots / norms) / norms
        )
        hessenberg = np.block(
            [[hessenberg, projection[:, None]], [np.zeros(basis_size - 1), norms[-1]]]
        )
        next_vector = (F.col("swept") - _linear_combination(projection)) / float(
            norms[-1]
        )
        vectors_df = vectors_df.select(
            "target", "state", F.array_append("basis", next_vector).alias("basis")
        )


def _dot_products(vectors_df: DataFrame) -> np.ndarray:
    """Return each basis vector's dot products with the latest basis vector and the matrix-vector product (``swept``)."""
    entries_df = vectors_df.selectExpr(
        "element_at(basis, -1) AS newest",
        "swept",
        "posexplode(basis) AS (number, entry)",
    )
    products_df = entries_df.groupBy("number").agg(
        F.expr("sum(entry * newest)"), F.expr("sum(entry * swept)")
    )
    return np.array(sorted(products_df.collect())).T[1:]


def _linear_combination(weights: Sequence[float]) -> Column:
    terms = F.zip_with(
        "basis",
        typed_literal(list(map(float, weights)), "array<double>"),
        lambda x, weight: x * weight,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
