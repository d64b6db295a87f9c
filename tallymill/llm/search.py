"""Exact top-k inner product search using no-random-access (NRA) aggregation (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards and probes (query vectors) into blocks; each task processes one shard-block
pair, or tile. It sorts the shard once per dimension and scans the lists in descending order, tracking lower and upper
bounds on every score. A probe terminates once no upper bound outside the top k reaches the k-th best lower bound. Exact
scores are then computed for the top k only, and the per-shard results are merged. Early termination depends on the data:
vectors with a few dominant components need a small fraction of each list, while uniform ones need nearly all of it.

Shards are searched in waves that grow by a factor of 16. A probe's current k-th best score is its score threshold
(``floor``) in the next wave: a shard is pruned once none of its vectors can reach the threshold, and only matches that
reach it are shuffled. Each probe therefore yields about 16 * k rows per wave instead of k per shard.

Edge cases: rows with a null id, null vector or null component are dropped. Duplicate ids keep the lexicographically
smallest vector. Shorter vectors are zero-padded. Ties are broken by the smaller id, and scores are clamped to the int64
range. Other columns are ignored. The result is empty if there are no vectors or no probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.sources.scratch import materialize
from tallymill.sources.tables import create_empty_df

_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "share_read": pa.float64(),
    }
)
# Fractions of each sorted list after which the score bounds are checked.
_PRUNING_FRACTIONS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 15 / 16, 1)
_PROBES_PER_BATCH = 128
_WAVE_GROWTH = 16
_MAX_TASKS = 100_000
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    vectors_df: DataFrame,
    probes_df: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 4096,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each probe's top ``k`` vectors by inner product. Both inputs need a ``vec_id`` and an integer ``vector``.

    Output columns are ``query_id`` (the probe id), ``rank`` (1-based), ``vec_id``, ``score`` and ``share_read`` (the
    fraction of the sorted lists scanned in the match's shard).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df = _prepare_vectors(vectors_df)
    probes_df = _prepare_vectors(probes_df)
    num_shards = math.ceil(vectors_df.count() / shard_rows) or 1
    num_blocks = math.ceil(probes_df.count() / block_rows) or 1
    vectors_df = vectors_df.withColumn("shard", _part(num_shards))
    probes_df = probes_df.withColumn("block", _part(num_blocks))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    top_k_df = create_empty_df(
        vectors_df.sparkSession, from_arrow_schema(_MATCH_SCHEMA).add("rank", "integer")
    )
    for wave in _shard_waves(num_shards):
        thresholds_df = top_k_df.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        matches_df = _search_wave(
            vectors_df,
            wave,
            probes_df.join(thresholds_df, "vec_id", "left"),
            range(num_blocks),
            k + skip_own_id,
        )
        if skip_own_id:
            matches_df = matches_df.where("vec_id != query_id")
        top_k_df = materialize(
            matches_df.union(top_k_df.drop("rank"))
            .withColumn("rank", rank)
            .where(F.col("rank") <= k)
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score", "share_read")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _part(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _shard_waves(num_shards: int) -> Iterator[range]:
    start, stop = 0, _WAVE_GROWTH
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * _WAVE_GROWTH


def _search_wave(
    vectors_df: DataFrame, shards: range, probes_df: DataFrame, blocks: range, k: int
) -> DataFrame:
    """Return each probe's top ``k`` matches per shard, excluding scores below its ``floor``."""

    def explode_range(ids: range) -> Column:
        return F.explode(F.sequence(F.lit(ids[0]), F.lit(ids[-1])))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    wave_vectors_df = vectors_df.where(
        F.col("shard").between(shards[0], shards[-1])
    ).withColumn("is_probe", F.lit(False))
    wave_probes_df = probes_df.withColumn("is_probe", F.lit(True)).withColumn(
        "shard", explode_range(shards)
    )
    tiles_df = wave_vectors_df.withColumn("block", explode_range(blocks)).unionByName(
        wave_probes_df, allowMissingColumns=True
    )
    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE from coalescing them by size.
    tiles_df = tiles_df.repartition(
        min(4 * len(shards) * len(blocks), _MAX_TASKS), "shard", "block"
    )
    return tiles_df.groupBy("shard", "block").applyInArrow(
        search, from_arrow_schema(_MATCH_SCHEMA)
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    if is_probe.all() or not is_probe.any():
        return _MATCH_SCHEMA.empty_table()
    matrix = _exact_matrix(tile["vector"].combine_chunks())
    thresholds = tile["floor"].fill_null(_LEAST).to_numpy()
    shard = matrix[~is_probe]
    probes = matrix[is_probe]
    thresholds = thresholds[is_probe]
    probe_idx, match_idx, scores, depths = map(
        np.concatenate,
        zip(*_top_k_in_shard(shard, probes, thresholds, min(k, len(shard)))),
    )
    scores = scores.clip(_LEAST, _GREATEST).astype(np.int64)
    matches = pa.table(
        [
            ids[is_probe][probe_idx],
            ids[~is_probe][match_idx],
            scores,
            depths / len(shard),
        ],
        schema=_MATCH_SCHEMA,
    )
    return matches.filter(scores >= thresholds[probe_idx])


def _exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, using the fastest dtype that represents all score bounds exactly."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_magnitude = (np.abs(matrix.astype(float)).max(initial=0) + 1) ** 2 * matrix.size
    return matrix.astype(
        float
        if max_magnitude < 2**53
        else np.int64 if max_magnitude < 2**62 else object
    )


def _top_k_in_shard(
    shard: np.ndarray, probes: np.ndarray, thresholds: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield parallel arrays of probe index, match index, score and the scan depth at which the probe terminated."""
    shard_size = len(shard)
    # Each dimension has one list for positive weights and a negated one for negative weights, making the sum monotone.
    components = np.hstack([shard, -shard])
    sorted_idx = np.argsort(-components, axis=0, kind="stable")
    sorted_components = np.take_along_axis(components, sorted_idx, axis=0)
    # Scale scores to make room for a tiebreaker that favours earlier rows, so that no two bounds are equal.
    weights = np.maximum(np.hstack([probes, -probes]), 0) * shard_size
    tiebreaker = np.arange(shard_size)[::-1].astype(shard.dtype)
    # The tolerance prevents rounding errors from pruning a score equal to its threshold.
    thresholds = np.where(
        thresholds == _LEAST,
        -np.inf,
        (thresholds - 1e-12 * np.abs(thresholds)) * shard_size,
    )

    min_components = np.tile(components.min(axis=0), (shard_size, 1))
    pending, prev_depth = np.arange(len(probes)), 0
    for depth in sorted(
        {math.ceil(fraction * shard_size) for fraction in _PRUNING_FRACTIONS}
    ):
        np.put_along_axis(
            min_components,
            sorted_idx[prev_depth:depth],
            sorted_components[prev_depth:depth],
            axis=0,
        )
        max_components = np.maximum(min_components, sorted_components[depth - 1])
        prev_depth = depth
        next_pending = []
        for batch in np.split(
            pending, range(_PROBES_PER_BATCH, len(pending), _PROBES_PER_BATCH)
        ):
            lower = weights[batch] @ min_components.T + tiebreaker
            upper = weights[batch] @ max_components.T + tiebreaker
            kth_lower = np.partition(lower, -k, axis=1)[:, -k, None]
            is_candidate = (upper >= kth_lower) & (upper >= thresholds[batch, None])
            is_done = is_candidate.sum(axis=1) <= k
            row_idx, match_idx = np.nonzero(is_candidate[is_done])
            probe_idx = batch[is_done][row_idx]
            yield probe_idx, match_idx, (probes[probe_idx] * shard[match_idx]).sum(
                axis=1
            ), np.full(len(match_idx), depth)
            next_pending.append(batch[~is_done])
        pending = np.concatenate(next_pending)
        if not len(pending):
            return
