"""Multivariate analysis of a server's counters: pairwise correlations and anomaly detection.

Both operate on minute-by-counter matrices, one per host and 14-day block. Spark builds and distributes the blocks,
whose size is bounded by the block duration and the mapping. NumPy reduces each block to partial aggregates, which
Spark merges over the host's full history, so results do not depend on block boundaries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.batches import batched_udf
from tallymill.functions.calendar import MINUTES_PER_DAY, epoch_minutes, period_index
from tallymill.functions.names import typed_literal
from tallymill.operators.moments import Moments
from tallymill.plans.counters.mapping import FACT_KEY, HOST_KEY, HOST_SCHEMA, Mapping
from tallymill.plans.counters.monitoring import CUMULATIVE_SUFFIX
from tallymill.plans.counters.shapes import pivot_counters
from tallymill.session import register_pickle_by_value
from tallymill.sources.scratch import materialize

register_pickle_by_value(__name__)

_BLOCK_MINUTES = 14 * MINUTES_PER_DAY
_PAIR_MOMENTS = Moments(("a", "b"))

_REFITS = 7
_TRAINING_SEVERITY = 3.0
_NOISE_FLOOR = 0.02
_SINGLE_THRESHOLD_Z = 3.0
_WORST_RESIDUAL_FRACTION = 0.7


def _group_snapshots_by_block(
    facts: DataFrame,
    mapping: Mapping,
    counters: list[tuple[str, str]],
    overlap: int = 0,
) -> GroupedData:
    """Group snapshots by host and block, with counter values in the ``readings`` array. Each group also includes the
    rows from the preceding ``overlap`` minutes."""
    minute = epoch_minutes("date_time_key")
    block_ids = F.sequence(
        period_index(minute, _BLOCK_MINUTES),
        period_index(minute + overlap, _BLOCK_MINUTES),
    )
    partitioned_df = facts.withColumn("block", F.explode(block_ids)).repartition(
        *HOST_KEY, "block"
    )
    columns = {f"counter_{i}": counter for i, counter in enumerate(counters)}
    return (
        pivot_counters(partitioned_df, mapping, columns, "block")
        .select(
            *FACT_KEY,
            "block",
            minute.alias("minute"),
            F.array(*columns).cast("array<double>").alias("readings"),
        )
        .groupBy(*HOST_KEY, "block")
    )


def _readings_matrix(rows: pa.Table) -> np.ndarray:
    """Return the readings as a minute-by-counter matrix, with NaN for missing values."""
    return np.array(
        rows["readings"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ).reshape(len(rows), -1)


def compute_correlations(
    facts: DataFrame, mapping: Mapping, min_shared_minutes: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of each counter pair per host, over the minutes where both are present. The
    result is null if either counter is constant over those minutes."""
    counters = mapping.counters
    names = typed_literal(counters, "array<array<string>>")
    schema = ", ".join(
        [
            HOST_SCHEMA,
            "a bigint, b bigint, size bigint",
            *[f"{name} double" for name in _PAIR_MOMENTS.columns],
        ]
    )
    moments_df = _group_snapshots_by_block(facts, mapping, counters).applyInArrow(
        _compute_pairwise_moments, schema
    )
    return (
        _PAIR_MOMENTS.pool(moments_df, [*HOST_KEY, "a", "b"])
        .filter(F.col("size") >= min_shared_minutes)
        .select(
            *HOST_KEY,
            names[F.col("a")][0].alias("table_a"),
            names[F.col("a")][1].alias("field_a"),
            names[F.col("b")][0].alias("table_b"),
            names[F.col("b")][1].alias("field_b"),
            F.col("size").alias("minutes"),
            F.nanvl(F.round(Moments.correlation("a", "b"), 6), F.lit(None)).alias(
                "correlation"
            ),
        )
    )


def _compute_pairwise_moments(rows: pa.Table) -> pa.Table:
    """Compute one block's :class:`Moments` for each counter pair ``a < b``, using pairwise-complete observations."""
    values = _readings_matrix(rows)
    present = ~np.isnan(values)
    tables = []
    for a in range(values.shape[1]):
        b_indices = a + 1 + np.flatnonzero(present[present[:, a], a + 1 :].any(axis=0))
        both_present = present[:, [a]] & present[:, b_indices]
        counts = both_present.sum(axis=0)
        summary = {"a": np.full(len(b_indices), a), "b": b_indices, "size": counts}
        centred = {}
        for side, x in (
            ("a", np.broadcast_to(values[:, [a]], both_present.shape)),
            ("b", values[:, b_indices]),
        ):
            summary[f"avg_{side}"] = x.sum(axis=0, where=both_present) / counts
            summary[f"min_{side}"] = x.min(axis=0, where=both_present, initial=np.inf)
            summary[f"max_{side}"] = x.max(axis=0, where=both_present, initial=-np.inf)
            centred[side] = np.where(both_present, x - summary[f"avg_{side}"], 0)
        for x, y in ("aa", "bb", "ab"):
            summary[f"covar_{x}_{y}"] = (centred[x] * centred[y]).sum(axis=0) / counts
        tables.append(
            pa.table(
                {name: pa.repeat(rows[name][0], len(b_indices)) for name in HOST_KEY}
                | summary
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def detect_incidents(
    facts: DataFrame,
    mapping: Mapping,
    severity_threshold: float = 4.0,
    max_gap_minutes: int = 15,
    min_samples: int = 3,
) -> DataFrame:
    """Detect periods in which a host's counters jointly deviate from that host's baseline.

    The baseline is a multivariate normal distribution fitted to the host's full history, excluding outliers.
    Cumulative counters are converted to rates between readings at most a day apart. A minute's severity is its
    Mahalanobis distance expressed as a z-score, so ordinary CPU load on an idle server is flagged even though no single
    counter is anomalous; such incidents are marked ``hidden_from_thresholds``. ``counters`` lists the counters with the
    largest residuals when predicted from the others.
    """
    counters = _get_distinct_counters(mapping)
    cumulative_indices = [
        i for i, (_, field) in enumerate(counters) if field.endswith(CUMULATIVE_SUFFIX)
    ]
    blocks_df = _group_snapshots_by_block(
        facts, mapping, counters, MINUTES_PER_DAY
    ).applyInArrow(
        lambda rows: _pack_block(rows, cumulative_indices),
        f"{HOST_SCHEMA}, times array<timestamp_ntz>, matrix binary, sums array<double>",
    )
    score_udf = batched_udf(
        partial(_find_anomalous_minutes, threshold=severity_threshold),
        "array<struct<date_time_key: timestamp_ntz, severity: double, single_z: double, misfits: array<double>>>",
    )
    anomalies_df = _fit_host_models(materialize(blocks_df)).select(
        *HOST_KEY, F.inline(score_udf("times", "matrix", "scales", "model"))
    )
    mean_residuals = [
        F.struct(
            F.avg(F.col("misfits")[i]).alias("misfit"),
            F.lit(".".join(counter)).alias("name"),
        )
        for i, counter in enumerate(counters)
    ]
    return (
        anomalies_df.groupBy(
            *HOST_KEY, F.session_window("date_time_key", f"{max_gap_minutes} minutes")
        )
        .agg(
            F.min("date_time_key").alias("started_at"),
            F.max("date_time_key").alias("ended_at"),
            F.count("*").alias("samples"),
            F.max("severity").alias("peak_severity"),
            F.max("single_z").alias("peak_single_z"),
            F.sort_array(
                F.array(*mean_residuals).cast(
                    "array<struct<misfit double, name string>>"
                ),
                asc=False,
            ).alias("blame"),
        )
        .filter(F.col("samples") >= min_samples)
        .withColumn(
            "hidden_from_thresholds", F.col("peak_single_z") < _SINGLE_THRESHOLD_Z
        )
        .withColumn(
            "blame",
            F.expr(
                f"filter(blame, c -> c.misfit >= {_WORST_RESIDUAL_FRACTION} * get(blame, 0).misfit)"
            ),
        )
        .withColumn("counters", F.array_join("blame.name", ", "))
        .drop("session_window", "blame")
    )


def _get_distinct_counters(mapping: Mapping) -> list[tuple[str, str]]:
    """Return the mapping's counters, deduplicated by their source metrics."""
    by_source = {}
    for table in mapping.tables:
        for field in table.fields:
            by_source.setdefault(field.metrics, (table.name, field.name))
    return list(by_source.values())


def _pack_block(rows: pa.Table, cumulative_indices: list[int]) -> pa.Table:
    """Pack a block into one row: its ``times``, its feature ``matrix`` and the ``sums`` used for standardisation."""
    rows = rows.sort_by("minute")
    minute = rows["minute"].to_numpy()
    values = _readings_matrix(rows)
    for i in cumulative_indices:
        observed = np.flatnonzero(~np.isnan(values[:, i]))
        gaps = np.diff(minute[observed], prepend=np.nan)
        rates = np.diff(values[observed, i], prepend=np.nan) / gaps
        values[observed, i] = np.where(
            (rates >= 0) & (gaps <= MINUTES_PER_DAY), rates, np.nan
        )

    in_block = minute // _BLOCK_MINUTES == rows["block"].to_numpy()
    # The variance of counts grows with their mean, so the model is fitted on square roots to stabilise it.
    features = np.hstack([values, np.sign(values) * np.sqrt(np.abs(values))])[in_block]
    sums = np.concatenate(
        [
            (~np.isnan(features)).sum(axis=0),
            np.nansum(features, axis=0),
            np.nansum(features**2, axis=0),
        ]
    )
    times = pa.ListArray.from_arrays(
        [0, in_block.sum()], rows["date_time_key"].combine_chunks().filter(in_block)
    )
    host = {name: rows[name][:1] for name in HOST_KEY}
    return pa.table(
        host | {"times": times, "matrix": [features.tobytes()], "sums": [sums]}
    )


def _sum_arrays_by_host(
    blocks_df: DataFrame, array_column: Column, alias: str
) -> DataFrame:
    """Sum an array column element-wise across each host's blocks."""
    merge_sql = "(so_far, next) -> zip_with(so_far, next, (a, b) -> nvl(a, 0) + b)"
    sum_sql = f"aggregate(collect_list(part), array_repeat(0d, 0), {merge_sql})"
    return (
        blocks_df.withColumn("part", array_column)
        .groupBy(*HOST_KEY)
        .agg(F.expr(sum_sql).alias(alias))
    )


def _fit_host_models(blocks_df: DataFrame) -> DataFrame:
    """Fit a model per host and join its ``scales`` and ``model``, both sufficient statistics, to each block.

    The mean and covariance are estimated by expectation-maximisation, which handles logs with missing counters. Each
    iteration excludes the minutes that the previous one scored as outliers.
    """
    scaled_df = materialize(
        blocks_df.join(
            _sum_arrays_by_host(blocks_df, F.col("sums"), "scales"), list(HOST_KEY)
        )
    )
    block_stats = batched_udf(
        lambda *args: _evaluate_block(*args)[-1], "array<double>"
    )("matrix", "scales", "model")
    fitted_df = scaled_df.withColumn("model", F.lit(None).cast("array<double>"))
    for _ in range(_REFITS):
        fitted_df = scaled_df.join(
            _sum_arrays_by_host(fitted_df, block_stats, "model"), list(HOST_KEY)
        )
    return fitted_df


def _find_anomalous_minutes(
    times: list,
    matrix: bytes,
    scales: list[float],
    model: list[float],
    threshold: float,
) -> list[tuple]:
    severity, max_abs_z, residuals, _ = _evaluate_block(matrix, scales, model)
    return [
        (times[i], severity[i], max_abs_z[i], residuals[i])
        for i in np.flatnonzero(severity > threshold)
    ]


def _standardise(matrix: bytes, scales: list[float]) -> np.ndarray:
    """Scale each column to zero mean and unit variance over the host's history. Constant columns become NaN."""
    count, total, sum_squares = np.reshape(scales, (3, -1))
    with np.errstate(all="ignore"):
        mean = total / count
        variance = sum_squares / count - mean**2
        stddev = np.where(
            (variance > 1e-12 * mean**2) & np.isfinite(variance),
            np.sqrt(variance),
            np.nan,
        )
        return (np.frombuffer(matrix).reshape(-1, len(mean)) - mean) / stddev


def _evaluate_block(
    matrix: bytes, scales: list[float], model: list[float] | None
) -> tuple[np.ndarray, ...]:
    """Score a block against a model. Return each minute's severity and maximum absolute z-score, each value's absolute
    standardised residual given the minute's other values, and the block's sufficient statistics for the next fit.
    """
    z_scores, features = np.hsplit(_standardise(matrix, scales), 2)
    n_features = features.shape[1]
    # The model is the sum of the outer products of (1, features). One pseudo-observation keeps it positive definite.
    moments = np.eye(n_features + 1) + (
        np.reshape(model, (n_features + 1, -1)) if model else 0
    )
    mean = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)

    severity = np.zeros(len(features))
    residuals = np.zeros(features.shape)
    sums = np.zeros(moments.shape)
    patterns, pattern_ids = np.unique(~np.isnan(features), axis=0, return_inverse=True)
    for pattern_id in np.flatnonzero(patterns.any(axis=1)):
        observed = patterns[pattern_id]
        row_indices = np.flatnonzero(pattern_ids == pattern_id)
        precision = np.linalg.inv(
            covariance[np.ix_(observed, observed)]
            + _NOISE_FLOOR * np.eye(observed.sum())
        )
        centred = features[np.ix_(row_indices, observed)] - mean[observed]
        weighted = centred @ precision
        severity[row_indices] = _chi_squared_to_z_score(
            (weighted * centred).sum(axis=1), observed.sum()
        )
        residuals[np.ix_(row_indices, observed)] = np.abs(weighted) / np.sqrt(
            np.diag(precision)
        )

        imputed = np.where(
            observed, features[row_indices], mean + weighted @ covariance[observed]
        )
        inliers = np.insert(
            imputed[severity[row_indices] < _TRAINING_SEVERITY], 0, 1, axis=1
        )
        conditional_cov = (
            covariance - covariance[:, observed] @ precision @ covariance[observed]
        ) * np.outer(~observed, ~observed)
        sums += inliers.T @ inliers + len(inliers) * np.pad(conditional_cov, (1, 0))
    return (
        severity,
        np.nan_to_num(np.abs(z_scores)).max(axis=1),
        residuals,
        sums.ravel(),
    )


def _chi_squared_to_z_score(
    squared_distance: np.ndarray, degrees_of_freedom: int
) -> np.ndarray:
    """Apply the Wilson-Hilferty transform to chi-squared values, so minutes with different counters are comparable."""
    variance = 2 / (9 * degrees_of_freedom)
    return (np.cbrt(squared_distance / degrees_of_freedom) - 1 + variance) / np.sqrt(
        variance
    )
