"""Fit small linear models for all servers in parallel.

Each fit needs only a server's means and covariances. These are built-in aggregates that are partially aggregated
before the shuffle, and the normal equations are then solved with column expressions.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import epoch_minutes
from tallymill.plans.counters.mapping import HOST_KEY, Mapping
from tallymill.plans.counters.shapes import pivot_counters

CPU_MODEL_COUNTERS = {
    "submit": ("fact_jobs", "submit_rate"),
    "running": ("fact_jobs", "running_jobs"),
    "session": ("fact_users", "open_sessions"),
    "cpu": ("fact_machine", "cpu_pct"),
}
DISK_TABLE = "fact_machine"
DISK_FIELD = "disk_free_mb"


def fit_cpu_model(
    facts: DataFrame, mapping: Mapping, l2_penalty: float = 1.0, min_samples: int = 30
) -> DataFrame:
    """Fit a ridge regression per server and host for the CPU cost of a submitted job, running job and open session.

    The L2 penalty guarantees a unique solution even if the features are collinear or constant.
    """
    *features, target = columns = list(CPU_MODEL_COUNTERS)
    means = [F.avg(name).alias(f"mean_{name}") for name in columns]
    scatter_matrix = [
        (
            F.covar_pop(a, b) * F.count("*") + (l2_penalty if a == b != target else 0)
        ).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(columns, 2)
    ]
    equations_df = (
        pivot_counters(facts, mapping, CPU_MODEL_COUNTERS)
        .dropna()
        .groupBy(*HOST_KEY)
        .agg(F.count("*").alias("samples"), *means, *scatter_matrix)
        .filter(F.col("samples") >= min_samples)
    )
    explained_mean = " + ".join(f"per_{name} * mean_{name}" for name in features)
    squared_coefficients = " + ".join(f"pow(per_{name}, 2)" for name in features)
    return _solve_normal_equations(equations_df, features, target).selectExpr(
        *HOST_KEY,
        "samples",
        f"mean_{target} - ({explained_mean}) AS intercept",
        *[f"per_{name}" for name in features],
        f"sqrt(greatest({target}_{target} - {l2_penalty} * ({squared_coefficients}), 0) / samples) AS rmse",
    )


def _solve_normal_equations(
    df: DataFrame, features: list[str], target: str
) -> DataFrame:
    """Add the coefficients ``per_<feature>`` by Gaussian elimination on the symmetric matrix in columns ``<a>_<b>``.

    After elimination, ``<target>_<target>`` holds the minimised objective.
    """
    for i, pivot in enumerate(features):
        remaining = combinations_with_replacement([*features[i + 1 :], target], 2)
        df = df.withColumns(
            {
                f"{a}_{b}": F.expr(
                    f"{a}_{b} - {pivot}_{a} / {pivot}_{pivot} * {pivot}_{b}"
                )
                for a, b in remaining
            }
        )
    for i, name in reversed(list(enumerate(features))):
        solved_terms = "".join(
            f" - {name}_{other} * per_{other}" for other in features[i + 1 :]
        )
        df = df.withColumn(
            f"per_{name}", F.expr(f"({name}_{target}{solved_terms}) / {name}_{name}")
        )
    return df


def forecast_disk_space(values_df: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a linear trend to each host's free disk space and estimate the hours until it reaches zero."""
    return (
        values_df.filter(
            (F.col("table_name") == DISK_TABLE) & (F.col("field_name") == DISK_FIELD)
        )
        .withColumn("minute", epoch_minutes("date_time_key"))
        .groupBy(*HOST_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.max("date_time_key").alias("last_seen"),
            F.expr(
                "if(min(value) = max(value), 0, 60 * regr_slope(value, minute))"
            ).alias("mb_per_hour"),
            F.expr("(max(minute) * count(*) - sum(minute)) / count(*) / 60").alias(
                "hours_past_middle"
            ),
            F.avg("value").alias("mean_mb"),
        )
        .filter(F.col("samples") >= min_samples)
        .withColumn("fitted_mb", F.expr("mean_mb + mb_per_hour * hours_past_middle"))
        .withColumn(
            "hours_left",
            F.expr(
                "if(mb_per_hour < 0, try_divide(greatest(fitted_mb, 0), -mb_per_hour), null)"
            ),
        )
        .drop("hours_past_middle", "mean_mb")
    )
