"""Counter reports. Each reads a folder containing ``counter_files``, ``counter_lines`` and ``etl_fields``.

Raw records are validated and deduplicated exactly as in a load into empty tables. Reports that write tables store them
under ``output``, or in scratch space if it is not given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.counters import (
    as_loaded,
    headers,
    joint,
    loader,
    metrics,
    models,
    monitoring,
)
from tallymill.plans.counters.mapping import RECORD_KEY, Mapping, read_mapping
from tallymill.plans.counters.records import Records, parse_all_records
from tallymill.plans.counters.shapes import unpivot_facts
from tallymill.plans.counters.star import Star
from tallymill.sources.inputs import EXTRA_FORMULAS, FIELD_MAPPING
from tallymill.sources.logs import read_log_tables
from tallymill.sources.scratch import ScratchSpace, resolve_output_folder

JOB_FIELDS = (
    "submit_rate",
    "running_jobs",
    "waiting_jobs",
    "finished_total",
    "failed_total",
    "job_seconds",
)
JOB_METRICS = ("submit_rate_avg", "waiting_jobs_max", "failed_share")


def _read_records(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> Records:
    """Read and parse the records for the given fact tables, or for all tables by default."""
    mapping = read_mapping(FIELD_MAPPING.read_in(spark, folder))
    return parse_all_records(
        read_log_tables(spark, folder),
        mapping if tables is None else mapping.only(*tables),
    )


def _read_facts(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> tuple[DataFrame, Mapping]:
    records = _read_records(spark, folder, tables)
    return records.facts(), records.mapping


def counter_latest_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the last line of every log into the star schema and return each line's status."""
    return loader.poll_counters(
        spark,
        folder,
        FIELD_MAPPING.path_in(folder),
        resolve_output_folder(spark, output),
    )


def counter_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the error table: every rejected record with its host, reason and raw text."""
    records = _read_records(spark, folder)
    star = Star(spark, resolve_output_folder(spark, output), records.mapping)
    star.add_errors(records.errors())
    return star.errors.read().drop("text_hash", "date_event", "logged_on")


def counter_formula_errors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all records with the extra formulas in ``etl_formulas`` and return the stored formula errors."""
    mapping_path = FIELD_MAPPING.path_in(folder)
    formulas_path = EXTRA_FORMULAS.path_in(folder)
    star = loader.open_star(
        spark,
        mapping_path,
        resolve_output_folder(spark, output),
        formulas=formulas_path,
    )
    loader.load_logs(read_log_tables(spark, folder), star)
    error_columns = ("agg_name", "formula", "host", "error_code", "error_message")
    return star.formula_errors.read().select("table_name", *RECORD_KEY, *error_columns)


def counter_fact_jobs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the wide table of job counters and return the columns that the jobs dashboard reads."""
    records = _read_records(spark, folder, ["fact_jobs"])
    star = Star(
        spark, resolve_output_folder(spark, output), records.mapping, free_form=False
    )
    with ScratchSpace(spark) as scratch:
        loader.Load(records, star, scratch).write_facts()
    return star.dashboard_view("fact_jobs", JOB_FIELDS, JOB_METRICS)


def counter_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the server and normalized metric names of every log."""
    return headers.header_catalogue(read_log_tables(spark, folder))


def counter_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counters added or removed between a server's consecutive log files."""
    return headers.header_drift(read_log_tables(spark, folder))


def counter_mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return logged counters that are unmapped, and mapping rows that match no log."""
    return headers.mapping_coverage(
        read_log_tables(spark, folder), FIELD_MAPPING.read_in(spark, folder)
    )


def counter_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's load status (loaded, duplicate or rejected) and the number of tables per outcome."""
    records = _read_records(spark, folder).kept(ScratchSpace(spark))
    return records.status(records.facts(with_readings=False))


def counter_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records refused for a duplicate key, with the record that won."""
    return _read_records(spark, folder).kept(ScratchSpace(spark)).duplicates()


def counter_rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mapping's standard metrics (per-host, fleet-wide or row-level) for every fact."""
    return metrics.compute_metric_values(*_read_facts(spark, folder), free_form=False)


def counter_custom_formulas(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all of the mapping's formulas for every fact, including composite window expressions."""
    return metrics.compute_metric_values(*_read_facts(spark, folder), free_form=True)


def counter_rolling_as_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-host rolling metrics as of each fact's load time."""
    return as_loaded.metrics_as_of_load(*_read_facts(spark, folder))


def counter_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate counters by hour, day and month, per host and fleet-wide."""
    return monitoring.compute_time_rollup(unpivot_facts(*_read_facts(spark, folder)))


def counter_daily_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's fleet-wide daily median and tail percentiles."""
    return monitoring.compute_daily_percentiles(
        unpivot_facts(*_read_facts(spark, folder))
    )


def counter_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each host's delivery lag, which shows whether stored metrics need repair."""
    return monitoring.compute_delivery_lag(
        _read_records(spark, folder).facts(with_readings=False)
    )


def counter_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly increase of each cumulative counter, accounting for counter resets."""
    full_mapping = read_mapping(FIELD_MAPPING.read_in(spark, folder))
    mapping = full_mapping.only(
        *[
            table
            for table, field in full_mapping.counters
            if field.endswith(monitoring.CUMULATIVE_SUFFIX)
        ]
    )
    facts = parse_all_records(read_log_tables(spark, folder), mapping).facts()
    return monitoring.compute_hourly_increments(unpivot_facts(facts, mapping))


def counter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps in each server's data, relative to its usual sampling interval."""
    return monitoring.detect_outages(
        _read_records(spark, folder).facts(with_readings=False)
    )


def counter_overload_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of high CPU load, with the peak job queue length of each."""
    tables = [table for table, _ in monitoring.OVERLOAD_COUNTERS.values()]
    return monitoring.detect_overload_episodes(*_read_facts(spark, folder, tables))


def counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers by z-score against each series' lookback window."""
    return monitoring.detect_anomalies(*_read_facts(spark, folder))


def counter_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlations between each server's counters."""
    return joint.compute_correlations(*_read_facts(spark, folder))


def counter_incident_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods of multivariate anomalies per server, with the counters that contribute to each."""
    return joint.detect_incidents(*_read_facts(spark, folder))


def counter_cpu_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each server's CPU cost per submitted job, running job and open session."""
    tables = [table for table, _ in models.CPU_MODEL_COUNTERS.values()]
    return models.fit_cpu_model(*_read_facts(spark, folder, tables))


def counter_disk_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each server's free disk space trend and the hours until the disk is full."""
    return models.forecast_disk_space(
        unpivot_facts(*_read_facts(spark, folder, [models.DISK_TABLE]))
    )
