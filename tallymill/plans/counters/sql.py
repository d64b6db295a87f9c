"""DuckDB SQL reference queries for the tables and reports produced by the counter jobs.

The tests compare each job with its reference query. The queries favour clarity (one row per cell, sliding window frames,
self-joins) over performance, so that they share no optimisations with the Spark implementation.
"""

_HEADER_CTES = r"""
header_lines AS (
    SELECT file_id, landed_at, host_name AS host, ifnull(host_name, 'unknown') AS host_name, line_text AS header,
           line_text.translate(' .', '__').replace('\\', '').translate('\"', '/').replace('/min', '_min').split(',')
               .list_transform(lambda cell: regexp_split_to_array(cell, '/+')) AS paths
    FROM counter_files JOIN counter_lines USING (file_id) WHERE line_no = 1),
headers AS (SELECT *, ifnull(paths[2][-3], 'unknown') AS server_name FROM header_lines),
header_cells AS (
    SELECT file_id, cell_no::INT AS cell_no, server_name, concat(paths[cell_no][-2], '/', paths[cell_no][-1]) AS metric
    FROM (SELECT *, unnest(generate_series(2, len(paths))) AS cell_no FROM headers))"""


def _build_load_ctes(lines_query: str) -> str:
    """Build the CTEs that model loading the record lines from ``lines_query`` into empty tables."""
    return rf"""{_HEADER_CTES},
split_lines AS (
    SELECT *, line_text.replace('"', '').split(',').list_transform(lambda cell: trim(cell, ' ')) AS cells
    FROM ({lines_query}) JOIN headers USING (file_id)),
records AS (
    SELECT *, len(cells) = len(paths) AS is_complete,
           if(is_complete AND regexp_matches(cells[1], '^\d\d/\d\d/\d\d\d\d ([01]\d|2[0-3]):\d\d:')
                  AND cells[1][7:10] <> '0000',
              try_strptime(cells[1][:16], '%m/%d/%Y %H:%M'), NULL) AS date_time_key
    FROM split_lines),
targets AS (
    SELECT DISTINCT replace(field_description, ' ', '_') AS metric, table_name, field_name
    FROM etl_fields WHERE field_description IS NOT NULL AND table_name IS NOT NULL AND field_name IS NOT NULL),
mapped AS (
    SELECT table_name, date_time_key, server_name, host_name, field_name, landed_at, file_id, line_no,
           if(regexp_full_match(cells[cell_no], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(cells[cell_no] AS DOUBLE), NULL) AS value
    FROM records JOIN header_cells USING (file_id, server_name) JOIN targets USING (metric)
    WHERE date_time_key IS NOT NULL),
attempts AS (
    SELECT table_name, date_time_key, server_name, host_name, landed_at, file_id, line_no,
           CASE WHEN count(*) > count(DISTINCT field_name) THEN 'repeated field'
                WHEN count(*) > count(*) FILTER (isfinite(value)) THEN 'bad value' END AS error_code,
           list((field_name, value) ORDER BY field_name) AS content, count(*) AS value_count, sum(value) AS value_sum
    FROM mapped GROUP BY table_name, date_time_key, server_name, host_name, landed_at, file_id, line_no),
facts AS (
    SELECT * FROM attempts WHERE error_code IS NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, date_time_key, server_name, host_name
                               ORDER BY landed_at, file_id, line_no) = 1),
stored AS (SELECT * FROM mapped SEMI JOIN facts USING (table_name, file_id, line_no))"""


_LOAD_CTES = _build_load_ctes("SELECT * FROM counter_lines WHERE line_no > 1")
_SERIES_KEY = "table_name, field_name, server_name, host_name"
_TIME_KEYS = """
    date_trunc('hour', date_time_key) AS date_time_hour_key, date_time_key::DATE::TIMESTAMP AS date_time_day_key,
    date_trunc('month', date_time_key)::TIMESTAMP AS date_time_month_key,
    strftime(date_time_key, '%Y-%m-%d %H:%M') AS label_yyyy_mm_dd_hh_mm,
    strftime(date_time_key, '%Y-%m-%d %H') AS label_yyyy_mm_dd_hh,
    strftime(date_time_key, '%Y-%m-%d') AS label_yyyy_mm_dd, strftime(date_time_key, '%Y-%m') AS label_yyyy_mm"""

HEADER_CATALOGUE = f"WITH {_HEADER_CTES} SELECT * FROM header_cells"

HEADER_DRIFT = f"""
WITH {_HEADER_CTES},
neighbours AS (
    SELECT file_id, server_name, host_name,
           lag(file_id) OVER (PARTITION BY server_name, host_name ORDER BY landed_at, file_id) AS previous_file_id
    FROM headers WHERE len(paths) > 1 QUALIFY previous_file_id IS NOT NULL)
SELECT n.file_id, metric, n.server_name, host_name, previous_file_id,
       if(bool_or(c.file_id = n.file_id), 'added', 'removed') AS change
FROM neighbours n JOIN header_cells c ON c.file_id IN (n.file_id, n.previous_file_id)
GROUP BY ALL HAVING count(DISTINCT c.file_id) = 1"""

MAPPING_COVERAGE = f"""
WITH {_LOAD_CTES},
logged AS (
    SELECT DISTINCT file_id, server_name, metric, (SELECT count(*) FROM records r WHERE r.file_id = c.file_id) AS n
    FROM header_cells c)
SELECT metric, table_name, field_name,
       CASE WHEN count(file_id) = 0 THEN 'unused' WHEN count(table_name) = 0 THEN 'unmapped' ELSE 'mapped' END AS state,
       count(file_id) AS files, count(DISTINCT server_name) AS servers, ifnull(sum(n), 0)::BIGINT AS records
FROM logged FULL JOIN targets USING (metric) GROUP BY ALL"""

STORED_VALUES = f"""
WITH {_LOAD_CTES}
SELECT table_name, date_time_key, server_name, host_name, field_name, value, file_id, line_no FROM stored"""

FACT_CHECKSUMS = f"""
WITH {_LOAD_CTES}
SELECT table_name, date_time_key, server_name, host_name, file_id, line_no, value_count, value_sum FROM facts"""

DATE_TIME_DIMENSION = (
    f"WITH {_LOAD_CTES} SELECT DISTINCT date_time_key, {_TIME_KEYS} FROM attempts"
)

HOST_DIMENSION = (
    f"WITH {_LOAD_CTES} SELECT DISTINCT server_name, host_name FROM attempts"
)

ERRORS = f"""
WITH {_LOAD_CTES},
judged AS (
    SELECT file_id, line_no, table_name, host, header, line_text,
           CASE WHEN NOT is_complete THEN 'count mismatch' WHEN r.date_time_key IS NULL THEN 'bad time'
                ELSE error_code END AS code
    FROM records r LEFT JOIN attempts USING (file_id, line_no))
SELECT file_id, line_no, table_name, host, code AS error_code,
       code || ' | header: ' || header || ' | record: ' || line_text AS error_message
FROM judged WHERE code IS NOT NULL"""

_STATUS_CTES = """
tallies AS (
    SELECT file_id, line_no, r.server_name, r.host_name, r.date_time_key, is_complete,
           count(f.value_count) AS tables_stored, count(a.error_code) AS tables_failed,
           count(a.value_count) - count(f.value_count) - count(a.error_code) AS tables_duplicate,
           ifnull(sum(f.value_count), 0)::BIGINT AS values_stored, ifnull(sum(f.value_sum), 0) AS value_sum
    FROM records r LEFT JOIN attempts a USING (file_id, line_no) LEFT JOIN facts f USING (file_id, line_no, table_name)
    GROUP BY ALL),
statuses AS (
    SELECT *, CASE WHEN NOT is_complete THEN 'incorrect counts of headers and values'
                   WHEN date_time_key IS NULL THEN 'bad time' WHEN tables_duplicate > 0 THEN 'duplicate key'
                   WHEN tables_failed > 0 THEN 'bad value' ELSE 'ok' END AS status
    FROM tallies)"""

LOAD_STATUS = f"""
WITH {_LOAD_CTES}, {_STATUS_CTES} SELECT file_id, line_no, status, tables_stored, tables_duplicate, tables_failed FROM statuses"""

LAST_LINE_STATUS = f"""
WITH {_build_load_ctes("SELECT * FROM counter_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id)")}, {_STATUS_CTES}
SELECT file_id, line_no, server_name, host_name, date_time_key, status, tables_stored, values_stored, value_sum
FROM statuses"""

DAILY_CONTENTS = f"""
WITH {_LOAD_CTES}
SELECT table_name, date_time_key::DATE AS fact_date, count(*) AS facts, sum(value_count)::BIGINT AS value_count,
       sum(value_sum) AS value_sum
FROM facts GROUP BY ALL"""

DUPLICATES = f"""
WITH {_LOAD_CTES}
SELECT table_name, a.file_id, a.line_no, date_time_key, server_name, host_name,
       f.file_id AS kept_file_id, f.line_no AS kept_line_no, a.content = f.content AS same_values
FROM attempts a JOIN facts f USING (table_name, date_time_key, server_name, host_name)
WHERE a.error_code IS NULL AND (a.file_id, a.line_no) <> (f.file_id, f.line_no)"""

_METRIC_DEFINITION_CTES = r"""
declared AS (
    SELECT table_name, field_name, field_agg_name AS agg_name, field_agg_formula AS formula,
           regexp_extract(formula, '^(avg|sum|min|max)\((\w+)\)( over \(\)|)$', ['f', 'x', 'fleet']) AS rolling,
           regexp_extract(formula, '^(\w+) ([-+*/]) (\w+)$', ['x', 'op', 'y']) AS plain,
           list(field_name) OVER (PARTITION BY table_name) AS fields
    FROM etl_fields WHERE table_name IS NOT NULL AND field_name IS NOT NULL),
definitions AS (
    SELECT table_name, field_name, agg_name, concat(rolling.f, plain.op) AS operation, concat(rolling.x, plain.x) AS x,
           plain.y AS y, rolling.fleet <> '' AS is_fleet
    FROM declared
    WHERE agg_name <> 'NULL' AND operation <> '' AND x IN fields AND (rolling.f <> '' OR y IN fields)
    QUALIFY row_number() OVER (PARTITION BY table_name, agg_name ORDER BY field_name, formula) = 1),
operands AS (
    SELECT table_name, date_time_key, server_name, host_name, agg_name, operation, is_fleet,
           landed_at, file_id, line_no, bool_or(s.field_name = d.field_name) AS is_wanted,
           max(value) FILTER (s.field_name = x) AS x_value, max(value) FILTER (s.field_name = y) AS y_value
    FROM stored s JOIN definitions d USING (table_name) GROUP BY ALL)"""

METRICS_WITH_SAMPLES = f"""
WITH {_LOAD_CTES}, {_METRIC_DEFINITION_CTES}
SELECT table_name, date_time_key, server_name, host_name, agg_name,
       CASE operation WHEN 'avg' THEN avg(x_value) OVER w WHEN 'sum' THEN sum(x_value) OVER w
                      WHEN 'min' THEN min(x_value) OVER w WHEN 'max' THEN max(x_value) OVER w
                      WHEN '+' THEN x_value + y_value WHEN '-' THEN x_value - y_value
                      WHEN '*' THEN x_value * y_value ELSE x_value / nullif(y_value, 0) END AS value,
       if(len(operation) > 1, count(x_value) OVER w, NULL) AS samples
FROM operands
WINDOW w AS (PARTITION BY table_name, agg_name, if(is_fleet, NULL, [server_name, host_name])
             ORDER BY date_time_key RANGE INTERVAL 610 MINUTE PRECEDING)
QUALIFY is_wanted"""

ROLLING_METRICS = f"SELECT * EXCLUDE (samples) FROM ({METRICS_WITH_SAMPLES})"

METRICS_AS_LOADED = f"""
WITH {_LOAD_CTES}, {_METRIC_DEFINITION_CTES}
SELECT table_name, a.date_time_key, server_name, host_name, agg_name,
       CASE max(a.operation) WHEN 'avg' THEN avg(b.x_value) WHEN 'sum' THEN sum(b.x_value)
                             WHEN 'min' THEN min(b.x_value) ELSE max(b.x_value) END AS value,
       count(b.x_value) AS samples
FROM operands a JOIN operands b USING (table_name, server_name, host_name, agg_name)
WHERE a.is_wanted AND len(a.operation) > 1 AND NOT a.is_fleet
  AND date_diff('minute', b.date_time_key, a.date_time_key) BETWEEN 0 AND 610
  AND (b.landed_at, b.file_id, b.line_no) <= (a.landed_at, a.file_id, a.line_no)
GROUP BY ALL"""

_JOB_FIELDS = (
    "submit_rate",
    "running_jobs",
    "waiting_jobs",
    "finished_total",
    "failed_total",
    "job_seconds",
)
_JOB_METRICS = ("submit_rate_avg", "waiting_jobs_max", "failed_share")

JOB_FACTS = f"""
SELECT date_time_key, server_name, host_name, {_TIME_KEYS},
       {", ".join(f"max(value) FILTER (field_name = '{name}') AS {name}" for name in _JOB_FIELDS)},
       {", ".join(f"max(value) FILTER (agg_name = '{name}') AS {name}" for name in _JOB_METRICS)}
FROM (({STORED_VALUES}) UNION ALL BY NAME ({ROLLING_METRICS})) WHERE table_name = 'fact_jobs' GROUP BY ALL"""

CURRENT_VALUES = f"""
WITH {_LOAD_CTES}
SELECT {_SERIES_KEY}, date_time_key, value, date_diff('minute', date_time_key, max(date_time_key) OVER ()) > 610 AS is_stale
FROM stored QUALIFY date_time_key = max(date_time_key) OVER (PARTITION BY {_SERIES_KEY})"""

TIME_ROLLUP = f"""
WITH {_LOAD_CTES},
periods AS (
    SELECT *, unnest(['hour', 'day', 'month']) AS grain,
           unnest([date_time_hour_key, date_time_day_key, date_time_month_key]) AS period_start,
           unnest([label_yyyy_mm_dd_hh, label_yyyy_mm_dd, label_yyyy_mm]) AS label
    FROM (SELECT *, {_TIME_KEYS} FROM stored))
SELECT table_name, field_name, grain, period_start, if(grouping(server_name) = 0, 'host', 'fleet') AS scope,
       server_name, host_name, label,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM periods
GROUP BY table_name, field_name, grain, period_start, label, GROUPING SETS ((server_name, host_name), ())"""

DELIVERY_LAG = f"""
WITH {_LOAD_CTES}
SELECT server_name, host_name, date_time_key::DATE AS fact_date, count(*) AS facts, avg(lag) AS avg_lag_minutes,
       max(lag) AS max_lag_minutes, count(*) FILTER (lag > 610) AS overdue_facts,
       count(*) FILTER (lag < 0) AS future_facts
FROM (SELECT *, date_diff('minute', date_time_key, landed_at) AS lag FROM facts) GROUP BY ALL"""

HOURLY_INCREMENTS = f"""
WITH {_LOAD_CTES},
steps AS (
    SELECT *, value - lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY date_time_key) AS step
    FROM stored WHERE ends_with(field_name, '_total') QUALIFY step IS NOT NULL)
SELECT {_SERIES_KEY}, date_trunc('hour', date_time_key) AS hour_start, count(*) AS steps,
       count(*) FILTER (step < 0) AS resets, sum(if(step < 0, value, step)) AS increase
FROM steps GROUP BY ALL"""

OUTAGES = f"""
WITH {_LOAD_CTES},
gaps AS (
    SELECT server_name, host_name, date_time_key AS last_seen,
           lead(date_time_key) OVER (PARTITION BY server_name, host_name ORDER BY date_time_key) AS next_seen,
           date_diff('minute', last_seen, next_seen) AS gap_minutes
    FROM (SELECT DISTINCT server_name, host_name, date_time_key FROM facts) QUALIFY next_seen IS NOT NULL)
SELECT * EXCLUDE (n),
       first_value(gap_minutes) OVER (PARTITION BY server_name, host_name ORDER BY n DESC, gap_minutes) AS usual_minutes
FROM (SELECT *, count(*) OVER (PARTITION BY server_name, host_name, gap_minutes) AS n FROM gaps)
QUALIFY gap_minutes > 3 * usual_minutes"""

OVERLOAD_EPISODES = f"""
WITH {_LOAD_CTES},
samples AS (
    SELECT *, lag(value) OVER w >= 80 AND lag(date_time_key) OVER w >= date_time_key - INTERVAL 15 MINUTE AS continues
    FROM stored WHERE table_name = 'fact_machine' AND field_name = 'cpu_pct'
    WINDOW w AS (PARTITION BY server_name, host_name ORDER BY date_time_key)),
episodes AS (
    SELECT server_name, host_name, min(date_time_key) AS started_at, max(date_time_key) AS ended_at,
           count(*) AS samples, max(value) AS peak_cpu, avg(value) AS avg_cpu
    FROM (SELECT *, count(*) FILTER (continues IS NOT TRUE)
                        OVER (PARTITION BY server_name, host_name ORDER BY date_time_key) AS episode FROM samples)
    WHERE value >= 80 GROUP BY server_name, host_name, episode HAVING count(*) >= 3)
SELECT *, (SELECT max(value) FROM stored s
           WHERE table_name = 'fact_jobs' AND field_name = 'waiting_jobs' AND s.server_name = e.server_name
             AND s.host_name = e.host_name AND date_time_key BETWEEN started_at AND ended_at) AS peak_waiting
FROM episodes e"""

ANOMALIES = f"""
WITH {_LOAD_CTES}
SELECT {_SERIES_KEY}, date_time_key, value, count(*) OVER w AS baseline_samples, avg(value) OVER w AS baseline_mean,
       (value - baseline_mean) / stddev_samp(value) OVER w AS z_score
FROM stored
WINDOW w AS (PARTITION BY {_SERIES_KEY} ORDER BY date_time_key
             RANGE BETWEEN INTERVAL 610 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY baseline_samples >= 30 AND min(value) OVER w < max(value) OVER w AND abs(round(z_score, 6)) > 4"""

CORRELATIONS = f"""
WITH {_LOAD_CTES}
SELECT server_name, host_name, a.table_name AS table_a, a.field_name AS field_a,
       b.table_name AS table_b, b.field_name AS field_b, count(*) AS minutes,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
          round(corr(a.value, b.value), 6), NULL) AS correlation
FROM stored a JOIN stored b USING (server_name, host_name, date_time_key)
WHERE (a.table_name, a.field_name) < (b.table_name, b.field_name) GROUP BY ALL HAVING count(*) >= 30"""

DISK_FORECAST = f"""
WITH {_LOAD_CTES},
points AS (
    SELECT *,
           date_diff('minute', max(date_time_key) OVER (PARTITION BY server_name, host_name), date_time_key) / 60 AS h
    FROM stored WHERE table_name = 'fact_machine' AND field_name = 'disk_free_mb')
SELECT server_name, host_name, count(*) AS samples, max(date_time_key) AS last_seen,
       if(min(value) = max(value), 0, regr_slope(value, h)) AS mb_per_hour, regr_intercept(value, h) AS fitted_mb,
       if(mb_per_hour < 0, greatest(fitted_mb, 0) / -mb_per_hour, NULL) AS hours_left
FROM points GROUP BY server_name, host_name HAVING count(*) >= 30"""

# Solve for the regression coefficients with Cramer's rule, computing determinants as scalar triple products.
CPU_MODEL = f"""
WITH {_LOAD_CTES},
samples AS (
    SELECT server_name, host_name,
           max(value) FILTER (table_name = 'fact_jobs' AND field_name = 'submit_rate') AS a,
           max(value) FILTER (table_name = 'fact_jobs' AND field_name = 'running_jobs') AS b,
           max(value) FILTER (table_name = 'fact_users' AND field_name = 'open_sessions') AS c,
           max(value) FILTER (table_name = 'fact_machine' AND field_name = 'cpu_pct') AS y
    FROM stored GROUP BY server_name, host_name, date_time_key HAVING a + b + c + y IS NOT NULL),
centred AS (
    SELECT *, a - avg(a) OVER h AS da, b - avg(b) OVER h AS db, c - avg(c) OVER h AS dc
    FROM samples WINDOW h AS (PARTITION BY server_name, host_name)),
equations AS (
    SELECT server_name, host_name,
           array_value(sum(da * da) + 1, sum(da * db), sum(da * dc)) AS u,
           array_value(sum(db * da), sum(db * db) + 1, sum(db * dc)) AS v,
           array_value(sum(dc * da), sum(dc * db), sum(dc * dc) + 1) AS w,
           array_value(sum(y * da), sum(y * db), sum(y * dc)) AS r
    FROM centred GROUP BY ALL HAVING count(*) >= 30),
slopes AS (
    SELECT server_name, host_name, array_inner_product(u, array_cross_product(v, w)) AS determinant,
           array_inner_product(r, array_cross_product(v, w)) / determinant AS per_submit,
           array_inner_product(u, array_cross_product(r, w)) / determinant AS per_running,
           array_inner_product(u, array_cross_product(v, r)) / determinant AS per_session
    FROM equations)
SELECT server_name, host_name, count(*) AS samples, avg(rest) AS intercept, per_submit, per_running, per_session,
       stddev_pop(rest) AS rmse
FROM (SELECT *, y - per_submit * a - per_running * b - per_session * c AS rest
      FROM samples JOIN slopes USING (server_name, host_name))
GROUP BY ALL"""
