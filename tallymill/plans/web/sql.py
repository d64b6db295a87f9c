"""DuckDB reference queries that define the expected output of the web reports.

The tests compare each report with its reference query. The queries favour clarity over performance (full join
fan-out, windows over all of a visitor's events), so that they share no optimisations with the Spark code.
"""

from tallymill.functions.event_params import PAGE_PATTERN
from tallymill.plans.web.events import EXTRACTED_PARAM_KEYS
from tallymill.sources.shards import REPORT_SHARDS

_IN_SHARD_RANGE = f"table_suffix >= '{REPORT_SHARDS.first}' AND table_suffix <= '{REPORT_SHARDS.last}'"
_FIRST_VALUES = ", ".join(
    f"list_filter(event_params, lambda p: p.key = '{key}')[1].value AS v_{key}"
    for key in EXTRACTED_PARAM_KEYS
)

FLAT_EVENTS = f"""
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id, make_timestamp(event_timestamp)::DATE AS event_date,
       traffic_source.source AS source, traffic_source.medium AS medium, v_campaign.string_value AS campaign,
       ifnull(v_ga_session_id.int_value,
              try_cast(trunc(ifnull(v_ga_session_id.float_value, v_ga_session_id.double_value)) AS BIGINT)) session_id,
       ifnull(v_session_engaged.int_value, ifnull(v_session_engaged.float_value, v_session_engaged.double_value))
           AS session_engaged,
       v_engagement_time_msec.int_value AS engagement_time_msec,
       nullif(regexp_extract(v_page_location.string_value, '{PAGE_PATTERN}', 1), '') AS page, device_category
FROM (SELECT *, {_FIRST_VALUES} FROM web_events)"""

EVENT_PARAMS = f"SELECT * EXCLUDE (device_category) FROM ({FLAT_EVENTS})"

_SESSION_EVENTS = f"SELECT * FROM ({FLAT_EVENTS}) WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL"

_DUPLICATE_KEY_CONDITIONS = {
    key: f"len(list_filter(event_params, lambda p: p.key = '{key}')) > 1"
    for key in EXTRACTED_PARAM_KEYS
}

DUPLICATE_PARAM_KEY_COUNTS = f"""
SELECT table_suffix, count(*) AS events, count(*) FILTER ({" OR ".join(_DUPLICATE_KEY_CONDITIONS.values())}) AS ambiguous_events,
       {", ".join(f"count(*) FILTER ({condition}) AS repeated_{key}" for key, condition in _DUPLICATE_KEY_CONDITIONS.items())}
FROM web_events GROUP BY ALL"""

SHARD_INVENTORY = f"""
SELECT table_suffix, count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
       sum(ifnull(len(event_params), 0))::BIGINT AS params,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
       count(*) FILTER (strftime(make_timestamp(event_timestamp), '%Y%m%d') <> table_suffix) AS other_day_events
FROM web_events WHERE {_IN_SHARD_RANGE} GROUP BY ALL"""

DELIVERY_DELAYS = """
WITH deliveries AS (
    SELECT make_timestamp(event_timestamp)::DATE AS event_date,
           list(try_strptime(right(table_suffix, 8), '%Y%m%d')::DATE) AS days
    FROM web_events GROUP BY user_pseudo_id, event_timestamp, event_name)
SELECT event_date, (list_min(days) - event_date)::INT AS days_late, count(*) AS events,
       sum(len(days) - 1)::BIGINT AS extra_copies, count(*) FILTER (list_unique(days) > 1) AS redelivered_later
FROM deliveries GROUP BY ALL"""

PARAM_AUDIT = """
WITH numbered AS (
    SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY event_name) AS named FROM web_events),
elements AS (
    SELECT event_name, id, named, p.key AS param_key, p.value AS v, count(*) OVER (PARTITION BY id, p.key) AS uses
    FROM (SELECT event_name, id, named, unnest(event_params) AS p FROM numbered) WHERE p.key IS NOT NULL)
SELECT event_name, param_key, count(DISTINCT id) AS events, count(DISTINCT id) FILTER (uses > 1) AS repeated_events,
       count(DISTINCT id) / max(named) AS coverage, count(v.string_value) AS string_values,
       count(v.int_value) AS int_values, count(v.float_value) AS float_values, count(v.double_value) AS double_values,
       count(*) FILTER (v.string_value IS NULL AND v.int_value IS NULL
                        AND v.float_value IS NULL AND v.double_value IS NULL) AS empty_values
FROM elements GROUP BY ALL"""

_FACTS_FROM_FLAT_EVENTS = """
SELECT event_date, source, medium, campaign, user_pseudo_id, session_id, count(*) AS events,
       ('add_to_cart' IN list(event_name))::INT AS add_to_cart,
       ('begin_checkout' IN list(event_name))::INT AS begin_checkout, ('purchase' IN list(event_name))::INT AS purchase,
       ifnull(max(session_engaged), 0) AS session_engaged,
       sum(ifnull(engagement_time_msec, 0))::BIGINT AS engagement_time_msec
FROM flat GROUP BY ALL"""

SESSION_FACTS_OF_ALL_SHARDS = f"WITH flat AS ({FLAT_EVENTS}) {_FACTS_FROM_FLAT_EVENTS}"

_PAIR_CTES = f"""
flat AS (SELECT * FROM ({FLAT_EVENTS}) WHERE {_IN_SHARD_RANGE}),
facts AS (SELECT *, count(*) OVER (PARTITION BY user_pseudo_id, session_id) AS all_facts FROM ({_FACTS_FROM_FLAT_EVENTS})),
starts AS (
    SELECT user_pseudo_id, session_id, page, count(*) OVER (PARTITION BY user_pseudo_id, session_id) AS all_starts
    FROM flat WHERE event_name = 'session_start'),
pairs AS (
    SELECT *, concat(session_id, user_pseudo_id) AS label FROM facts JOIN starts USING (user_pseudo_id, session_id))"""

SESSION_FACTS = f"WITH {_PAIR_CTES} SELECT * EXCLUDE (events, all_facts) FROM facts"

_CORRELATION_WITH_TIME = """
    CASE WHEN count(*) = 1 THEN NULL
         WHEN 1 IN (count(DISTINCT {0}), count(DISTINCT engagement_time_msec)) THEN 'NaN'::DOUBLE
         ELSE corr({0}, time_above_least) END"""

LANDING_REPORT = f"""
WITH {_PAIR_CTES}
SELECT page, count(DISTINCT label) AS count_of_session, count(*) FILTER (purchase = 1) AS purchase_count,
       {_CORRELATION_WITH_TIME.format("session_engaged")} AS corr_engage,
       {_CORRELATION_WITH_TIME.format("purchase")} AS corr_purchase
FROM (SELECT *, engagement_time_msec - min(engagement_time_msec) OVER (PARTITION BY page) time_above_least FROM pairs)
GROUP BY ALL"""

FANOUT_AUDIT = f"""
WITH {_PAIR_CTES}
SELECT page, count(DISTINCT label) AS reported_sessions, count(*) FILTER (purchase = 1) AS reported_purchases,
       count(*) AS pairs, count(DISTINCT s) AS true_sessions,
       count(DISTINCT s) FILTER (purchase = 1) AS buying_sessions,
       count(DISTINCT s) FILTER (all_starts > 1) AS multi_start_sessions,
       count(DISTINCT s) FILTER (all_facts > 1) AS split_sessions
FROM (SELECT *, (user_pseudo_id, session_id) AS s FROM pairs) GROUP BY ALL"""

CHANNEL_CONVERSION = f"""
WITH {_PAIR_CTES},
counts AS (
    SELECT 'detail' AS grain, page, event_date, source, medium, campaign,
           count(DISTINCT label) AS count_of_session, count(*) FILTER (purchase = 1) AS purchase_count
    FROM pairs GROUP BY ALL
    UNION ALL
    SELECT 'page', page, NULL, NULL, NULL, NULL, count(DISTINCT label), count(*) FILTER (purchase = 1)
    FROM pairs GROUP BY page)
SELECT *, ((20000 * purchase_count + count_of_session) // (2 * count_of_session) * 0.01)::DECIMAL(18,2) purchase_convers
FROM counts"""

SESSIONS = f"""
SELECT user_pseudo_id, session_id, min(event_timestamp) AS start_timestamp, max(event_timestamp) AS end_timestamp,
       count(*) AS events, bool_or(event_name = 'session_start') AS has_start,
       (list(page ORDER BY event_timestamp, page) FILTER (event_name = 'session_start'))[1] AS landing_page,
       list(source ORDER BY event_timestamp, source)[1] AS source,
       list(medium ORDER BY event_timestamp, source, medium)[1] AS medium,
       list(device_category ORDER BY event_timestamp, source, medium, device_category)[1] AS device_category,
       sum(ifnull(engagement_time_msec, 0))::BIGINT AS engagement_time_msec,
       bool_or(event_name = 'purchase') AS purchased
FROM ({_SESSION_EVENTS}) GROUP BY ALL"""

GAP_VISITS = f"""
WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) pause
    FROM ({FLAT_EVENTS}) WHERE user_pseudo_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit_no
    FROM paused)
SELECT user_pseudo_id, visit_no, min(event_timestamp) AS start_timestamp, max(event_timestamp) AS end_timestamp,
       count(*) AS events, count(DISTINCT session_id) AS session_ids, count(*) - count(session_id) AS events_without_id,
       bool_or(event_name = 'purchase') AS purchased
FROM numbered GROUP BY ALL"""

TOP_PAGES = f"""
WITH pages AS (
    SELECT date_trunc('month', make_timestamp(start_timestamp))::DATE AS period_month, medium, landing_page,
           count(*) AS sessions, count(*) FILTER (purchased) AS buying_sessions
    FROM ({SESSIONS}) WHERE has_start GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (chart ORDER BY sessions DESC, landing_page)::INT AS place,
           sessions / sum(sessions) OVER chart AS share
    FROM pages WINDOW chart AS (PARTITION BY period_month, medium))
SELECT a.period_month, a.medium, a.place, a.landing_page, a.sessions, a.buying_sessions, a.share,
       b.place AS previous_place
FROM ranked a LEFT JOIN ranked b ON b.period_month + INTERVAL 1 MONTH = a.period_month
    AND b.medium IS NOT DISTINCT FROM a.medium AND b.landing_page IS NOT DISTINCT FROM a.landing_page
WHERE a.place <= 10"""

_FUNNEL_STEP = """
    SELECT *, min(event_timestamp) FILTER (event_name = '{}' AND event_timestamp >= {})
                  OVER (PARTITION BY user_pseudo_id, session_id)"""

ORDERED_FUNNEL = f"""
WITH a AS ({_FUNNEL_STEP.format("session_start", "event_timestamp")} AS t1 FROM ({_SESSION_EVENTS})),
b AS ({_FUNNEL_STEP.format("add_to_cart", "t1")} AS t2 FROM a),
c AS ({_FUNNEL_STEP.format("begin_checkout", "t2")} AS t3 FROM b),
d AS ({_FUNNEL_STEP.format("purchase", "t3")} AS t4 FROM c)
SELECT source, medium, count(*) AS sessions, count(t1) AS started, count(t2) AS carted, count(t3) AS checked_out,
       count(t4) AS completed, count(*) FILTER (purchased AND t4 IS NULL) AS other_buyers,
       avg((t4 - t1) / 1e6) AS avg_seconds
FROM ({SESSIONS}) JOIN (SELECT DISTINCT user_pseudo_id, session_id, t1, t2, t3, t4 FROM d)
USING (user_pseudo_id, session_id) GROUP BY ALL"""

_PAGE_VIEW_CTES = f"""
flat AS ({_SESSION_EVENTS}),
views AS (
    SELECT DISTINCT user_pseudo_id, session_id, event_timestamp, ifnull(page, '') AS page
    FROM flat WHERE event_name = 'page_view')"""
_NEXT_PAGE = "lead(page) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp, page)"

PAGE_TRANSITIONS = f"""
WITH {_PAGE_VIEW_CTES}
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (SELECT page AS from_page, {_NEXT_PAGE} AS to_page FROM views) GROUP BY from_page, to_page"""

TRANSITIONS_UNTIL_PURCHASE = f"""
WITH {_PAGE_VIEW_CTES},
purchases AS (
    SELECT user_pseudo_id, session_id, min(event_timestamp) AS bought
    FROM flat WHERE event_name = 'purchase' GROUP BY ALL)
SELECT page, {_NEXT_PAGE} AS next_page, bought IS NOT NULL AS buys
FROM views LEFT JOIN purchases USING (user_pseudo_id, session_id) WHERE bought IS NULL OR event_timestamp <= bought"""

CAMPAIGN_ATTRIBUTION = f"""
WITH flat AS ({FLAT_EVENTS}),
purchases AS (
    SELECT DISTINCT user_pseudo_id AS visitor, event_timestamp AS bought
    FROM flat WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL),
touched AS (
    SELECT visitor, bought, campaign, min(event_timestamp) AS earliest, max(event_timestamp) AS latest
    FROM purchases LEFT JOIN (SELECT * FROM flat WHERE campaign IS NOT NULL)
        ON user_pseudo_id = visitor AND event_timestamp BETWEEN bought - 30 * 86400000000 AND bought
    GROUP BY ALL),
credited AS (
    SELECT campaign, row_number() OVER (p ORDER BY earliest, campaign) = 1 AS is_first,
           row_number() OVER (p ORDER BY latest DESC, campaign) = 1 AS is_last, 1 / count(*) OVER p AS credit
    FROM touched WINDOW p AS (PARTITION BY visitor, bought))
SELECT campaign, count(*) FILTER (is_first) AS first_touch, count(*) FILTER (is_last) AS last_touch,
       sum(credit) AS shared_credit
FROM credited GROUP BY ALL"""

EXACT_LANDING_REACH = f"""
SELECT page, period, count(*) AS starts, count(DISTINCT (user_pseudo_id, session_id)) AS sessions,
       count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS period FROM ({_SESSION_EVENTS}))
WHERE event_name = 'session_start' GROUP BY ALL"""

PURCHASE_LANDINGS = f"""
WITH flat AS ({_SESSION_EVENTS})
SELECT DISTINCT user_pseudo_id, session_id, p.event_timestamp AS purchase_timestamp,
       s.event_timestamp AS start_timestamp, s.page
FROM flat p JOIN flat s USING (user_pseudo_id, session_id)
WHERE p.event_name = 'purchase' AND s.event_name = 'session_start'
  AND p.event_timestamp - s.event_timestamp BETWEEN 0 AND 3600000000"""

HOURLY_FUNNEL = """
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
       count(*) FILTER (event_name = 'session_start') AS starts, count(*) FILTER (event_name = 'add_to_cart') AS carts,
       count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM (SELECT DISTINCT user_pseudo_id, event_timestamp, event_name FROM web_events)
GROUP BY ALL HAVING starts + carts + checkouts + purchases > 0"""
