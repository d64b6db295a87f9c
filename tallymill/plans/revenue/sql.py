"""DuckDB reference queries that define the expected output of the revenue reports.

The tests compare each report with its reference query. The queries favour clarity (month grids, self-joins) over
performance, so that they share no optimisations with the Spark implementation.
"""

_MONTH_CTES = """
months AS (
    SELECT user_id, date_trunc('month', payment_date)::DATE AS m, count(*) AS payments,
           sum(revenue_amount_usd)::DECIMAL(28,2) AS r
    FROM game_payments WHERE user_id IS NOT NULL GROUP BY ALL),
payers AS (
    SELECT user_id, min(m) AS first_m, max(m) AS last_m, count(*) AS n, date_diff('month', min(m), max(m)) AS span,
           coalesce(sum(r), 0)::DECIMAL(28,2) AS revenue
    FROM months GROUP BY ALL),
games AS (SELECT DISTINCT user_id, game_name FROM paid_users)"""

# Date spine: one row per payer and month, from their first paid month through the month after the latest overall.
_GRID_CTES = f"""{_MONTH_CTES},
grid AS (
    SELECT g.*, cur.m IS NOT NULL AS paid, prior.m IS NOT NULL AS paid_before, cur.r, prior.r AS r_before,
           coalesce(cur.r, 0) AS amount, coalesce(prior.r, 0) AS amount_before
    FROM (SELECT user_id, first_m, n, span,
                 unnest(generate_series(first_m, latest + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS m
          FROM (SELECT *, max(last_m) OVER () AS latest FROM payers)) g
    LEFT JOIN months cur ON cur.user_id = g.user_id AND cur.m = g.m
    LEFT JOIN months prior ON prior.user_id = g.user_id AND prior.m + INTERVAL 1 MONTH = g.m)"""

MOVEMENTS = f"""
WITH {_GRID_CTES},
candidates AS (
    SELECT g.m, g.user_id, g.n / (g.span % 12 + 1) AS coeff_mrr, unnest([
        {{kind: 'revenue', holds: paid, amount: g.r}},
        {{kind: 'new_mrr', holds: g.m = first_m + INTERVAL 1 MONTH, amount: r_before}},
        {{kind: 'churned_revenue', holds: paid_before AND NOT paid, amount: -r_before}},
        {{kind: 'expantion', holds: g.r > r_before, amount: g.r}},
        {{kind: 'contraction', holds: g.r < r_before, amount: -g.r}},
        {{kind: 'back_churned_revenue', holds: paid_before AND older.m IS NULL AND g.m > first_m + INTERVAL 1 MONTH,
          amount: r_before}}]) AS c
    FROM grid g LEFT JOIN months older ON older.user_id = g.user_id AND older.m + INTERVAL 2 MONTH = g.m)
SELECT m AS period_month, user_id, c.amount::DECIMAL(28,2) AS month_revenue, c.kind AS type_r, coeff_mrr
FROM candidates WHERE c.holds"""

REVENUE_REPORT = f"SELECT * FROM ({MOVEMENTS}) JOIN paid_users USING (user_id)"

MONTHLY_REVENUE = """
SELECT user_id, date_trunc('month', payment_date)::DATE AS period_month, count(*) AS payments,
       sum(revenue_amount_usd)::DECIMAL(28,2) AS month_revenue, max(loaded_at) AS last_loaded_at
FROM game_payments GROUP BY ALL"""

USER_TIMELINE = f"""
WITH {_MONTH_CTES}
SELECT a.user_id, a.m AS period_month, a.payments, a.r AS month_revenue, b.m AS prev_pay_month, b.r AS prev_pay_revenue,
       c.m AS next_pay_month, n / (span % 12 + 1) AS coeff_mrr, n / (span + 1) AS paid_share
FROM months a JOIN payers p ON p.user_id = a.user_id
ASOF LEFT JOIN months b ON b.user_id = a.user_id AND a.m > b.m
ASOF LEFT JOIN months c ON c.user_id = a.user_id AND a.m < c.m"""

MOVEMENT_CUBE = f"""
SELECT period_month, type_r, grouping(game_name, language, has_older_device_model)::INT AS rolled_up,
       game_name, language, has_older_device_model,
       count(*) AS records, count(DISTINCT user_id) AS users, sum(month_revenue)::DECIMAL(28,2) AS amount
FROM ({REVENUE_REPORT}) GROUP BY period_month, type_r, CUBE (game_name, language, has_older_device_model)"""

JOIN_RECONCILIATION = """
WITH listed AS (
    SELECT date_trunc('month', payment_date)::DATE AS period_month, user_id, coalesce(revenue_amount_usd, 0) AS usd,
           (SELECT count(*) FROM paid_users u WHERE u.user_id = p.user_id) AS k
    FROM game_payments p)
SELECT period_month, sum(usd)::DECIMAL(28,2) AS paid,
       sum(if(user_id IS NULL, usd, 0))::DECIMAL(28,2) AS no_user,
       sum(if(user_id IS NOT NULL AND k = 0, usd, 0))::DECIMAL(28,2) AS unlisted,
       sum(greatest(k - 1, 0) * usd)::DECIMAL(28,2) AS overcounted, sum(k * usd)::DECIMAL(28,2) AS reported,
       count(DISTINCT user_id) FILTER (k = 0) AS unlisted_users,
       count(DISTINCT user_id) FILTER (k > 1) AS repeated_users
FROM listed GROUP BY ALL"""

PAYMENT_OUTCOMES = """
WITH judged AS (
    SELECT *, if(user_id IS NULL, 'no user', 'no amount') AS outcome
    FROM game_payments WHERE user_id IS NULL OR revenue_amount_usd IS NULL
    UNION ALL
    SELECT *, if(row_number() OVER (PARTITION BY payment_id
                                    ORDER BY loaded_at, payment_date, user_id, revenue_amount_usd) = 1,
                 'accepted', 'repeat')
    FROM game_payments WHERE user_id IS NOT NULL AND revenue_amount_usd IS NOT NULL)
SELECT date_trunc('month', payment_date)::DATE AS period_month, outcome, count(*) AS row_count,
       coalesce(sum(revenue_amount_usd), 0)::DECIMAL(28,2) AS amount,
       count(*) FILTER (date_diff('month', payment_date, loaded_at) > 0) AS late_rows
FROM judged GROUP BY ALL"""

RESTATEMENTS = """
WITH dated AS (
    SELECT date_trunc('month', payment_date)::DATE AS period_month, user_id, coalesce(revenue_amount_usd, 0) AS usd,
           greatest(date_diff('month', payment_date, loaded_at), 0)::INT AS months_late
    FROM game_payments)
SELECT period_month, months_late, count(*) AS payments, count(DISTINCT user_id) AS payers,
       sum(usd)::DECIMAL(28,2) AS amount, max(known)::DECIMAL(28,2) AS known_revenue,
       max(known)::DOUBLE / nullif(max(total), 0) AS known_share
FROM (SELECT *, sum(usd) OVER (PARTITION BY period_month ORDER BY months_late) AS known,
             sum(usd) OVER (PARTITION BY period_month) AS total FROM dated)
GROUP BY ALL"""

REVENUE_BRIDGE = f"""
WITH {_GRID_CTES}
SELECT m AS period_month, sum(amount_before)::DECIMAL(28,2) AS opening,
       sum(if(m = first_m, amount, 0))::DECIMAL(28,2) AS new_amount,
       sum(if(m > first_m AND NOT paid_before, amount, 0))::DECIMAL(28,2) AS returned_amount,
       sum(if(paid AND paid_before, greatest(amount - amount_before, 0), 0))::DECIMAL(28,2) AS expansion,
       sum(if(paid AND paid_before, least(amount - amount_before, 0), 0))::DECIMAL(28,2) AS contraction,
       sum(if(paid, 0, -amount_before))::DECIMAL(28,2) AS churned_amount, sum(amount)::DECIMAL(28,2) AS closing
FROM grid GROUP BY ALL"""

GAME_KPIS = f"""
WITH {_GRID_CTES}
SELECT game_name, m AS period_month, count(*) FILTER (paid) AS payers, sum(amount)::DECIMAL(28,2) AS revenue,
       sum(amount)::DOUBLE / nullif(count(*) FILTER (paid), 0) AS arppu,
       count(*) FILTER (m = first_m) AS new_payers, count(*) FILTER (NOT paid) AS lost_payers,
       count(*) FILTER (NOT paid) / nullif(count(*) FILTER (paid_before), 0) AS churn_rate,
       sum(if(paid_before, amount, 0))::DOUBLE / nullif(sum(amount_before), 0)::DOUBLE AS net_retention
FROM grid JOIN games USING (user_id) WHERE paid OR paid_before GROUP BY ALL"""

TOP_MOVERS = f"""
WITH {_GRID_CTES},
moves AS (
    SELECT *, amount - amount_before AS delta, if(amount > amount_before, 'gain', 'loss') AS direction
    FROM grid JOIN games USING (user_id) WHERE amount <> amount_before)
SELECT game_name, m AS period_month, direction,
       row_number() OVER (PARTITION BY game_name, m, direction ORDER BY abs(delta) DESC, user_id)::INT AS place,
       user_id, amount_before::DECIMAL(28,2) AS previous_revenue, amount::DECIMAL(28,2) AS revenue,
       delta::DECIMAL(28,2) AS delta
FROM moves QUALIFY place <= 10"""

LIFETIME_VALUE = f"""
WITH {_MONTH_CTES}
SELECT user_id, revenue, n AS paid_months, first_m AS first_month, rank() OVER richest AS revenue_rank,
       (1 + 10 * (rank() OVER richest - 1) // count(*) OVER ())::INT AS decile,
       sum(revenue) OVER richest::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM payers WINDOW richest AS (ORDER BY revenue DESC)"""

EXACT_TRAILING_PAYERS = """
WITH counted_on AS (
    SELECT user_id, payment_date::DATE + unnest(range(30))::INT AS report_date FROM game_payments)
SELECT game_name, report_date, count(*) AS payments, count(DISTINCT user_id) AS payers
FROM counted_on JOIN (SELECT DISTINCT user_id, game_name FROM paid_users) USING (user_id)
WHERE report_date <= (SELECT max(payment_date)::DATE FROM game_payments) GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH {_GRID_CTES}
SELECT first_m AS cohort_month, date_diff('month', first_m, m)::INT AS month_offset, count(*) AS cohort_users,
       count(*) FILTER (paid) AS active_users, avg(paid::INT) AS retention, sum(amount)::DECIMAL(28,2) AS revenue,
       sum(sum(amount)) OVER (PARTITION BY first_m ORDER BY m)::DOUBLE / count(*) AS value_per_user
FROM grid WHERE m <= (SELECT max(m) FROM months) GROUP BY first_m, m"""

PAYING_STREAKS = f"""
WITH {_MONTH_CTES},
runs AS (
    SELECT user_id, min(m) AS first_month, max(m) AS last_month, count(*)::INT AS months,
           coalesce(sum(r), 0)::DECIMAL(28,2) AS revenue
    FROM (SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY user_id ORDER BY m) AS run FROM months)
    GROUP BY user_id, run)
SELECT user_id, row_number() OVER w::INT AS streak_no, first_month, last_month, months, revenue,
       (date_diff('month', lag(last_month) OVER w, first_month) - 1)::INT AS pause_months,
       last_month = max(last_month) OVER () AS is_open
FROM runs WINDOW w AS (PARTITION BY user_id ORDER BY first_month)"""

SURVIVAL_CURVE = f"""
WITH lived AS (
    SELECT if(streak_no = 1, 'first', 'returning') AS kind, months, is_open,
           unnest(generate_series(1, months))::INT AS month_no
    FROM ({PAYING_STREAKS})),
fates AS (
    SELECT kind, month_no, count(*) FILTER (month_no < months OR NOT is_open) AS at_risk,
           count(*) FILTER (month_no = months AND NOT is_open) AS ended,
           count(*) FILTER (month_no = months AND is_open) AS censored
    FROM lived GROUP BY ALL)
SELECT *, product(if(at_risk = 0, 1, 1 - ended / at_risk)) OVER (PARTITION BY kind ORDER BY month_no) AS survival
FROM fates"""

PAYER_PROJECTION = f"""
WITH RECURSIVE {_GRID_CTES},
history AS (
    SELECT game_name, user_id, m,
           CASE WHEN m = first_m THEN 'new' WHEN paid AND paid_before THEN 'retained' WHEN paid THEN 'returned'
                WHEN paid_before THEN 'churned' ELSE 'dormant' END AS state
    FROM grid JOIN games USING (user_id) WHERE m <= (SELECT max(m) FROM months)),
moves AS (SELECT *, lead(state) OVER (PARTITION BY game_name, user_id ORDER BY m) AS target FROM history),
states AS (
    SELECT game_name, unnest(['new', 'retained', 'returned', 'churned', 'dormant']) AS state
    FROM (SELECT DISTINCT game_name FROM history)),
observed AS (
    SELECT game_name, state, target, count(*) / sum(count(*)) OVER (PARTITION BY game_name, state) AS rate
    FROM moves WHERE target IS NOT NULL GROUP BY game_name, state, target),
walk AS (
    SELECT game_name, 0 AS months_ahead, state, count(*)::DOUBLE AS users FROM moves WHERE target IS NULL GROUP BY ALL
    UNION ALL
    SELECT w.game_name, months_ahead + 1, coalesce(target, w.state), sum(users * coalesce(rate, 1))
    FROM walk w LEFT JOIN observed o ON o.game_name IS NOT DISTINCT FROM w.game_name AND o.state = w.state
    WHERE months_ahead < 12 GROUP BY ALL)
SELECT s.game_name, months_ahead, s.state, sum(if(w.state = s.state, users, 0)) AS users
FROM states s JOIN walk w ON w.game_name IS NOT DISTINCT FROM s.game_name WHERE months_ahead > 0 GROUP BY ALL"""
