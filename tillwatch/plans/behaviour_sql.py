"""DuckDB reference SQL for the user behaviour queries."""

from tillwatch.plans.common_sql import (
    CLEAN,
    IS_LISTED,
    KNOWN_TYPES,
    SECOND,
    USER_EVENTS,
)

_STEPS = f"""{USER_EVENTS},
steps AS (
    SELECT DISTINCT dt, user_id, t, event_type FROM user_events
    WHERE event_type IN ({KNOWN_TYPES}))"""

ROLLING_PROFILES = f"""
WITH {CLEAN}
SELECT today.dt, user_id, count(*) FILTER (clean.dt = today.dt) AS total_actions,
    count(*) AS actions_7d, count(DISTINCT clean.dt) AS active_days_7d,
    count(DISTINCT ip_address) AS unique_ips_7d, count(DISTINCT device_id) AS unique_devices_7d
FROM (SELECT DISTINCT dt, user_id FROM clean) today JOIN clean USING (user_id)
WHERE today.dt::DATE - clean.dt::DATE BETWEEN 0 AND 6 GROUP BY 1, 2
"""

RISK_PROFILES = f"""
WITH {CLEAN},
dated AS (SELECT *, {SECOND} AS t, hour(make_timestamp(t * 1000000)) AS clock_hour FROM clean)
SELECT user_id, count(*) AS actions, count(DISTINCT dt) AS active_days,
    count(DISTINCT device_id) FILTER (device_id <> '') AS devices,
    first(device_id ORDER BY on_device DESC, device_id) FILTER (device_id <> '') AS main_device,
    count(*) FILTER (event_type = 'get_coupon') / count(*) AS coupon_share,
    count(*) FILTER (event_type = 'pay') / count(*) AS pay_share,
    (first(clock_hour ORDER BY in_hour DESC, clock_hour) FILTER (t IS NOT NULL))::INTEGER
        AS usual_hour,
    median(gap)::DOUBLE AS median_gap
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, device_id) AS on_device,
        count(*) OVER (PARTITION BY user_id, clock_hour) AS in_hour,
        t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap
    FROM dated)
GROUP BY user_id
"""

ACTION_VELOCITY = f"""
WITH {USER_EVENTS}
SELECT DISTINCT user_id, event_time, count(*) OVER (PARTITION BY user_id, t) AS actions,
    count(*) OVER (PARTITION BY user_id ORDER BY t RANGE 59 PRECEDING) AS last_minute,
    count(*) OVER (PARTITION BY user_id ORDER BY t RANGE 3599 PRECEDING) AS last_hour,
    count(*) OVER (PARTITION BY user_id ORDER BY t RANGE 86399 PRECEDING) AS last_day
FROM (SELECT DISTINCT user_id, event_time, t, item_id FROM user_events)
"""

SESSIONS = f"""
WITH {USER_EVENTS},
marked AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 AS opens
    FROM (SELECT DISTINCT user_id, event_time, t, event_type, item_id FROM user_events))
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time,
    max(t) - min(t) AS duration_seconds, count(*) AS events,
    count(*) FILTER (event_type = 'get_coupon') AS coupon_claims,
    count(*) FILTER (event_type = 'pay') AS payments
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY t) AS nth FROM marked)
GROUP BY user_id, nth
"""

PURCHASE_FUNNEL = f"""
WITH RECURSIVE {USER_EVENTS},
reached (dt, user_id, item_id, stage, t) AS (
    SELECT dt, user_id, item_id, 1, min(t) FROM user_events
    WHERE event_type = 'view_product' AND item_id <> '' GROUP BY ALL
    UNION ALL
    SELECT dt, user_id, item_id, stage + 1, min(later.t)
    FROM reached JOIN user_events later USING (dt, user_id, item_id)
    WHERE event_type = ['add_cart', 'submit_order', 'pay'][stage] AND later.t >= reached.t
    GROUP BY ALL)
SELECT dt, listed, count(*) FILTER (stage = 1) AS viewed, count(*) FILTER (stage = 2) AS carted,
    count(*) FILTER (stage = 3) AS ordered, count(*) FILTER (stage = 4) AS paid
FROM (SELECT *, {IS_LISTED} AS listed FROM reached) GROUP BY ALL
"""

ACTIVITY_AFTER_LISTING = f"""
WITH {USER_EVENTS}
SELECT user_id, risk_type, dt AS alert_dt, count(*) AS events,
    count(*) FILTER (event_type = 'get_coupon') AS coupon_claims,
    count(*) FILTER (event_type = 'pay') AS payments,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM (
    SELECT *
    FROM (SELECT DISTINCT user_id, event_time, t, event_type, item_id FROM user_events)
    JOIN alert_history USING (user_id)
    WHERE epoch_us(check_time) <= t * 1000000
    QUALIFY row_number() OVER (
        PARTITION BY user_id, t, event_type, item_id
        ORDER BY check_time DESC, dt DESC, risk_type) = 1)
GROUP BY ALL
"""

FREQUENT_PATTERNS = f"""
WITH RECURSIVE {_STEPS},
found (dt, user_id, pattern, size, t) AS (
    SELECT dt, user_id, event_type, 1, min(t) FROM steps GROUP BY ALL
    UNION ALL
    SELECT dt, user_id, pattern || '>' || event_type, size + 1, min(steps.t)
    FROM found JOIN steps USING (dt, user_id) WHERE size < 4 AND steps.t > found.t GROUP BY ALL),
days AS (
    SELECT *, count(*) OVER (PARTITION BY listed) AS group_days
    FROM (SELECT DISTINCT dt, user_id, {IS_LISTED} AS listed FROM steps))
SELECT listed, pattern, count(*) AS user_days, count(*) / group_days AS support
FROM found JOIN days USING (dt, user_id) WHERE size >= 2
GROUP BY listed, pattern, group_days HAVING 20 * count(*) >= group_days
"""

SEQUENCE_SURPRISE = f"""
WITH {_STEPS},
moves AS (
    SELECT *, lag(event_type) OVER (PARTITION BY dt, user_id ORDER BY t, event_type) AS source
    FROM steps QUALIFY source IS NOT NULL)
SELECT dt, user_id, count(*) AS transitions, avg(-ln(probability)) AS surprise
FROM (
    SELECT *, (count(*) OVER (PARTITION BY source, event_type) + 1)
        / (count(*) OVER (PARTITION BY source) + 6) AS probability
    FROM moves)
GROUP BY ALL
"""
