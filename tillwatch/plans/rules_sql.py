"""DuckDB reference SQL for the risk rules."""

from tillwatch.plans.common_sql import (
    BURSTS,
    IS_IPV4,
    IS_LISTED,
    LABELS,
    IP_LOCATIONS,
    USER_EVENTS,
    format_epoch_second,
)
from tillwatch.schema import BURST_RISK

BURST_HITS = f"""
WITH {USER_EVENTS}
SELECT dt, user_id, row_number() OVER by_time AS action_no, event_time AS start_time,
    lead(event_time, 4) OVER by_time AS end_time, lead(t, 4) OVER by_time - t AS span_seconds
FROM (SELECT DISTINCT dt, user_id, event_time, t, item_id FROM user_events)
WINDOW by_time AS (PARTITION BY dt, user_id ORDER BY t, item_id)
QUALIFY span_seconds <= 1
"""

BURST_EPISODES = f"""
WITH {USER_EVENTS},
actions AS (SELECT DISTINCT user_id, t, item_id FROM user_events),
hits AS (
    SELECT DISTINCT user_id, t AS began, lead(t, 4) OVER (PARTITION BY user_id ORDER BY t) AS ended
    FROM actions QUALIFY ended - began <= 1),
marked AS (
    SELECT *, began > lag(ended) OVER (PARTITION BY user_id ORDER BY began, ended) AS opens
    FROM hits),
episodes AS (
    SELECT user_id, min(began) AS began, max(ended) AS ended
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY began, ended) AS nth
        FROM marked)
    GROUP BY user_id, nth)
SELECT user_id, {format_epoch_second("began")} AS start_time, {format_epoch_second("ended")} AS end_time,
    count(*) AS actions, left(start_time, 10) <> left(end_time, 10) AS crosses_midnight
FROM episodes JOIN actions USING (user_id) WHERE t BETWEEN began AND ended
GROUP BY user_id, began, ended
"""

BURST_THRESHOLD_SWEEP = f"""
WITH {USER_EVENTS}, {LABELS},
grid AS (
    SELECT min_actions, unnest([1, 2, 10, 60]) AS max_seconds
    FROM (SELECT unnest([3, 4, 5, 8, 10]) AS min_actions)),
spans AS (
    SELECT dt, user_id, n, lead(t, n - 1) OVER (PARTITION BY n, dt, user_id ORDER BY t) - t AS span
    FROM (SELECT DISTINCT dt, user_id, t, item_id, unnest([3, 4, 5, 8, 10]) AS n FROM user_events)),
counts AS (
    SELECT min_actions, max_seconds, count(user_id) AS flagged_days,
        count(DISTINCT user_id) AS flagged_users,
        count(DISTINCT user_id) FILTER (is_fraud = 1) AS true_hits,
        count(DISTINCT user_id) FILTER (is_fraud = 0) AS false_hits,
        (SELECT count(*) FROM labels SEMI JOIN behavior_log USING (user_id) WHERE is_fraud = 1)
            - true_hits AS missed
    FROM grid
    LEFT JOIN (SELECT dt, user_id, n, min(span) AS span FROM spans GROUP BY ALL)
        ON n = min_actions AND span <= max_seconds
    LEFT JOIN labels USING (user_id)
    GROUP BY 1, 2)
SELECT *, true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
    true_hits / nullif(true_hits + missed, 0) AS hit_recall
FROM counts
"""

TOP_TARGETED_ITEMS = f"""
WITH {BURSTS}
SELECT dt,
    (row_number() OVER (PARTITION BY dt ORDER BY burst_takers DESC, takers DESC, item_id))::INTEGER
        AS place,
    item_id, burst_takers, takers
FROM (
    SELECT dt, item_id, count(DISTINCT bursts.user_id) AS burst_takers,
        count(DISTINCT behavior_log.user_id) AS takers
    FROM behavior_log LEFT JOIN bursts USING (dt, user_id)
    WHERE event_type IN ('get_coupon', 'submit_order') AND item_id <> '' GROUP BY ALL)
WHERE burst_takers > 0 QUALIFY place <= 10
"""

IP_SWITCH_USERS = f"""
WITH {USER_EVENTS},
sightings AS (
    SELECT DISTINCT dt, user_id, event_time, t, string_split(ip_address, '.')[:2] AS network
    FROM user_events WHERE {IS_IPV4})
SELECT dt, user_id, count(*) AS switches, min(event_time) AS first_switch_time
FROM sightings here
WHERE EXISTS (
    SELECT 1 FROM sightings other
    WHERE other.dt = here.dt AND other.user_id = here.user_id AND other.network <> here.network
        AND other.t BETWEEN here.t - 600 AND here.t)
GROUP BY ALL
"""

LOGIN_SPRAYS = f"""
WITH {USER_EVENTS},
logins AS (
    SELECT DISTINCT ip_address, user_id, event_time, t FROM user_events
    WHERE event_type = 'login' AND user_id <> '' AND ip_address <> ''),
crowds AS (
    SELECT ip_address, here.event_time, count(DISTINCT other.user_id) AS crowd
    FROM logins here JOIN logins other USING (ip_address)
    WHERE other.t BETWEEN here.t - 600 AND here.t GROUP BY ALL)
SELECT ip_address, max(crowd) AS peak_users,
    first(event_time ORDER BY crowd DESC, event_time) AS peak_time,
    (SELECT count(DISTINCT user_id) FROM logins WHERE logins.ip_address = crowds.ip_address)
        AS total_users
FROM crowds GROUP BY ip_address HAVING peak_users >= 10
"""

IMPOSSIBLE_TRAVEL = f"""
WITH {USER_EVENTS}, {IP_LOCATIONS},
moves AS (
    SELECT *, lag(sighting) OVER (PARTITION BY user_id ORDER BY t, ip_address) AS was
    FROM (
        SELECT DISTINCT user_id, event_time, t, ip_address, radians(latitude) AS lat,
            radians(longitude) AS lon
        FROM user_events JOIN places USING (ip_address)
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL) sighting)
SELECT user_id, was.event_time AS from_time, was.ip_address AS from_ip, event_time AS to_time,
    ip_address AS to_ip, t - was.t AS gap_seconds,
    2 * 6371 * asin(least(1, sqrt(
        sin((lat - was.lat) / 2) ^ 2 + cos(lat) * cos(was.lat) * sin((lon - was.lon) / 2) ^ 2)))
        AS distance_km
FROM moves WHERE distance_km >= 500 AND distance_km * 3600 > 900 * gap_seconds
"""

REMOTE_LOGINS = f"""
WITH {USER_EVENTS}, {IP_LOCATIONS},
logins AS (
    SELECT DISTINCT user_id, event_time, province FROM user_events JOIN places USING (ip_address)
    WHERE event_type = 'login' AND province IS NOT NULL)
SELECT user_id, event_time, province, sum(n)::BIGINT AS earlier_logins,
    first(past_province ORDER BY n DESC, past_province) AS usual_province
FROM (
    SELECT user_id, here.event_time, here.province, past.province AS past_province, count(*) AS n
    FROM logins here JOIN logins past USING (user_id)
    WHERE past.event_time < here.event_time GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING earlier_logins >= 3 AND bool_and(past_province <> province)
"""

COUPON_ABUSE_USERS = """
SELECT dt, user_id, count(DISTINCT item_id) AS coupons,
    count(DISTINCT (event_time, item_id)) AS claims
FROM behavior_log
ANTI JOIN (SELECT dt, user_id FROM behavior_log WHERE event_type = 'pay') USING (dt, user_id)
WHERE event_type = 'get_coupon' AND user_id IS NOT NULL AND item_id <> ''
GROUP BY ALL HAVING coupons >= 10
"""

COUPON_LEAKAGE = f"""
SELECT item_id, count(*) AS takers, count(coupons) AS hunting_takers,
    count(coupons) / count(*) AS leaked_share
FROM (
    SELECT DISTINCT dt, user_id, item_id FROM behavior_log
    WHERE event_type = 'get_coupon' AND user_id IS NOT NULL AND item_id <> '')
LEFT JOIN ({COUPON_ABUSE_USERS}) USING (dt, user_id) GROUP BY ALL
"""

FLAGGED_USER_DAYS = f"""
WITH {BURSTS}
SELECT dt, user_id, '{BURST_RISK}' AS risk_type FROM bursts
UNION ALL SELECT dt, user_id, 'ip_switch' FROM ({IP_SWITCH_USERS})
UNION ALL SELECT dt, user_id, 'coupon_abuse' FROM ({COUPON_ABUSE_USERS})
"""

RULE_BACKTEST = f"""
WITH {LABELS},
flags AS (
    SELECT user_id, risk_type, count(*) OVER (PARTITION BY user_id) AS rules
    FROM ({FLAGGED_USER_DAYS}) GROUP BY user_id, risk_type)
SELECT risk_type, count(*) AS flagged_users, count(*) FILTER (is_fraud = 1) AS true_hits,
    count(*) FILTER (is_fraud = 0) AS false_hits,
    count(*) FILTER (is_fraud = 1 AND rules = 1) AS sole_hits,
    true_hits / nullif(true_hits + false_hits, 0) AS hit_precision
FROM flags LEFT JOIN labels USING (user_id) GROUP BY risk_type
"""

ORDERS_WITHOUT_VIEWS = f"""
WITH {USER_EVENTS}
SELECT user_id, item_id, {format_epoch_second("t")} AS order_time,
    {format_epoch_second("last_view")} AS last_view_time, paid
FROM (
    SELECT user_id, item_id, placed.t,
        max(other.t) FILTER (other.event_type = 'view_product' AND other.t <= placed.t)
            AS last_view,
        count(*) FILTER (other.event_type = 'pay' AND other.t - placed.t BETWEEN 0 AND 1800) > 0
            AS paid
    FROM user_events placed JOIN user_events other USING (user_id, item_id)
    WHERE placed.event_type = 'submit_order' AND item_id <> '' GROUP BY ALL)
WHERE last_view IS NULL OR t - last_view > 86400
"""

CONSTANT_INTERVAL_RUNS = f"""
WITH {USER_EVENTS},
gaps AS (
    SELECT user_id, t, t - lag(t) OVER by_time AS gap, row_number() OVER by_time AS nth
    FROM (SELECT DISTINCT user_id, t FROM user_events)
    WINDOW by_time AS (PARTITION BY user_id ORDER BY t))
SELECT user_id, {format_epoch_second("min(t) - gap")} AS start_time, {format_epoch_second("max(t)")} AS end_time,
    gap AS gap_seconds, count(*) + 1 AS beats
FROM (SELECT *, nth - row_number() OVER (PARTITION BY user_id, gap ORDER BY t) AS run FROM gaps)
GROUP BY user_id, gap, run HAVING count(*) >= 10
"""

SHARED_DEVICES = f"""
SELECT device_id, count(DISTINCT user_id) AS users, max(daily_users) AS peak_daily_users,
    count(DISTINCT user_id) FILTER (event_type = 'get_coupon') AS coupon_users,
    count(DISTINCT user_id) FILTER (listed) AS listed_users, min(dt) AS first_dt, max(dt) AS last_dt
FROM (
    SELECT *, {IS_LISTED} AS listed,
        count(DISTINCT user_id) OVER (PARTITION BY device_id, dt) AS daily_users
    FROM behavior_log WHERE user_id <> '' AND device_id <> '')
GROUP BY ALL HAVING users >= 5
"""

NEW_DEVICE_PAYMENTS = f"""
WITH {USER_EVENTS}
SELECT DISTINCT user_id, device_id, event_time AS pay_time,
    {format_epoch_second("device_first")} AS device_first_time, {format_epoch_second("user_first")} AS user_first_time
FROM (
    SELECT *, min(t) OVER (PARTITION BY user_id, device_id) AS device_first,
        min(t) OVER (PARTITION BY user_id) AS user_first
    FROM user_events WHERE user_id <> '' AND device_id <> '')
WHERE event_type = 'pay' AND t - device_first <= 600 AND device_first - user_first >= 86400
"""
