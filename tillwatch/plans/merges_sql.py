"""DuckDB reference SQL that recomputes the merged tables from the full input."""

from tillwatch.plans.common_sql import (
    BURSTS,
    CLEAN,
    LABELS,
    LINES,
    SECOND,
    cleaned,
    build_ring_id_ctes,
    to_utc,
)
from tillwatch.schema import EVENT_FIELDS

MERGED_CLEAN_TABLE = f"""
WITH {LINES},
punctual AS (SELECT * FROM line_events WHERE {to_utc("landed_at")}::DATE < dt::DATE + 2)
SELECT {", ".join(f"merged.{name}" for name in EVENT_FIELDS)}, merged.dt,
    CASE WHEN stored.dt IS NULL THEN 'inserted'
        WHEN merged.event_type IS DISTINCT FROM stored.event_type
            OR merged.ip_address IS DISTINCT FROM stored.ip_address
            OR merged.device_id IS DISTINCT FROM stored.device_id THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM ({cleaned("line_events")}) merged
LEFT JOIN ({cleaned("punctual")}) stored
    ON merged.dt = stored.dt AND merged.user_id = stored.user_id
    AND merged.event_time IS NOT DISTINCT FROM stored.event_time
    AND merged.item_id IS NOT DISTINCT FROM stored.item_id
"""

EVENT_DAY_ARRIVALS = f"""
SELECT event_day, count(*) AS events, count(*) FILTER (first_dt > event_day) AS late_events,
    count(*) FILTER (first_dt < event_day) AS early_events,
    count(*) FILTER (arrival_days > 1) AS cross_day_repeats
FROM (
    SELECT if({SECOND} IS NULL, dt, left(event_time, 10)) AS event_day, user_id, event_time,
        item_id, min(dt) AS first_dt, count(DISTINCT dt) AS arrival_days
    FROM behavior_log WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

LIFETIME_PROFILES = f"""
WITH {CLEAN}
SELECT user_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days,
    count(*) AS total_actions, count(DISTINCT ip_address) AS unique_ip_count
FROM clean GROUP BY ALL
"""

CUMULATIVE_BLACKLIST = f"""
WITH {BURSTS}
SELECT user_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS alert_days,
    if(count(DISTINCT kind) = 2, 'repeat', min(kind)) AS status
FROM (
    SELECT user_id, dt, 'dormant' AS kind FROM alert_history
    UNION ALL SELECT user_id, dt, 'new' FROM bursts)
GROUP BY ALL
"""

LISTING_PERIODS = """
SELECT user_id, risk_type,
    (row_number() OVER (PARTITION BY user_id, risk_type ORDER BY min(dt)))::INTEGER AS spell_no,
    min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS listed_days,
    max(dt) = (SELECT max(dt) FROM alert_history) AS is_current
FROM (
    SELECT *,
        dt::DATE - (row_number() OVER (PARTITION BY user_id, risk_type ORDER BY dt))::INTEGER
            AS spell
    FROM alert_history)
GROUP BY user_id, risk_type, spell
"""

RING_CHANGES = f"""
WITH RECURSIVE {build_ring_id_ctes("earlier", "dt < (SELECT max(dt) FROM behavior_log)")}, {build_ring_id_ctes("rings")}
SELECT user_id, earlier.ring_id AS previous_ring_id, rings.ring_id,
    count(*) OVER (PARTITION BY rings.ring_id) AS ring_users
FROM rings LEFT JOIN earlier USING (user_id)
QUALIFY earlier.ring_id IS DISTINCT FROM rings.ring_id
"""

STATUS_AFTER_REVIEWS = f"""
WITH {LABELS},
judged AS (
    SELECT *, coalesce(is_fraud = 0 AND reviewed_at >= check_time, false) AS released
    FROM alert_history LEFT JOIN labels USING (user_id))
SELECT user_id, review_id, is_fraud, count(*) FILTER (released) AS released_alerts,
    count(*) FILTER (NOT released) AS active_alerts, bool_or(NOT released) AS listed
FROM judged GROUP BY ALL
"""
