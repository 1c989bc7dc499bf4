"""DuckDB reference SQL for the audit queries."""

from tillwatch.plans.common_sql import IS_IPV4, KNOWN_TYPES, LINES, MESSAGES, SECOND
from tillwatch.plans.serving_sql import EXPORTED_ALERTS

LOG_QUALITY = f"""
SELECT dt, count(*) AS raw_rows, count(*) - count(user_id) AS null_users,
    count(DISTINCT (user_id, event_time, item_id)) FILTER (user_id IS NOT NULL) AS clean_rows,
    raw_rows - null_users - clean_rows AS repeats,
    count(*) - count(t) AS bad_times,
    count(t) FILTER (left(event_time, 10) < dt) AS late_rows,
    count(t) FILTER (left(event_time, 10) > dt) AS early_rows,
    count(*) - count(*) FILTER (event_type IN ({KNOWN_TYPES})) AS bad_types,
    count(*) - count(*) FILTER ({IS_IPV4}) AS bad_addresses,
    count(*) FILTER (coalesce(device_id, '') = '') AS no_device
FROM (SELECT *, {SECOND} AS t FROM behavior_log) GROUP BY dt
"""

DUPLICATE_CONFLICTS = """
SELECT dt, user_id, event_time, item_id, count(*) AS raw_rows,
    count(DISTINCT (event_type, ip_address, device_id)) AS variants,
    count(DISTINCT [event_type]) > 1 AS type_differs,
    count(DISTINCT [ip_address]) > 1 AS ip_differs,
    count(DISTINCT [device_id]) > 1 AS device_differs
FROM behavior_log WHERE user_id IS NOT NULL GROUP BY ALL HAVING variants > 1
"""

TOPIC_DELIVERY = f"""
WITH {MESSAGES}
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS holes, count(msg_value) - count(DISTINCT msg_value) AS resent,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND NOT timely) AS untimely
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
        AS step
    FROM messages)
GROUP BY ALL
"""

EXPORT_DIFFERENCES = f"""
SELECT user_id, risk_type, dt,
    CASE WHEN count(served.dt) = 0 THEN 'missing'
        WHEN count(expected.dt) = 0 THEN 'extra'
        WHEN bool_or(served.check_time IS DISTINCT FROM expected.check_time) THEN 'outdated'
        WHEN count(*) > 1 THEN 'repeated' END AS problem,
    count(served.dt) AS served_rows, min(expected.check_time) AS expected_time
FROM ({EXPORTED_ALERTS}) expected FULL JOIN served_alerts served USING (user_id, risk_type, dt)
GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
"""

BATCH_STREAM_DIFFERENCES = f"""
WITH {LINES}, {MESSAGES}
SELECT dt, event_type, count(*) FILTER (landed) AS file_events,
    count(*) FILTER (NOT landed) AS topic_events,
    count(DISTINCT act) - count(DISTINCT act) FILTER (NOT landed) AS only_in_files,
    count(DISTINCT act) - count(DISTINCT act) FILTER (landed) AS only_in_topic
FROM (
    SELECT dt, event_type, [user_id, event_time, item_id] AS act, true AS landed FROM lines
    UNION ALL SELECT dt, event_type, [user_id, event_time, item_id], false FROM messages)
WHERE event_type <> '' GROUP BY ALL
"""
