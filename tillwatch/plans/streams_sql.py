"""DuckDB SQL for the expected output of the streaming jobs once the topic is fully consumed."""

from tillwatch.plans.common_sql import (
    IS_IPV4,
    MESSAGES,
    cleaned,
    profiled,
    format_epoch_second,
    to_utc,
)
from tillwatch.plans.traffic_sql import EVENTS_PER_COUNTER
from tillwatch.schema import BURST_RISK, MONITORED_TYPES

_TIMELY = (
    f"{MESSAGES}, live AS (SELECT * FROM messages WHERE timely AND user_id IS NOT NULL)"
)

EVENT_COUNTERS = EVENTS_PER_COUNTER

COUNTERS_AFTER_RESTART = f"""
SELECT metric_key,
    if(regexp_full_match(metric_value, '[0-9]{{1,18}}'), try_cast(metric_value AS BIGINT), 0)
        AS opening_count,
    opening_count + coalesce(added.event_count, 0) AS event_count
FROM counter_store FULL JOIN ({EVENT_COUNTERS}) added USING (metric_key)
WHERE starts_with(metric_key, 'realtime:count:')
"""

PARSED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, readable, user_id, event_type, event_time, t AS event_epoch
FROM messages
"""

LANDED_PAYLOADS = f"""
WITH {MESSAGES}
SELECT dt, msg_partition, count(*) AS messages,
    sum(octet_length(msg_value))::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages WHERE msg_value IS NOT NULL GROUP BY ALL
"""

# For each action, the deduplicated stream keeps whichever of these rows arrived first.
TIMELY_EVENTS = f"""
WITH {_TIMELY}
SELECT DISTINCT user_id, event_time, item_id, event_type, ip_address, device_id FROM live
"""

EVENT_RATES = f"""
WITH {MESSAGES}
SELECT left(event_time, 16) || ':00' AS minute_start, event_type, count(*) AS events,
    count(*) / 60 AS per_second
FROM messages WHERE timely AND event_type <> '' GROUP BY ALL
"""

EXACT_VISITORS = f"""
WITH {MESSAGES}
SELECT strftime({to_utc("msg_time")}, '%Y-%m-%d %H:00:00') AS hour_start, count(*) AS events,
    count(DISTINCT user_id) AS visitors
FROM messages WHERE readable GROUP BY ALL
"""

LIVE_PROFILES = f"WITH {MESSAGES}, clean AS ({cleaned('messages')}) {profiled('clean')}"

LIVE_BURSTS = f"""
WITH {_TIMELY}
SELECT user_id, left(event_time, 10) AS dt, '{BURST_RISK}' AS risk_type,
    min(event_time) AS first_burst_time
FROM (
    SELECT * FROM (SELECT DISTINCT user_id, event_time, t, item_id FROM live)
    QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY t RANGE 1 PRECEDING) >= 5)
GROUP BY ALL
"""

LIVE_SWITCHES = f"""
WITH {_TIMELY},
sightings AS (
    SELECT *, array_to_string(string_split(ip_address, '.')[:2], '.') AS network
    FROM live WHERE {IS_IPV4})
SELECT user_id, here.event_time, here.network, max(other.event_time) AS other_time,
    first(other.network ORDER BY other.t DESC, other.network) AS other_network
FROM sightings here JOIN sightings other USING (user_id)
WHERE here.event_type IN ('login', 'pay') AND other.network <> here.network
    AND here.t - other.t BETWEEN 0 AND 600
GROUP BY 1, 2, 3
"""

COUPON_SURGES = f"""
WITH {_TIMELY}
SELECT {format_epoch_second("began")} AS period_start, ip_address, count(DISTINCT user_id) AS users
FROM (SELECT *, t - t % 300 - unnest([0, 300]) AS began FROM live)
WHERE event_type = 'get_coupon' AND user_id <> '' AND ip_address <> ''
GROUP BY ALL HAVING users >= 5
"""

BLACKLIST_HITS = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, user_id, event_type, count(*) AS alerts,
    max(alert_history.dt) AS last_alert_dt
FROM messages JOIN alert_history USING (user_id)
WHERE event_type IN ('get_coupon', 'submit_order', 'pay') AND check_time <= msg_time GROUP BY ALL
"""

UNPAID_ORDERS = f"""
WITH {_TIMELY}
SELECT DISTINCT user_id, item_id, event_time AS order_time, {format_epoch_second("t + 1800")} AS due_time
FROM live placed
WHERE event_type = 'submit_order' AND item_id <> '' AND NOT EXISTS (
    SELECT 1 FROM live paid
    WHERE paid.event_type = 'pay' AND paid.user_id = placed.user_id
        AND paid.item_id = placed.item_id AND paid.t BETWEEN placed.t AND placed.t + 1800)
"""

LIVE_SESSIONS = f"""
WITH {_TIMELY},
marked AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 AS opens
    FROM (SELECT DISTINCT user_id, event_time, t, item_id FROM live))
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS actions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY t) AS nth FROM marked)
GROUP BY user_id, nth
"""

_RUNNING_COUNTER_COLUMNS = ", ".join(
    f"""(coalesce((SELECT opening_count FROM opening WHERE metric_key = 'realtime:count:{event_type}'), 0)
        + sum(count(*) FILTER (event_type = '{event_type}')) OVER (ORDER BY hour_start)
    )::BIGINT AS {metric_name}"""
    for event_type, metric_name in MONITORED_TYPES.items()
)

HOURLY_DASHBOARD_METRICS = f"""
WITH {MESSAGES}, opening AS ({COUNTERS_AFTER_RESTART}),
hours AS (SELECT *, strftime({to_utc("msg_time")}, '%Y-%m-%d %H:00:00') AS hour_start FROM messages)
SELECT *, {" + ".join(MONITORED_TYPES.values())} AS total_traffic
FROM (SELECT hour_start, {_RUNNING_COUNTER_COLUMNS} FROM hours GROUP BY hour_start)
"""
