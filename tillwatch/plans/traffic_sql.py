"""DuckDB SQL for the traffic reports."""

from tillwatch.plans.common_sql import (
    IS_LISTED,
    LINES,
    MESSAGES,
    IP_LOCATIONS,
    TIMED_EVENTS,
    cleaned,
)

DAILY_TRAFFIC = """
SELECT dt, count(*) FILTER (event_type = 'login') AS login_count,
    count(*) FILTER (event_type = 'pay') AS pay_count,
    count(*) FILTER (event_type = 'view_product') AS view_count,
    count(*) FILTER (event_type = 'get_coupon') AS coupon_count,
    login_count + pay_count + view_count + coupon_count AS total_traffic,
    count(*) FILTER (event_type <> '') - total_traffic AS other_count,
    count(*) FILTER (coalesce(event_type, '') = '') AS untyped_count
FROM behavior_log GROUP BY dt
"""

EVENTS_PER_COUNTER = f"""
WITH {MESSAGES}
SELECT 'realtime:count:' || event_type AS metric_key, count(*) AS event_count
FROM messages WHERE event_type <> '' GROUP BY ALL
"""

HOURLY_RATES = f"""
WITH {TIMED_EVENTS}
SELECT left(event_time, 13) || ':00:00' AS hour_start, event_type, sum(n)::BIGINT AS events,
    sum(n) / 3600 AS per_second, max(n) AS peak_per_second,
    first(event_time ORDER BY n DESC, event_time) AS peak_time
FROM (SELECT event_time, event_type, count(*) AS n FROM timed WHERE event_type <> '' GROUP BY ALL)
GROUP BY 1, 2
"""

TRAFFIC_SPIKES = f"""
WITH hours AS (SELECT *, hour_start::TIMESTAMP AS began FROM ({HOURLY_RATES}))
SELECT judged.hour_start, judged.event_type, judged.events,
    median(coalesce(past.events, 0))::BIGINT AS baseline
FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM hours) judged
LEFT JOIN hours past
    ON past.event_type = judged.event_type
    AND past.began = judged.began - to_days(days_back::INTEGER)
WHERE judged.began::DATE BETWEEN (SELECT min(dt)::DATE + 7 FROM behavior_log)
    AND (SELECT max(dt)::DATE FROM behavior_log)
GROUP BY 1, 2, 3 HAVING judged.events >= 10 AND judged.events > 3 * baseline
"""

COMBINED_HISTORY = f"""
WITH {LINES}, {MESSAGES}
SELECT dt, event_type, origin, count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY event_type ORDER BY dt))::BIGINT AS running_total
FROM (
    SELECT dt, event_type, 'batch' AS origin FROM ({cleaned("line_events")})
    UNION ALL
    SELECT dt, event_type, 'stream' FROM messages WHERE dt NOT IN (SELECT dt FROM log_lines))
WHERE event_type <> '' GROUP BY 1, 2, 3
"""

TRAFFIC_BY_LOCATION = f"""
WITH {IP_LOCATIONS}
SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END
        AS grain,
    province, city, count(*) AS events, count(*) FILTER (net_kind = 'hosting') AS hosting_events,
    count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (listed) AS listed_users
FROM (SELECT *, {IS_LISTED} AS listed FROM behavior_log) LEFT JOIN places USING (ip_address)
GROUP BY ROLLUP (province, city)
"""
