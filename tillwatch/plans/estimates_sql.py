"""DuckDB reference SQL that computes exact results for the approximate queries."""

from tillwatch.plans.common_sql import CLEAN, IS_LISTED, USER_EVENTS

_IDS = """ids AS (
    SELECT dt, unnest(['user_id', 'device_id', 'ip_address', 'item_id']) AS id_kind,
        nullif(unnest([user_id, device_id, ip_address, item_id]), '') AS id_value
    FROM behavior_log)"""

EXACT_ADDRESS_COUNTS = f"""
WITH {CLEAN}
SELECT dt, user_id, count(*) AS total_actions, count(DISTINCT ip_address) AS unique_ip_count
FROM clean GROUP BY ALL
"""

EXACT_ACTIVE_IDS = f"""
WITH {_IDS}
SELECT today.dt, id_kind, count(DISTINCT id_value) FILTER (ids.dt = today.dt) AS daily,
    count(DISTINCT id_value) FILTER (today.dt::DATE - ids.dt::DATE < 7) AS weekly,
    count(DISTINCT id_value) AS total
FROM (SELECT DISTINCT dt, id_kind FROM ids) today JOIN ids USING (id_kind)
WHERE ids.dt <= today.dt AND id_kind <> 'item_id' GROUP BY 1, 2
"""

EXACT_VALUE_COUNTS = f"""
WITH {_IDS}
SELECT id_kind, id_value, count(*) AS value_rows,
    (sum(count(*)) OVER (PARTITION BY id_kind))::BIGINT AS kind_rows
FROM ids WHERE id_value IS NOT NULL GROUP BY 1, 2
"""

EXACT_LISTING = f"""
SELECT user_id, count(*) AS raw_rows, {IS_LISTED} AS listed
FROM behavior_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

GAP_QUANTILES = f"""
WITH {USER_EVENTS},
sorted AS (
    SELECT dt, listed, count(*) AS gaps, list(gap ORDER BY gap) AS each
    FROM (
        SELECT dt, {IS_LISTED} AS listed,
            t - lag(t) OVER (PARTITION BY dt, user_id ORDER BY t) AS gap
        FROM (SELECT DISTINCT dt, user_id, t, item_id FROM user_events))
    WHERE gap IS NOT NULL GROUP BY ALL)
SELECT dt, listed, gaps, each[(gaps * 5 + 99) // 100] AS p05, each[(gaps * 25 + 99) // 100] AS p25,
    each[(gaps * 50 + 99) // 100] AS p50, each[(gaps * 90 + 99) // 100] AS p90,
    each[(gaps * 99 + 99) // 100] AS p99
FROM sorted
"""
