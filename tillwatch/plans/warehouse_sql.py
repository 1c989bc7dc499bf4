"""DuckDB SQL for the expected output of the batch pipeline."""

from tillwatch.plans.common_sql import (
    BURSTS,
    CLEAN,
    LINES,
    MESSAGES,
    build_burst_query,
    cleaned,
    profiled,
)
from tillwatch.plans.rules_sql import FLAGGED_USER_DAYS
from tillwatch.schema import BURST_RISK, EVENT_FIELDS

_NIGHTLY_CTES = f"{LINES}, clean AS ({cleaned('line_events')}), bursts AS ({build_burst_query('clean')})"

LANDED_EVENTS = f"WITH {LINES} SELECT {', '.join(EVENT_FIELDS)}, dt FROM line_events"

CLEAN_LOG = cleaned("behavior_log")

DAILY_PROFILES = f"WITH {CLEAN} {profiled('clean')}"

# Omits check_time because it is the run timestamp.
BURST_ALERTS = (
    f"WITH {BURSTS} SELECT user_id, '{BURST_RISK}' AS risk_type, dt FROM bursts"
)

ALL_RULE_ALERTS = f"""
SELECT *, (count(*) OVER (PARTITION BY dt, user_id))::INTEGER AS rules_hit
FROM ({FLAGGED_USER_DAYS})
"""

NIGHTLY_REPORTS = f"""
WITH {_NIGHTLY_CTES},
calendar AS (
    SELECT strftime(unnest(generate_series(min(dt)::DATE, max(dt)::DATE, INTERVAL 1 DAY)),
        '%Y-%m-%d') AS dt
    FROM log_lines),
landed AS (
    SELECT dt, count(*) FILTER (readable) AS raw_rows, count(*) FILTER (NOT readable) AS bad_lines,
        (SELECT count(*) FROM clean WHERE clean.dt = lines.dt) AS clean_rows,
        (SELECT count(DISTINCT user_id) FROM clean WHERE clean.dt = lines.dt) AS profile_rows,
        (SELECT count(*) FROM bursts WHERE bursts.dt = lines.dt) AS alert_rows
    FROM lines GROUP BY dt)
SELECT dt, if(raw_rows IS NULL, 'missing', 'done') AS status, raw_rows, bad_lines, clean_rows,
    profile_rows, alert_rows, alert_rows AS exported_rows
FROM calendar LEFT JOIN landed USING (dt)
"""

SERVED_USER_DAYS = f"""
WITH {_NIGHTLY_CTES}
SELECT dt, user_id, total_actions, (bursts.dt IS NOT NULL)::BIGINT AS exported_alerts
FROM ({profiled("clean")}) LEFT JOIN bursts USING (dt, user_id)
"""

LANDED_TOPIC_DAYS = f"""
WITH {MESSAGES}, clean AS ({cleaned("messages")}), bursts AS ({build_burst_query("clean")})
SELECT dt, count(*) FILTER (readable) AS raw_rows, count(*) FILTER (NOT readable) AS bad_records,
    (SELECT count(*) FROM clean WHERE clean.dt = messages.dt) AS clean_rows,
    (SELECT count(DISTINCT user_id) FROM clean WHERE clean.dt = messages.dt) AS profile_rows,
    (SELECT count(*) FROM bursts WHERE bursts.dt = messages.dt) AS alert_rows,
    (SELECT count(*) FROM bursts WHERE bursts.dt = messages.dt) AS served_rows
FROM messages WHERE msg_value IS NOT NULL GROUP BY dt
"""

RESCORED_ALERTS = f"""
WITH {BURSTS},
last_week AS (SELECT * FROM clean WHERE dt::DATE > (SELECT max(dt)::DATE - 7 FROM behavior_log))
SELECT dt, user_id,
    CASE WHEN dt NOT IN (SELECT dt FROM last_week) THEN 'untouched'
        WHEN bursts.dt IS NULL THEN 'added'
        WHEN rescored.dt IS NULL THEN 'withdrawn' ELSE 'kept' END AS outcome,
    (bursts.dt NOT IN (SELECT dt FROM last_week) OR rescored.dt IS NOT NULL)::BIGINT AS alert_rows,
    (bursts.dt NOT IN (SELECT dt FROM last_week) OR rescored.dt IS NOT NULL)::BIGINT AS served_rows
FROM bursts FULL JOIN ({build_burst_query("last_week", 8, 10)}) rescored USING (dt, user_id)
"""
