"""DuckDB SQL for the serving table after exports and for the dashboard queries."""

from tillwatch.plans.common_sql import to_utc

EXPORTED_ALERTS = f"""
SELECT user_id, risk_type, {to_utc("check_time")}::VARCHAR AS check_time, dt FROM alert_history
"""

SERVED_AFTER_APPEND = f"""
SELECT * FROM served_alerts
UNION ALL
SELECT * FROM ({EXPORTED_ALERTS}) ANTI JOIN served_alerts USING (user_id, risk_type, dt)
"""

SERVED_AFTER_REPLACE = f"""
SELECT * FROM served_alerts WHERE dt NOT IN (SELECT dt FROM alert_history)
UNION ALL {EXPORTED_ALERTS}
"""

DASHBOARD_SUMMARY = """
WITH counters AS (
    SELECT substr(metric_key, 16) AS event_type, try_cast(metric_value AS BIGINT) AS n
    FROM counter_store
    WHERE starts_with(metric_key, 'realtime:count:')
        AND regexp_full_match(metric_value, '[0-9]{1,18}')),
figures AS (
    SELECT coalesce(max(n) FILTER (event_type = 'login'), 0) AS login_count,
        coalesce(max(n) FILTER (event_type = 'pay'), 0) AS pay_count,
        coalesce(max(n) FILTER (event_type = 'view_product'), 0) AS view_count,
        coalesce(max(n) FILTER (event_type = 'get_coupon'), 0) AS coupon_count,
        (SELECT count(*) FROM served_alerts) AS total_alerts,
        (SELECT max(check_time) FROM served_alerts) AS latest
    FROM counters)
SELECT login_count, pay_count, view_count, coupon_count,
    login_count + pay_count + view_count + coupon_count AS total_traffic,
    total_alerts, least(total_alerts, 50) AS shown_alerts,
    coalesce(if(length(latest) > 11, substr(latest, 12), latest), '--:--:--') AS latest_check
FROM figures
"""

LATEST_ALERTS = """
SELECT (row_number() OVER (
    ORDER BY check_time DESC NULLS LAST, dt DESC, user_id, risk_type NULLS LAST))::INTEGER AS place,
    *
FROM served_alerts QUALIFY place <= 50
"""

RISK_TYPE_DISTRIBUTION = f"""
WITH shown AS ({LATEST_ALERTS})
SELECT risk_type, count(*) AS alerts, count(DISTINCT user_id) AS users,
    (SELECT count(*) FROM shown WHERE shown.risk_type = served.risk_type) AS shown_alerts,
    (row_number() OVER (ORDER BY count(*) DESC, risk_type))::INTEGER AS place
FROM served_alerts served WHERE risk_type IS NOT NULL GROUP BY risk_type
"""
