"""DuckDB reference SQL for the closed-form parts of the machine learning queries."""

from tillwatch.plans.common_sql import CLEAN, LABELS, to_utc

USER_FOLDS = f"""
WITH {LABELS}
SELECT user_id, is_fraud AS label,
    CASE WHEN is_fraud IS NULL THEN 'unlabelled'
        WHEN {to_utc("reviewed_at")}::DATE
            > (SELECT {to_utc("max(reviewed_at)")}::DATE - 7 FROM case_reviews) THEN 'holdout'
        ELSE 'train' END AS fold
FROM (SELECT DISTINCT user_id FROM behavior_log WHERE user_id IS NOT NULL)
LEFT JOIN labels USING (user_id)
"""

BEHAVIOUR_POINTS = f"""
WITH {CLEAN}
SELECT user_id, count(*) AS actions, ln(1 + count(*)) AS volume,
    ln(1 + count(DISTINCT ip_address)) AS addresses,
    count(*) FILTER (event_type = 'get_coupon') / count(*) AS coupons,
    count(*) FILTER (event_type = 'submit_order') / count(*) AS orders
FROM clean GROUP BY user_id
"""

DAILY_COUNTS = f"""
WITH {CLEAN}
SELECT dt, user_id, count(*) AS actions, count(DISTINCT ip_address) AS addresses,
    count(DISTINCT device_id) AS devices, count(*) FILTER (event_type = 'get_coupon') AS coupons
FROM clean GROUP BY ALL
"""

SCORECARD_BINS = f"""
WITH {CLEAN}, {LABELS},
features AS (
    SELECT is_fraud, unnest(['actions', 'coupon_claims', 'addresses']) AS feature,
        unnest([count(*), count(*) FILTER (event_type = 'get_coupon'), count(DISTINCT ip_address)])
            AS n
    FROM clean JOIN labels USING (user_id) GROUP BY user_id, is_fraud),
banded AS (
    SELECT *, sum(is_fraud) OVER whole AS all_bad, sum(1 - is_fraud) OVER whole AS all_good,
        1 + 5 * (rank() OVER (PARTITION BY feature ORDER BY n) - 1) // count(*) OVER whole AS band
    FROM features WINDOW whole AS (PARTITION BY feature))
SELECT feature, band::INTEGER AS band, min(n) AS min_value, max(n) AS max_value,
    count(*) FILTER (is_fraud = 1) AS bad, count(*) FILTER (is_fraud = 0) AS good,
    ln((bad + 0.5) * (all_good + 0.5) / ((good + 0.5) * (all_bad + 0.5))) AS evidence
FROM banded GROUP BY feature, band, all_bad, all_good
"""

ACTIVITY_DRIFT = f"""
WITH {CLEAN},
user_days AS (
    SELECT if(dt::DATE < (SELECT min(dt)::DATE + 7 FROM behavior_log), 'baseline', dt) AS period,
        least(length(bin(count(*))), 6) AS band
    FROM clean GROUP BY dt, user_id),
shares AS (
    SELECT period, each.band, count(user_days.band) AS users,
        (count(*) FILTER (user_days.band = each.band) + 1) / (users + 6) AS p
    FROM (
        SELECT period, unnest(range(1, 7)) AS band
        FROM (SELECT period FROM user_days UNION SELECT 'baseline')) each
    LEFT JOIN user_days USING (period) GROUP BY 1, 2)
SELECT today.period AS dt, today.users, sum((today.p - base.p) * ln(today.p / base.p)) AS drift
FROM shares today JOIN shares base USING (band)
WHERE today.period <> 'baseline' AND base.period = 'baseline' GROUP BY ALL
"""
