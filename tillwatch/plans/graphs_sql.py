"""DuckDB reference SQL for account rings and account pairs."""

from tillwatch.plans.common_sql import IS_LISTED, USER_EVENTS, build_ring_id_ctes

ACCOUNT_RINGS = f"""
WITH RECURSIVE {build_ring_id_ctes("rings")}
SELECT user_id, ring_id, ring_users, ring_devices, listed_users
FROM rings JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users,
        count(DISTINCT device_id) AS ring_devices,
        count(DISTINCT user_id) FILTER (listed) AS listed_users
    FROM (SELECT *, {IS_LISTED} AS listed FROM rings) JOIN rings_links USING (user_id)
    GROUP BY ALL) USING (ring_id)
WHERE ring_users > 1
"""

LOCKSTEP_PAIRS = f"""
WITH {USER_EVENTS},
placed AS (
    SELECT * FROM user_events WHERE event_type = 'submit_order' AND user_id <> '' AND item_id <> '')
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT item_id) AS shared_items,
    min(greatest(a.event_time, b.event_time)) AS first_meeting
FROM placed a JOIN placed b USING (item_id)
WHERE a.user_id < b.user_id AND abs(a.t - b.t) <= 60 GROUP BY ALL HAVING shared_items >= 3
"""

SIMILAR_BUYERS = """
WITH baskets AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM behavior_log WHERE event_type = 'submit_order' AND user_id <> '' AND item_id <> ''
    GROUP BY user_id, item_id QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_items,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM baskets a JOIN baskets b USING (item_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.6
"""
