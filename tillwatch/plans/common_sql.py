"""DuckDB expressions and CTEs shared by the ``*_sql`` modules.

These reference queries define the expected results and favour clarity over scalability.
"""

from tillwatch.schema import EVENT_FIELDS, EVENT_TYPES

KNOWN_TYPES = ", ".join(f"'{event_type}'" for event_type in EVENT_TYPES)

IS_IPV4 = (
    r"regexp_full_match(ip_address, '((0|[1-9][0-9]{0,2})\.){3}(0|[1-9][0-9]{0,2})') "
    "AND list_max(try_cast(string_split(ip_address, '.') AS BIGINT[])) <= 255"
)

_PARSED_TIME = "try_strptime(event_time, '%Y-%m-%d %H:%M:%S')"

# event_time in epoch seconds, or null if it is invalid.
SECOND = f"""CASE
    WHEN regexp_full_match(event_time, '[0-9]{{4}}-.{{14}}') AND event_time >= '0001'
        AND strftime({_PARSED_TIME}, '%Y-%m-%d %H:%M:%S') = event_time
    THEN epoch({_PARSED_TIME})::BIGINT END"""


def format_epoch_second(epoch_second: str) -> str:
    """Return SQL that formats epoch seconds in the ``event_time`` format."""
    return f"strftime(make_timestamp(({epoch_second})::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def cleaned(raw_table: str) -> str:
    """Build a query that deduplicates raw events and drops rows with a null ``user_id``."""
    return f"""SELECT * FROM {raw_table} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, user_id, event_time, item_id
        ORDER BY event_type NULLS FIRST, ip_address NULLS FIRST, device_id NULLS FIRST) = 1"""


def profiled(clean_table: str) -> str:
    """Build a query that aggregates clean events into daily user profiles."""
    return f"""SELECT user_id, dt, count(*) AS total_actions,
        count(DISTINCT ip_address) AS unique_ip_count,
        min(event_time) AS first_active_time, max(event_time) AS last_active_time
    FROM {clean_table} GROUP BY ALL"""


def build_burst_query(
    clean_table: str, min_actions: int = 5, max_seconds: int = 1
) -> str:
    """Build a query for user-days with at least ``min_actions`` actions within ``max_seconds``."""
    return f"""SELECT DISTINCT dt, user_id
    FROM (SELECT dt, user_id, {SECOND} AS t FROM {clean_table}) WHERE t IS NOT NULL
    QUALIFY lead(t, {min_actions - 1}) OVER (PARTITION BY dt, user_id ORDER BY t) - t <= {max_seconds}"""


def _build_json_parse_query(table: str, json_expr: str) -> str:
    fields = ", ".join(
        f"json_extract_string(doc, '$.{name}') AS {name}" for name in EVENT_FIELDS
    )
    return f"""SELECT *, doc IS NOT NULL AS readable, {fields}
    FROM (SELECT *, CASE WHEN try(json_type({json_expr})) = 'OBJECT' THEN {json_expr} END AS doc
          FROM {table})"""


CLEAN = f"clean AS ({cleaned('behavior_log')})"

BURSTS = f"{CLEAN}, bursts AS ({build_burst_query('clean')})"

TIMED_EVENTS = f"timed AS (SELECT * FROM (SELECT *, {SECOND} AS t FROM behavior_log) WHERE t IS NOT NULL)"

USER_EVENTS = (
    f"{TIMED_EVENTS}, user_events AS (SELECT * FROM timed WHERE user_id IS NOT NULL)"
)

IS_LISTED = "user_id IN (SELECT user_id FROM alert_history)"

LABELS = """labels AS (
    SELECT user_id, is_fraud, reviewed_at, review_id FROM case_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

LINES = f"""lines AS ({_build_json_parse_query("log_lines", "line_text")}),
line_events AS (SELECT * FROM lines WHERE readable)"""

MESSAGES = f"""messages AS (
    SELECT *, strftime({to_utc("msg_time")}, '%Y-%m-%d') AS dt, {SECOND} AS t,
        coalesce(abs(t * 1000000 - epoch_us(msg_time)) <= 600000000, false) AS timely
    FROM ({_build_json_parse_query("topic_messages", "try(decode(msg_value))")}))"""

IP_LOCATIONS = f"""places AS (
    SELECT ip_address, province, city, latitude, longitude, net_kind
    FROM (
        SELECT DISTINCT ip_address, try_cast(string_split(ip_address, '.') AS BIGINT[]) AS part
        FROM behavior_log WHERE {IS_IPV4})
    JOIN ip_ranges
        ON ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4] BETWEEN ip_from AND ip_to
    QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY ip_to - ip_from, range_id) = 1)"""


def build_ring_id_ctes(name: str, day_filter: str = "true") -> str:
    """Build recursive CTEs ending in ``name``, which maps each linked user to a ``ring_id``."""
    return f"""{name}_links AS (
    SELECT DISTINCT user_id, device_id FROM behavior_log
    WHERE user_id <> '' AND device_id <> '' AND {day_filter}),
{name}_hops AS (
    SELECT DISTINCT a.user_id, b.user_id AS neighbour
    FROM {name}_links a JOIN {name}_links b USING (device_id)),
{name}_reach (user_id, origin) AS (
    SELECT user_id, user_id FROM {name}_links
    UNION
    SELECT neighbour, origin FROM {name}_reach JOIN {name}_hops USING (user_id)
    WHERE origin < neighbour),
{name} AS (SELECT user_id, min(origin) AS ring_id FROM {name}_reach GROUP BY ALL)"""
