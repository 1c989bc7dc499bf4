"""Event log constants and warehouse table schemas."""

# Event fields in table column order. All are strings.
EVENT_FIELDS = (
    "user_id",
    "event_time",
    "event_type",
    "ip_address",
    "device_id",
    "item_id",
)

# Payload fields read by the real-time counters.
LIVE_FIELDS = ("user_id", "event_type", "event_time")

# Deduplication key. Rows with the same key are one action, even if their detail columns differ.
ACTION_KEY = ("user_id", "event_time", "item_id")
ACTION_DETAIL_COLUMNS = ("event_type", "ip_address", "device_id")

USER_DAY_KEY = ("user_id", "dt")

# Event types that the shop logs.
EVENT_TYPES = ("login", "view_product", "add_cart", "submit_order", "pay", "get_coupon")
LOGIN, VIEW, CART, ORDER, PAY, COUPON = EVENT_TYPES

# Event types shown on the dashboard, mapped to their metric names.
MONITORED_TYPES = {
    LOGIN: "login_count",
    PAY: "pay_count",
    VIEW: "view_count",
    COUPON: "coupon_count",
}

# Key prefix for real-time counters, followed by the event type.
COUNTER_PREFIX = "realtime:count:"

# Rule labels used in alert tables. The first is Chinese for "high-frequency fake orders".
BURST_RISK = "高频刷单"
IP_SWITCH_RISK = "ip_switch"
COUPON_RISK = "coupon_abuse"

ALERT_KEY = ("user_id", "risk_type", "dt")

EVENT_COLUMNS = ", ".join(f"{name} string" for name in EVENT_FIELDS)
EVENT_SCHEMA = f"{EVENT_COLUMNS}, dt string"
LINE_SCHEMA = "line_text string, dt string"
PROFILE_SCHEMA = (
    "user_id string, dt string, total_actions bigint, unique_ip_count bigint, "
    "first_active_time string, last_active_time string"
)
ALERT_SCHEMA = "user_id string, risk_type string, check_time timestamp, dt string"
SERVED_ALERT_SCHEMA = "user_id string, risk_type string, check_time string, dt string"
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, msg_time timestamp, msg_value binary"
)
