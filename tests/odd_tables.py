"""Generate small random input tables with boundary values for every rule threshold.

All data is synthetic, including the corrupted text and payloads.
"""

import random
from collections.abc import Iterator

from tests.support import alert, as_json, at, event, timestamp_at
from tillwatch.functions.times import DAY, HOUR
from tillwatch.schema import BURST_RISK, COUPON, EVENT_TYPES, LOGIN, ORDER

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
USERS = [
    "u1",
    "u2",
    "u3",
    "u4",
    "u5",
    "u6",
    "U1",
    "u1 ",
    "",
    "用户",
    "～",
    "\U0001f600",
]
ITEMS = ["sku_1", "sku_2", "sku_3", "sku_4", "cpn_1"]
IP_ADDRESSES = [
    "10.1.0.1",
    "10.1.16.0",
    "10.2.0.9",
    "10.10.0.1",
    "9.0.0.1",
    "255.255.255.255",
]
GAPS = [0, 0, 0, 0, 1, 1, 2, 10, 59, 60, 61, 600, 601, 1800, 1801]
LONG_GAPS = [HOUR - 1, HOUR, DAY - 1, DAY, DAY + 1]

DIRTY_VALUES = {
    "user_id": ["x" * 3000],
    "event_time": [
        "2025-02-30 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00.5",
        "2025-03-01 10:00:00\n",
        "2025-3-1 10:00:00",
        "2025-03-09 02:30:00",
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "2037-01-01 00:00:00",
    ],
    "event_type": ["PAY", "pay ", "支付"],
    "ip_address": [
        "10.01.0.1",
        "10.1.0.256",
        "::1",
        "10.1.0.1, 10.2.0.9",
        "0.0.0.0",
        "11.0.0.1",
    ],
    "device_id": ["u1", " "],
    "item_id": ["SKU_1", 'quote"\\'],
}

INVALID_PAYLOADS = [
    "",
    " ",
    "null",
    "17",
    "[]",
    '[{"user_id":"u1"}]',
    '{"user_id":"u1"',
    "plain",
    "{} {}",
]
SPARSE_PAYLOADS = [
    "{}",
    '{"event_type":17,"user_id":5}',
    ' {"x":{"user_id":"u1"},"event_type":"pay"} ',
]


def _generate_sessions(rng: random.Random) -> Iterator[dict]:
    """Yield events for sessions starting just before an hour or midnight, with boundary-value gaps."""
    for _ in range(130):
        user = rng.choice(USERS + ["u1"] * 4)
        second = (
            rng.choice([1, 2, 3, 8, 9, 11]) * DAY
            + rng.choice([0, 0, HOUR])
            - rng.choice(GAPS)
        )
        client_fields = {
            "ip_address": rng.choice(IP_ADDRESSES),
            "device_id": f"d{rng.randrange(25)}",
        }
        gaps = rng.choice([GAPS, GAPS, GAPS[:6], GAPS + LONG_GAPS])
        for _ in range(rng.randrange(1, 30)):
            second += rng.choice(gaps)
            if rng.random() < 0.15:
                client_fields["ip_address"] = rng.choice(IP_ADDRESSES)
            yield event(
                user,
                second,
                rng.choice(EVENT_TYPES),
                rng.choice(ITEMS),
                **client_fields,
            )


def _generate_bot_events(rng: random.Random) -> Iterator[dict]:
    """Yield fixed-interval events and coupon claims in counts just below, at and above thresholds."""
    for user in ("script", "bot"):
        second = 2 * DAY - 30
        for gap in rng.sample([1, 7, 7, 400, HOUR, 5000], 6):
            for _ in range(rng.choice([9, 10, 11])):
                second += gap
                yield event(user, second, device_id=user)
    for num_claims in range(9, 13):
        for coupon in range(num_claims):
            yield event(
                f"hunter{num_claims}",
                9 * DAY + coupon,
                COUPON,
                f"cpn_{coupon}",
                device_id="farm",
            )
    yield event("hunter12", 9 * DAY, "pay", event_time=None, device_id="farm")


def _generate_fraud_ring_events(rng: random.Random) -> Iterator[dict]:
    """Yield coordinated logins, coupon claims and orders for accounts chained by shared devices."""
    for n in range(24):
        user = f"mule{n * 7 % 24}"
        client_fields = {"device_id": f"chain{n}"}
        yield event(user, rng.choice([0, 4, 19]) * DAY, device_id=f"chain{n + 1}")
        for event_type in (LOGIN, LOGIN, COUPON):
            yield event(
                user,
                8 * DAY + rng.randrange(5) * 300 + rng.randrange(2),
                event_type,
                **client_fields,
            )
        for item in rng.sample(range(9), rng.randrange(4, 9)):
            second = 8 * DAY + item * 500 + rng.choice([0, 1, 59, 60, 61, 120, 121])
            yield event(user, second, ORDER, f"deal_{item}", **client_fields)


def _inject_dirty_values(rng: random.Random, events: list[dict]) -> Iterator[dict]:
    for row in events:
        column = rng.choice(list(DIRTY_VALUES))
        dirty = {**row, column: rng.choice([None, "", *DIRTY_VALUES[column]])}
        date_shifted = {**row, "dt": at(rng.choice([1, 2, 9]) * DAY)[:10]}
        variants = [
            [row],
            [row, row],
            [dirty],
            [dirty, dirty],
            [row, dirty],
            [row, date_shifted],
        ]
        yield from rng.choices(variants, [14, 1, 1, 1, 2, 1])[0]


def _make_payload(rng: random.Random, row: dict) -> str:
    return (
        rng.choice(INVALID_PAYLOADS + SPARSE_PAYLOADS)
        if rng.random() < 0.04
        else as_json(row)
    )


def _lines(rng: random.Random, events: list[dict]) -> Iterator[dict]:
    for line_id, row in enumerate(events):
        if row["dt"] in ("2025-03-01", "2025-03-02", "2025-03-04"):
            landed_at = timestamp_at(
                (int(row["dt"][-2:]) + 1) * DAY - rng.choice([0, 1e-6, HOUR])
            )
            file_metadata = {
                "dt": row["dt"],
                "file_name": f"part{line_id % 7}",
                "landed_at": landed_at,
            }
            yield {
                "line_id": line_id,
                "line_text": _make_payload(rng, row),
                **file_metadata,
            }


def _generate_messages(rng: random.Random, events: list[dict]) -> Iterator[dict]:
    seconds_by_hour = {at(second): second for second in range(0, 20 * DAY, HOUR)}
    offsets = [0, 60, 2**40]
    for row in events:
        event_time = row["event_time"] or ""
        second = seconds_by_hour.get(f"{event_time[:13]}:00:00")
        second = (
            2 * DAY
            if second is None
            else second + int(event_time[14:16]) * 60 + int(event_time[17:19])
        )
        delay = rng.choice(
            [0, 0.25, 3, 3, 3, 90, 599, 600, -600, 600.000001, -600.000001]
        )
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 65])
        payload = _make_payload(rng, row).encode()
        yield {
            "msg_offset": offsets[partition],
            "msg_partition": partition,
            "msg_time": timestamp_at(second + delay),
            "msg_value": rng.choices(
                [payload, None, b'{"event_type":"\xff"}'], [100, 1, 1]
            )[0],
        }


def _generate_alerts(rng: random.Random) -> Iterator[dict]:
    for user in ("u1", "u2", "", "mule3", "closed", "gone", "～", "left"):
        for risk_type in (BURST_RISK, "ip_switch"):
            for day in rng.sample(range(-6, 3), 6):
                check_seconds = rng.choice(
                    [0, DAY, DAY + 0.25, 2 * DAY - 0.5, 2 * DAY, 8 * DAY + 600]
                )
                yield alert(user, risk_type, check_seconds, at(day * DAY)[:10])


def _generate_serving_rows(rng: random.Random, alerts: list[dict]) -> Iterator[dict]:
    for row in alerts:
        check_time = (
            row["check_time"].strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
        )
        overrides = [
            {"check_time": None},
            {"check_time": "1"},
            {"risk_type": None},
            {"risk_type": ""},
        ]
        overrides += [{"dt": "2025-01-01"}, {"dt": "last/week"}, *[{}] * 8]
        for _ in range(rng.choice([0, 1, 1, 2])):
            yield {**row, "check_time": check_time, **rng.choice(overrides)}


def _generate_reviews(rng: random.Random) -> Iterator[dict]:
    users = [*USERS, "closed", "script", *(f"mule{n}" for n in range(24))]
    for n in range(70):
        reviewed_at = timestamp_at(
            rng.choice([20 * DAY, 24 * DAY - 1, 24 * DAY, 30 * DAY + HOUR])
        )
        verdict = {
            "reviewed_at": reviewed_at,
            "is_fraud": rng.choice([0, 0, 1, 1, None]),
        }
        yield {"review_id": n, "user_id": rng.choice(users), **verdict}


def _make_ip_ranges() -> list[dict]:
    base_ip, block_size = 10 << 24, 1 << 16
    columns = "range_id ip_from ip_to province city latitude longitude net_kind".split()
    ranges = [
        (
            1,
            base_ip,
            base_ip + (1 << 24) - 1,
            "North",
            "Twin",
            50.0,
            120.0,
            "broadband",
        ),
        (
            5,
            base_ip + block_size,
            base_ip + block_size + 4095,
            "South",
            "Twin",
            22.5,
            114.0,
            "hosting",
        ),
        (
            4,
            base_ip + block_size + 1,
            base_ip + block_size + 4096,
            "West",
            "Dune",
            40.0,
            80.0,
            "hosting",
        ),
        (
            6,
            base_ip + 2 * block_size + 9,
            base_ip + 2 * block_size + 9,
            "East",
            None,
            40.1,
            80.1,
            "mobile",
        ),
        (7, 9 << 24, base_ip - 1, None, "Nowhere", None, 10.0, None),
        (8, 2**32 - 1, 2**33, "Edge", "Last", -40.0, -100.0, "mobile"),
        (
            9,
            base_ip + 3 * block_size,
            base_ip,
            "Backwards",
            "Never",
            0.0,
            0.0,
            "hosting",
        ),
    ]
    return [dict(zip(columns, values, strict=True)) for values in ranges]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = list(
        _inject_dirty_values(
            rng,
            [
                *_generate_sessions(rng),
                *_generate_bot_events(rng),
                *_generate_fraud_ring_events(rng),
            ],
        )
    )
    rng.shuffle(events)
    alerts = list(_generate_alerts(rng))
    raw_counts = {
        "login": "9" * 18,
        "pay": "12\n",
        "get_coupon": "007",
        "add_cart": "9" * 19,
        "": "-1",
    }
    counters = {
        f"realtime:count:{event_type}": value
        for event_type, value in raw_counts.items()
    } | {"other": "5"}
    return {
        "behavior_log": events,
        "log_lines": list(_lines(rng, events)),
        "topic_messages": list(_generate_messages(rng, events)),
        "alert_history": alerts,
        "served_alerts": list(_generate_serving_rows(rng, alerts)),
        "case_reviews": list(_generate_reviews(rng)),
        "ip_ranges": _make_ip_ranges(),
        "counter_store": [
            {"metric_key": k, "metric_value": v} for k, v in counters.items()
        ],
    }
