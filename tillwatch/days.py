"""Helpers for ``yyyy-MM-dd`` job date parameters."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame


def validate_day(day: str) -> str:
    """Return ``day`` if it is a valid ``yyyy-MM-dd`` date; raise ValueError otherwise."""
    try:
        if date.fromisoformat(day).isoformat() == day:
            return day
    except (TypeError, ValueError):
        pass
    raise ValueError(f"expected a real date written yyyy-MM-dd, got {day!r}")


def validate_days(days: Iterable[str]) -> list[str]:
    """Validate a collection of days and return them deduplicated and sorted."""
    if days is None or isinstance(days, str):
        raise ValueError(f"expected a list of days, got {days!r}")
    return sorted({validate_day(day) for day in days})


def day_range(start_day: str, end_day: str) -> list[str]:
    """Return every calendar day from ``start_day`` to ``end_day``, inclusive."""
    start, end = (date.fromisoformat(validate_day(day)) for day in (start_day, end_day))
    if end < start:
        raise ValueError(f"the last day, {end_day}, lies before the first, {start_day}")
    return [
        (start + timedelta(days=n)).isoformat() for n in range((end - start).days + 1)
    ]


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``dt`` values. Only one row per day is collected to the driver."""
    return sorted(row.dt for row in df.select("dt").distinct().collect())
