"""IP geolocation and location-based rules and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.addresses import MAX_IPV4, ipv4_to_long
from tillwatch.functions.columns import (
    prevent_inlining,
    is_event_type,
    zero_if_null,
    sum_if,
)
from tillwatch.functions.times import DAY, HOUR, floor_to, format_epoch_time
from tillwatch.operators.blacklist import with_listed_flag
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged
from tillwatch.operators.timeline import filter_timed_user_events, with_previous
from tillwatch.schema import LOGIN
from tillwatch.sources.inputs import create_literal_df

EARTH_RADIUS_KM = 6371.0

# Addresses are bucketed into fixed-size pages to turn the range join into an equi-join. Pages are
# kept small so each holds few ranges, unless that would split wide ranges too many times.
_MIN_PAGE_SIZE = 4096
_MAX_EXTRA_SPLITS = 200_000


def _filter_ipv4_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Keep ranges that contain IPv4 addresses, adding inclusive ``low`` and ``high`` bounds."""
    bounds = {
        "low": F.greatest("ip_from", F.lit(0)),
        "high": F.least("ip_to", F.lit(MAX_IPV4)),
    }
    return ip_ranges.withColumns(bounds).filter(F.col("low") <= F.col("high"))


def _flatten_ranges(
    ip_ranges: DataFrame, columns: Sequence[str], page_size: int
) -> DataFrame:
    """Flatten overlapping ranges into disjoint segments, each within one page of addresses.

    Overlaps resolve to the narrowest range, with ties broken by the smallest ``range_id``. A page
    has at most as many segments as addresses.
    """
    pages = F.sequence(
        floor_to("low", page_size), "high", F.lit(page_size).cast("bigint")
    )
    width = F.col("ip_to").cast("decimal(20)") - F.col("ip_from")
    page_ranges = ip_ranges.withColumn("page", F.explode(pages)).select(
        "page",
        F.greatest("low", "page").alias("first"),
        F.least(F.col("high") + 1, F.col("page") + page_size).alias("beyond"),
        F.struct(width.alias("width"), "range_id", *columns).alias("place"),
    )
    boundaries = page_ranges.select(
        "page", F.explode(F.array("first", "beyond")).alias("low")
    ).distinct()
    next_boundary = F.lead("low").over(Window.partitionBy("page").orderBy("low"))
    matches = (
        boundaries.withColumn("high", next_boundary - 1)
        .join(page_ranges, "page")
        .filter((F.col("first") <= F.col("low")) & (F.col("low") < F.col("beyond")))
    )
    best_matches = matches.groupBy("page", "low", "high").agg(
        F.min("place").alias("place")
    )
    return best_matches.select(
        "page", "low", "high", *(f"place.{name}" for name in columns)
    )


def geolocate(df: DataFrame, ip_ranges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` from the narrowest range containing ``ip_address``, or nulls if none matches."""
    ip_ranges = _filter_ipv4_ranges(ip_ranges)
    total_width = ip_ranges.agg(
        zero_if_null(F.sum(F.col("high") - F.col("low")))
    ).first()[0]
    page_size = max(_MIN_PAGE_SIZE, total_width // _MAX_EXTRA_SPLITS)
    segments = Staged(_flatten_ranges(ip_ranges, columns, page_size)).rows
    keyed_df = df.withColumn("address", prevent_inlining(ipv4_to_long("ip_address")))
    keyed_df = keyed_df.withColumn("page", floor_to("address", page_size))
    in_range = F.col("address").between(F.col("low"), F.col("high"))
    return lookup_join(keyed_df, segments, ["page"], "left", in_range).select(
        *df.columns, *columns
    )


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    lon_term = (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * haversine(lon_b - lon_a)
    )
    half_chord = F.sqrt(F.abs(haversine(lat_b - lat_a) + lon_term))
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def detect_impossible_travel(
    raw_df: DataFrame,
    ip_ranges: DataFrame,
    min_km: float = 500.0,
    max_km_per_hour: float = 900.0,
) -> DataFrame:
    """Find consecutive user locations that are too far apart for the time between them."""
    events = (
        filter_timed_user_events(raw_df)
        .select("user_id", "second", "ip_address")
        .distinct()
    )
    geolocated = geolocate(events, ip_ranges, ["latitude", "longitude"]).dropna()
    distance = great_circle_km(
        *map(
            F.col, ("previous.latitude", "previous.longitude", "latitude", "longitude")
        )
    )
    transitions = with_previous(geolocated, ["user_id"], "ip_address").select(
        "user_id",
        format_epoch_time("previous.second").alias("from_time"),
        F.col("previous.ip_address").alias("from_ip"),
        format_epoch_time("second").alias("to_time"),
        F.col("ip_address").alias("to_ip"),
        (F.col("second") - F.col("previous.second")).alias("gap_seconds"),
        distance.alias("distance_km"),
    )
    exceeds_max_speed = (
        F.col("distance_km") * HOUR > F.col("gap_seconds") * max_km_per_hour
    )
    ip_changed = F.col("from_ip") != F.col("to_ip")
    return transitions.filter(
        ip_changed & (F.col("distance_km") >= min_km) & exceeds_max_speed
    )


def detect_remote_logins(
    raw_df: DataFrame, ip_ranges: DataFrame, min_history: int = 3
) -> DataFrame:
    """Find first logins from a province by users with at least ``min_history`` prior logins elsewhere.

    Running counts are only needed just before a province's first login. Within each day, logins
    are therefore pre-aggregated to the most recent such timestamp, which leaves at most one row
    per user, day and pair of provinces.
    """
    logins = filter_timed_user_events(raw_df.filter(is_event_type(LOGIN))).select(
        "user_id", "second", "ip_address"
    )
    logins = (
        geolocate(logins, ip_ranges, ["province"])
        .drop("ip_address")
        .dropna()
        .distinct()
    )
    logins = logins.withColumn("day", floor_to("second", DAY))

    def is_first_in_province(*partition_cols: str) -> Column:
        return F.col("second") == F.min("second").over(
            Window.partitionBy(*partition_cols, "province")
        )

    day_window = Window.partitionBy("user_id", "day").orderBy("second")
    bucket_start = F.max(F.when(F.col("is_first"), F.col("second"))).over(day_window)
    login_counts = (
        logins.withColumn("is_first", is_first_in_province("user_id", "day"))
        .withColumn("second", bucket_start)
        .groupBy("user_id", "day", "second", "province")
        .count()
    )
    province_window = Window.partitionBy("user_id", "province").orderBy("second")
    login_counts = login_counts.withColumns(
        {
            "so_far": F.sum("count").over(province_window),
            "is_first": is_first_in_province("user_id"),
        }
    )
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("second")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    usual_province = F.min(F.struct(-F.col("so_far"), "province")).over(
        preceding_window
    )["province"]
    history = login_counts.withColumns(
        {
            "earlier_logins": F.sum("count").over(preceding_window),
            "usual_province": usual_province,
        }
    )
    return history.filter(
        F.col("is_first") & (F.col("earlier_logins") >= min_history)
    ).select(
        "user_id",
        format_epoch_time("second").alias("event_time"),
        "province",
        "earlier_logins",
        "usual_province",
    )


def aggregate_traffic_by_location(
    raw_df: DataFrame, ip_ranges: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count events, users and blacklisted users per city, per province and overall.

    Events are pre-aggregated by user and IP before geolocation, and by user and location before
    the rollup, so later steps process far fewer rows than the raw log contains.
    """
    user_ip_counts = raw_df.groupBy("user_id", "ip_address").count()
    user_traffic = (
        geolocate(user_ip_counts, ip_ranges, ["province", "city", "net_kind"])
        .groupingSets(
            [["user_id", "province", "city"], ["user_id", "province"], ["user_id"]],
            "user_id",
            "province",
            "city",
        )
        .agg(
            F.when(F.grouping("city") == 0, "city")
            .when(F.grouping("province") == 0, "province")
            .otherwise("all")
            .alias("grain"),
            F.sum("count").alias("events"),
            sum_if(F.col("net_kind") == "hosting", "count").alias("hosting_events"),
        )
    )
    # Emit the grand total row even when the input is empty.
    total_row = create_literal_df(
        raw_df.sparkSession, [{"grain": "all"}], "grain string"
    )
    combined_df = with_listed_flag(user_traffic, alerts).unionByName(
        total_row, allowMissingColumns=True
    )
    return combined_df.groupBy("grain", "province", "city").agg(
        zero_if_null(F.sum("events")).alias("events"),
        zero_if_null(F.sum("hosting_events")).alias("hosting_events"),
        F.count("user_id").alias("users"),
        F.count_if("listed").alias("listed_users"),
    )
