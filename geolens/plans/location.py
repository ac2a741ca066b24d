"""Jobs about where users are: geocoding, current city, visits and homes.

Every job takes a Spark session and the folder holding the input tables
(``geo_zones``, ``geo_events``) and returns the finished DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.functions.calendar import DEFAULT_TZ
from geolens.functions.geo import haversine_km
from geolens.operators import encounters as enc
from geolens.operators import trajectory as tr
from geolens.operators.geocode import nearest_zone, nearest_zone_ties, shared
from geolens.operators.proximity import pairs_within
from geolens.sources import tables
from geolens.sources.events import located, messages


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.events(spark, data_dir), tables.zones(spark, data_dir)


def _located(
    spark: SparkSession, data_dir: str, with_timezone: bool = False, reuse: bool = False
) -> tuple[DataFrame, DataFrame]:
    events, zones = _inputs(spark, data_dir)
    return tr.located_messages(events, zones, with_timezone=with_timezone, reuse=reuse), zones


def _visits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    loc, zones = _located(spark, data_dir)
    return tr.visits(tr.user_city_days(loc)), zones


def nearest_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message row with the nearest city and its distance."""
    events, zones = _inputs(spark, data_dir)
    msgs = messages(events).select("message_id", "user_id", "ts", "lat", "lon")
    return nearest_zone(msgs, zones)


def nearest_zone_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message row with every city tied for nearest."""
    events, zones = _inputs(spark, data_dir)
    msgs = messages(events).select("message_id", "user_id", "ts", "lat", "lon")
    return nearest_zone_ties(msgs, zones)


def far_from_zone_events(spark: SparkSession, data_dir: str, min_km: float = 100.0) -> DataFrame:
    """Messages sent more than ``min_km`` from every city centre."""
    return nearest_zone_job(spark, data_dir).where(F.col("distance_km") > min_km).select(
        "message_id", "user_id", "lat", "lon", "zone_id", "distance_km"
    )


# Rank accuracy of the quantile sketch: ranks are within messages / ACCURACY.
QUANTILE_ACCURACY = 10_000


def zone_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile distance of messages from their city centre.

    ``percentile_approx`` keeps a mergeable quantile sketch per zone, combined
    map-side, so a zone with a third of all messages is summarised without
    gathering its distances in one place; the estimates are actual distances
    whose ranks lie within ``messages / QUANTILE_ACCURACY`` of the exact ones.
    """
    z = nearest_zone_job(spark, data_dir).where(F.col("zone_id").isNotNull())
    q = F.percentile_approx("distance_km", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = z.groupBy("zone_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return agg.select("zone_id", "messages", F.col("q")[0].alias("median_km"), F.col("q")[1].alias("p90_km"))


def zone_distances(spark: SparkSession, data_dir: str, radius_km: float = 30.0) -> DataFrame:
    """Ordered pairs of different valid zones whose centres are within ``radius_km``."""
    z = tables.zones(spark, data_dir)
    a = z.select(F.col("zone_id").alias("zone_a"), "lat", "lon")
    b = z.select(F.col("zone_id").alias("zone_b"), "lat", "lon")
    pairs = pairs_within(a, b, radius_km, extra=F.col("zone_a") != F.col("zone_b"))
    return pairs.select("zone_a", "zone_b", "distance_km")


def current_city(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each user's current city and the local time of their latest message."""
    loc, _ = _located(spark, data_dir)
    cur = tr.with_local_time(tr.current_city(loc), tz)
    return cur.select("user_id", "zone_id", "act_city", "last_ts", "local_time")


def user_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current city and latest message time in that city's own time zone."""
    loc, _ = _located(spark, data_dir, with_timezone=True)
    cur = tr.with_local_time(tr.current_city(loc), None)
    return cur.select("user_id", "act_city", "timezone", "last_ts", "local_time")


def user_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    loc, _ = _located(spark, data_dir)
    return tr.user_city_days(loc).select("user_id", "date", "zone_id", "first_ts", "messages")


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    return v.select("user_id", "visit_no", "zone_id", "city", "first_date", "last_date", "active_dates")


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    return tr.home_city(v)


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    return tr.travel_history(v)


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location profile per user: current city, Sydney local time, home, visits."""
    loc, _ = _located(spark, data_dir, reuse=True)
    return tr.user_mart(loc)


def _current_and_home(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    loc, zones = _located(spark, data_dir, reuse=True)
    cur = tr.current_city(loc)
    home = tr.home_city(tr.visits(tr.user_city_days(loc)))
    return cur, home, zones


def travellers_away_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    cur, home, _ = _current_and_home(spark, data_dir)
    return cur.join(home, "user_id").where(F.col("zone_id") != F.col("home_zone_id")).select(
        "user_id", "act_city", "home_city", "last_ts"
    )


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user with a home city currently is from its centre."""
    cur, home, zones = _current_and_home(spark, data_dir)
    centres = zones.select(F.col("zone_id").alias("home_zone_id"), F.col("lat").alias("h_lat"), F.col("lon").alias("h_lon"))
    j = cur.join(home, "user_id").join(centres, "home_zone_id")
    return j.select("user_id", "home_city", "act_city", haversine_km("lat", "lon", "h_lat", "h_lon").alias("distance_km"))


def zone_current_population(spark: SparkSession, data_dir: str) -> DataFrame:
    cur, home, _ = _current_and_home(spark, data_dir)
    j = cur.join(home.select("user_id", "home_zone_id"), "user_id", "left")
    return j.groupBy("zone_id").agg(
        F.min("act_city").alias("city"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("home_zone_id") == F.col("zone_id")).alias("at_home"),
    )


def zone_home_population(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    home = tr.home_city(v)
    return home.groupBy(F.col("home_zone_id").alias("zone_id")).agg(
        F.min("home_city").alias("city"), F.count(F.lit(1)).alias("residents")
    )


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    return tr.zone_transitions(v)


def user_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    loc, _ = _located(spark, data_dir)
    return tr.user_zone_days(loc)


def zone_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    return tr.zone_visit_stats(v)


def home_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    v, _ = _visits(spark, data_dir)
    return tr.home_city_moves(v)


def user_travel_km(spark: SparkSession, data_dir: str) -> DataFrame:
    v, zones = _visits(spark, data_dir)
    return tr.user_travel_km(v, zones)


def zone_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messaging sessions (no gap over 30 minutes) per city of their first message."""
    from geolens.operators.sessions import sessions, zone_session_stats as stats

    loc, _ = _located(spark, data_dir)
    return stats(sessions(loc))


def user_home_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's home city over time: one row per long stay."""
    v, _ = _visits(spark, data_dir)
    return tr.home_timeline(v)


def position_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positions, told from real travel by the speed they would need."""
    return enc.position_glitches(located(messages(tables.events(spark, data_dir))))


def crossed_paths(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """Pairs of users near each other at the same time, and on how many dates.

    Positions more than ``max_km`` from every city are not trusted.
    """
    events, zones = _inputs(spark, data_dir)
    seen = nearest_zone(located(messages(events)).select("user_id", "ts", "lat", "lon"), zones)
    # Both sides of the join and the counts of their keys read these rows.
    return enc.crossed_paths(shared(seen.where(F.col("distance_km") <= max_km).select("user_id", "ts", "lat", "lon")))
