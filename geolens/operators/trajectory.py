"""Where users are and have been: current city, visits, home and travel.

Everything starts from *located messages*: canonical message rows with a
user, a time and a full position, each assigned its nearest zone. The work
per user is first reduced to *day-cities* -- distinct (user, date, zone) with
the first message time there -- by an aggregate that combines map-side, so a
user sending a third of all rows costs no more per task than anyone else.
After that reduction a user has at most (days x zones) rows, which is what the
per-user windows below operate on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolens.functions.calendar import DEFAULT_TZ, local_time
from geolens.functions.geo import haversine_km
from geolens.functions.ordering import latest_by, latest_key
from geolens.operators.geocode import nearest_zone, shared
from geolens.sources.events import located, messages

# A visit of at least this many active dates is a long stay (a home).
LONG_STAY_DATES = 28


def zoned_messages(events: DataFrame, zones: DataFrame, with_timezone: bool = False) -> DataFrame:
    """Canonical message rows with their nearest zone (repeats kept)."""
    return nearest_zone(messages(events), zones, with_timezone=with_timezone)


def located_messages(
    events: DataFrame, zones: DataFrame, with_timezone: bool = False, reuse: bool = False
) -> DataFrame:
    """Messages with a user, a time and a full position, with their zone.

    ``reuse`` adds one exchange after geocoding so that a job reading the
    result in several branches geocodes each message once (see ``shared``).
    """
    cols = ["user_id", "ts", "message_id", "lat", "lon", "zone_id", "city", "date"]
    z = zoned_messages(located(messages(events)), zones, with_timezone=with_timezone)
    z = z.select(*cols, *(["timezone"] if with_timezone else []))
    return shared(z) if reuse else z


def current_city(located_msgs: DataFrame) -> DataFrame:
    """Latest located message per user, by (ts, message_id) descending.

    Columns: user_id, zone_id, act_city, last_ts, lat, lon, plus timezone
    when the input carries it.
    """
    payload = [c for c in ("zone_id", "city", "lat", "lon", "timezone") if c in located_msgs.columns]
    latest = latest_by([F.col(c) for c in payload], latest_key())
    agg = located_msgs.groupBy("user_id").agg(latest.alias("l"))
    names = {"city": "act_city"}
    return agg.select(
        "user_id",
        *[F.col("l." + c).alias(names.get(c, c)) for c in payload],
        F.col("l._k_ts").alias("last_ts"),
    )


def with_local_time(current: DataFrame, tz: str | None = DEFAULT_TZ) -> DataFrame:
    """Add ``local_time``: ``last_ts`` as wall-clock time in ``tz``.

    ``tz=None`` uses each row's own ``timezone`` column.
    """
    zone = F.col("timezone") if tz is None else tz
    return current.withColumn("local_time", local_time("last_ts", zone))


def user_city_days(located_msgs: DataFrame) -> DataFrame:
    """Distinct (user, date, zone) with the first ts there and the row count."""
    return located_msgs.groupBy("user_id", F.to_date("ts").alias("date"), "zone_id").agg(
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.min("city").alias("city"),
    )


def visits(day_cities: DataFrame) -> DataFrame:
    """Gaps and islands: runs of consecutive day-cities in one zone.

    Day-cities are ordered per user by (date, first_ts, zone_id); any change
    of zone, even within a date, starts a visit, and days without messages
    never end one. Columns: user_id, visit_no, zone_id, city, first_date,
    last_date, active_dates.
    """
    order = Window.partitionBy("user_id").orderBy("date", "first_ts", "zone_id")
    flagged = day_cities.withColumn(
        "_new",
        F.when(F.lag("zone_id").over(order).eqNullSafe(F.col("zone_id")), 0).otherwise(1),
    )
    numbered = flagged.withColumn(
        "visit_no",
        F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy("user_id", "visit_no").agg(
        F.min("zone_id").alias("zone_id"),
        F.min("city").alias("city"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_dates"),
    )


def home_city(user_visits: DataFrame, min_dates: int = LONG_STAY_DATES) -> DataFrame:
    """City of each user's latest (not longest) visit of >= ``min_dates`` dates."""
    long_stays = user_visits.where(F.col("active_dates") >= min_dates)
    agg = long_stays.groupBy("user_id").agg(F.max(F.struct("visit_no", "zone_id", "city", "active_dates")).alias("h"))
    return agg.select(
        "user_id",
        F.col("h.zone_id").alias("home_zone_id"),
        F.col("h.city").alias("home_city"),
        F.col("h.active_dates").alias("stay_dates"),
    )


def travel_history(user_visits: DataFrame) -> DataFrame:
    """Number of visits and their cities in visit order, repeats kept."""
    agg = user_visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("travel_count"),
        F.sort_array(F.collect_list(F.struct("visit_no", "city"))).alias("_v"),
    )
    return agg.select("user_id", "travel_count", F.transform("_v", lambda v: v["city"]).alias("travel_array"))


def visit_summary(user_visits: DataFrame, min_dates: int = LONG_STAY_DATES) -> DataFrame:
    """Travel history and home city per user in one aggregate over visits.

    Columns: user_id, travel_count, travel_array, home_zone_id, home_city,
    stay_dates (home columns null without a long stay).
    """
    long_stay = F.when(
        F.col("active_dates") >= min_dates, F.struct("visit_no", "zone_id", "city", "active_dates")
    )
    agg = user_visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("travel_count"),
        F.sort_array(F.collect_list(F.struct("visit_no", "city"))).alias("_v"),
        F.max(long_stay).alias("_h"),
    )
    return agg.select(
        "user_id",
        "travel_count",
        F.transform("_v", lambda v: v["city"]).alias("travel_array"),
        F.col("_h.zone_id").alias("home_zone_id"),
        F.col("_h.city").alias("home_city"),
        F.col("_h.active_dates").alias("stay_dates"),
    )


def user_mart(located_msgs: DataFrame, tz: str | None = DEFAULT_TZ, min_dates: int = LONG_STAY_DATES) -> DataFrame:
    """Location profile per user with a located message.

    Columns: user_id, act_city, local_time, home_city, travel_count,
    travel_array. Every user with a located message has both a current city
    and at least one visit, so the two per-user tables join one to one.
    """
    current = with_local_time(current_city(located_msgs), tz)
    summary = visit_summary(visits(user_city_days(located_msgs)), min_dates)
    return current.join(summary, "user_id", "left").select(
        "user_id", "act_city", "local_time", "home_city", "travel_count", "travel_array"
    )


def user_zone_days(located_msgs: DataFrame) -> DataFrame:
    """Active dates per (user, zone) with the first and last of them."""
    return (
        located_msgs.select("user_id", "zone_id", F.to_date("ts").alias("d"))
        .groupBy("user_id", "zone_id")
        .agg(
            F.count_distinct("d").alias("active_dates"),
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
        )
    )


def _consecutive(user_visits: DataFrame) -> DataFrame:
    """Each visit paired with the user's next visit."""
    order = Window.partitionBy("user_id").orderBy("visit_no")
    return user_visits.select(
        "user_id",
        "visit_no",
        "zone_id",
        F.lead("zone_id").over(order).alias("next_zone_id"),
    ).where(F.col("next_zone_id").isNotNull())


def zone_transitions(user_visits: DataFrame) -> DataFrame:
    """Moves between consecutive visits, counted per (from zone, to zone)."""
    return (
        _consecutive(user_visits)
        .groupBy(F.col("zone_id").alias("from_zone_id"), F.col("next_zone_id").alias("to_zone_id"))
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def zone_visit_stats(user_visits: DataFrame, min_dates: int = LONG_STAY_DATES) -> DataFrame:
    return user_visits.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("user_id").alias("visitors"),
        F.avg("active_dates").alias("mean_active_dates"),
        F.count_if(F.col("active_dates") >= min_dates).alias("long_stays"),
    )


def home_city_moves(user_visits: DataFrame, min_dates: int = LONG_STAY_DATES) -> DataFrame:
    """Consecutive long stays of a user in different zones."""
    long_stays = user_visits.where(F.col("active_dates") >= min_dates)
    order = Window.partitionBy("user_id").orderBy("visit_no")
    prev = long_stays.select(
        "user_id",
        F.col("visit_no").alias("to_visit_no"),
        F.lag("zone_id").over(order).alias("from_zone_id"),
        F.col("zone_id").alias("to_zone_id"),
        F.col("first_date").alias("moved_on"),
    )
    return prev.where(F.col("from_zone_id").isNotNull() & (F.col("from_zone_id") != F.col("to_zone_id")))


def user_travel_km(user_visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Legs between consecutive visits and their summed centre-to-centre km."""
    order = Window.partitionBy("user_id").orderBy("visit_no")
    z = zones.select("zone_id", "lat", "lon")
    centres = user_visits.select("user_id", "visit_no", "zone_id").join(z, "zone_id", "left")
    legs = centres.select(
        "user_id",
        "visit_no",
        haversine_km(
            F.lag("lat").over(order), F.lag("lon").over(order), F.col("lat"), F.col("lon")
        ).alias("leg_km"),
        F.when(F.col("visit_no") > 1, 1).otherwise(0).alias("is_leg"),
    )
    return legs.groupBy("user_id").agg(
        F.sum("is_leg").cast("bigint").alias("legs"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("travel_km"),
    )


def home_timeline(user_visits: DataFrame, min_dates: int = LONG_STAY_DATES) -> DataFrame:
    """Every long stay of a user, numbered in order, with its first and last date."""
    order = Window.partitionBy("user_id").orderBy("visit_no")
    return user_visits.where(F.col("active_dates") >= min_dates).select(
        "user_id", F.row_number().over(order).alias("home_no"), "zone_id", "city", "first_date", "last_date", "active_dates"
    )
