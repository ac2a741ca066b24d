"""Activity per city: zoned events, registrations and period counts.

A message is placed by its own position. A reaction or subscription has no
reliable position of its own, so it takes the zone of its user's latest
located message over the whole log (even a later one). That per-user zone
table is an aggregate combined map-side, so it is at most one row per user,
and the non-message rows are joined to it by user.

Period counts are computed by first aggregating events to (period, zone)
-- a table of a few thousand rows however large the log is -- and only then
applying windows or joins, so no event-level row is shuffled more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolens.functions.calendar import local_time, month_start, week_start
from geolens.functions.ordering import earliest_by, nulls_last_asc
from geolens.operators import trajectory as tr
from geolens.operators.geocode import nearest_zone, shared
from geolens.sources.events import located

COUNTED_TYPES = ("message", "reaction", "subscription")


def latest_zone_per_user(zoned_msgs: DataFrame) -> DataFrame:
    """user_id -> zone_id of the user's latest located message."""
    loc = located(zoned_msgs)
    return tr.current_city(loc).select("user_id", F.col("zone_id").alias("user_zone_id"))


def zoned_events(events: DataFrame, zones: DataFrame, reuse: bool = False) -> DataFrame:
    """Every canonical row with a time, with a zone.

    Columns: user_id, event_type, zone_id, ts, message_id. Messages carry
    their nearest zone (null without a full position); other rows the zone of
    their user's latest located message (null if none).

    ``reuse`` is for jobs that read the result in several branches: it keeps the
    geocoded messages in a work table (see ``shared``).
    """
    timed = events.where(F.col("ts").isNotNull())
    msgs = nearest_zone(timed.where(F.col("event_type") == "message"), zones)
    msg_rows = msgs.select("user_id", "event_type", "zone_id", "ts", "message_id", "lat", "lon")
    msg_rows = shared(msg_rows) if reuse else msg_rows
    user_zone = latest_zone_per_user(msg_rows)
    others = (
        timed.where(F.col("event_type") != "message")
        .select("user_id", "event_type", "ts", "message_id")
        .join(user_zone, "user_id", "left")
        .select("user_id", "event_type", F.col("user_zone_id").alias("zone_id"), "ts", "message_id")
    )
    return msg_rows.drop("lat", "lon").unionByName(others)


def first_event_key() -> list[Column]:
    """Ascending order of a user's rows: (ts, event_type, message_id nulls last)."""
    return [F.col("ts").alias("_k_ts"), F.col("event_type").alias("_k_type"), *nulls_last_asc("message_id")]


def registrations(zoned: DataFrame) -> DataFrame:
    """Users whose first row is a message, with its time and zone.

    Columns: user_id, ts, zone_id, week, month.
    """
    first = zoned.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        earliest_by([F.col("zone_id")], first_event_key()).alias("f")
    )
    regs = first.where(F.col("f._k_type") == "message").select(
        "user_id", F.col("f._k_ts").alias("ts"), F.col("f.zone_id").alias("zone_id")
    )
    return regs.withColumn("week", week_start("ts")).withColumn("month", month_start("ts"))


def _type_counts() -> list[Column]:
    return [F.count_if(F.col("event_type") == t).alias(t + "s") for t in COUNTED_TYPES]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (null zone is a group)."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def period_counts(zoned: DataFrame, regs: DataFrame, period: str) -> DataFrame:
    """Messages, reactions, subscriptions and registrations per (period, zone).

    ``period`` is ``"week"``, ``"month"`` or ``"date"``.
    """
    bucket = {"week": week_start, "month": month_start, "date": lambda c: F.to_date(F.col(c))}[period]
    counts = zoned.groupBy(bucket("ts").alias(period), "zone_id").agg(*_type_counts())
    reg_counts = regs.groupBy(bucket("ts").alias(period), "zone_id").agg(F.count(F.lit(1)).alias("registrations"))
    out = _null_safe_join(counts, reg_counts, [period, "zone_id"])
    return out.withColumn("registrations", F.coalesce("registrations", F.lit(0)))


def zone_mart(zoned: DataFrame, regs: DataFrame) -> DataFrame:
    """One row per (month, week, zone) holding an event.

    Week counts cover the whole week and month counts the whole month, so a
    week spanning two months yields two rows with equal week counts.
    """
    keys = [month_start("ts").alias("month"), week_start("ts").alias("week"), F.col("zone_id")]
    base = zoned.groupBy(*keys).agg(*_type_counts())
    reg = regs.groupBy("month", "week", "zone_id").agg(F.count(F.lit(1)).alias("users"))
    base = _null_safe_join(base, reg, ["month", "week", "zone_id"]).withColumn(
        "users", F.coalesce("users", F.lit(0))
    )
    by_week = Window.partitionBy("week", "zone_id")
    by_month = Window.partitionBy("month", "zone_id")
    cols = [F.col("month"), F.col("week"), F.col("zone_id")]
    for prefix, w in (("week", by_week), ("month", by_month)):
        for src, name in (("messages", "message"), ("reactions", "reaction"), ("subscriptions", "subscription"), ("users", "user")):
            cols.append(F.sum(src).over(w).cast("bigint").alias(f"{prefix}_{name}"))
    return base.select(*cols)


def zone_daily_activity(zoned: DataFrame) -> DataFrame:
    return zoned.groupBy(F.to_date("ts").alias("date"), "zone_id").agg(
        *_type_counts(), F.count_distinct("user_id").alias("active_users")
    )


def zone_active_users(zoned: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-null users per (week, zone); HyperLogLog++ when ``approx_rsd``."""
    users = (
        F.approx_count_distinct("user_id", rsd=approx_rsd) if approx_rsd else F.count_distinct("user_id")
    )
    return zoned.groupBy(week_start("ts").alias("week"), "zone_id").agg(users.alias("active_users"))


def zone_week_over_week(weekly: DataFrame) -> DataFrame:
    """Messages per (zone, week) against the same zone seven days earlier."""
    cur = weekly.where(F.col("zone_id").isNotNull()).select("zone_id", "week", "messages")
    prev = cur.select(
        "zone_id", F.date_add("week", 7).alias("week"), F.col("messages").alias("prev_messages")
    )
    out = cur.join(prev, ["zone_id", "week"], "left").withColumn(
        "prev_messages", F.coalesce("prev_messages", F.lit(0)).cast("bigint")
    )
    return out.select("zone_id", "week", "messages", "prev_messages", (F.col("messages") - F.col("prev_messages")).alias("change"))


def zone_local_hour_profile(events: DataFrame, zones: DataFrame) -> DataFrame:
    msgs = events.where((F.col("event_type") == "message") & F.col("ts").isNotNull())
    z = nearest_zone(msgs, zones, with_timezone=True).where(F.col("zone_id").isNotNull())
    return z.groupBy("zone_id", F.hour(local_time("ts", F.col("timezone"))).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def timezone_weekly_rollup(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Weekly counts per time-zone region, plus an all-zones total per week.

    One grouping-sets aggregation: (week, timezone) for zoned rows and (week)
    for every row, told apart by ``grouping()``.
    """
    tz = zones.select("zone_id", "timezone")
    rows = zoned.join(tz, "zone_id", "left").select(week_start("ts").alias("week"), "timezone", "event_type")
    agg = rows.rollup("week", "timezone").agg(
        F.grouping("week").alias("gw"),
        F.grouping("timezone").alias("g"),
        *_type_counts(),
    )
    agg = agg.where(F.col("gw") == 0)
    out = agg.where((F.col("g") == 1) | (F.col("timezone").isNotNull()))
    return out.select(
        "week",
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.lit("timezone")).alias("level"),
        "timezone",
        "messages",
        "reactions",
        "subscriptions",
    )


def registration_retention(zoned: DataFrame, regs: DataFrame) -> DataFrame:
    """Members of each (week, zone) cohort of new users active in later weeks.

    Every member is active in the week they registered in, so the count of
    that week is the cohort's size.
    """
    active = zoned.where(F.col("user_id").isNotNull()).select("user_id", week_start("ts").alias("_week")).distinct()
    later = (F.date_diff("_week", "week") / 7).cast("int").alias("weeks_later")
    counts = regs.select("user_id", "week", "zone_id").join(active, "user_id").groupBy("week", "zone_id", later).agg(
        F.count(F.lit(1)).alias("active")
    )
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("week", "zone_id"))
    return counts.select("week", "zone_id", "weeks_later", size.alias("registered"), "active")
