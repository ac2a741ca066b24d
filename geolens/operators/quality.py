"""Data-quality and lifecycle reports over the raw and canonical log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolens.functions.ordering import earliest_by, latest_by, nulls_last_asc
from geolens.sources.events import actor, event_time, known_type


def row_digest(raw: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a logged row without its landing date.

    Hashing skips nulls, so which fields are null is hashed too. Adding zero
    turns -0.0 into 0.0, which counts as the same position.
    """
    payload = [F.col(f"event.{name}") for name in raw.schema["event"].dataType.names]
    fields = [*payload, F.col("event_type"), F.col("lat") + F.lit(0.0), F.col("lon") + F.lit(0.0)]
    nulls = [f.isNull() for f in fields]
    return [F.xxhash64(*nulls, *fields).alias("hash_1"), F.xxhash64(*fields[::-1], *nulls).alias("hash_2")]


def event_quality_report(raw: DataFrame) -> DataFrame:
    """Per landing date: rows, repeats, late, untyped, unlocated, userless, timeless.

    Repeats are counted by a 128-bit digest of each row. Only digests and flags
    are grouped and shuffled, never message texts; every count is then a sum
    over distinct rows weighted by their copies.
    """
    known, user, ts = known_type(), actor(), event_time()
    flags = {
        "late_rows": known & ts.isNotNull() & (F.to_date(ts) < F.col("date")),
        "untyped_rows": ~known,
        "unlocated_rows": F.col("lat").isNull() | F.col("lon").isNull(),
        "no_user_rows": known & user.isNull(),
        "no_time_rows": known & ts.isNull(),
    }
    rows = raw.select("date", *row_digest(raw), *[c.alias(name) for name, c in flags.items()])
    g = rows.groupBy("date", "hash_1", "hash_2", *flags).agg(F.count(F.lit(1)).alias("n"))
    weighted = [F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).cast("bigint").alias(name) for name in flags]
    out = g.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        *weighted,
    )
    return out.select(
        "date", "rows", "repeated_rows", "late_rows", "untyped_rows", "unlocated_rows", "no_user_rows", "no_time_rows"
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per (landing date, days late) for rows landing 1+ days after their day."""
    lag = F.datediff(F.col("date"), F.to_date("ts"))
    timed = events.where(F.col("ts").isNotNull()).select("date", lag.alias("lag_days"))
    return timed.where(F.col("lag_days") >= 1).groupBy("date", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


def user_lifecycle(events: DataFrame) -> DataFrame:
    """First and last activity per user, with event count and active dates."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    key = [F.col("ts").alias("_k_ts"), F.col("event_type").alias("_k_type"), *nulls_last_asc("message_id")]
    agg = rows.groupBy("user_id").agg(
        earliest_by([], key).alias("f"),
        latest_by([], key).alias("l"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.to_date("ts")).alias("active_dates"),
    )
    return agg.select(
        "user_id",
        F.col("f._k_ts").alias("first_ts"),
        F.col("f._k_type").alias("first_type"),
        F.col("l._k_ts").alias("last_ts"),
        F.col("l._k_type").alias("last_type"),
        "events",
        "active_dates",
    )


def inactive_users(events: DataFrame, as_of: dt.datetime, idle_days: int = 30) -> DataFrame:
    """Users whose latest activity is more than ``idle_days`` before ``as_of``."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    last = rows.groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    cutoff = stamp - F.expr(f"INTERVAL {int(idle_days)} DAYS")
    return last.where(F.col("last_ts") < cutoff).select(
        "user_id", "last_ts", F.datediff(F.to_date(stamp), F.to_date("last_ts")).alias("idle_days")
    )
