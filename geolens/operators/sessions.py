"""Messaging sessions: runs of a user's messages with no gap over 30 minutes.

A user's messages are first reduced to one row per minute (first and last
time, count, the zone of the minute's first message) by an aggregate that
combines map-side. Messages within one minute can never be split by a
30-minute gap, so sessions found over the minute rows are exactly the
sessions over the messages -- but the per-user window now sees at most one
row per active minute, so a user with a third of all messages no longer puts
a third of the rows into one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolens.functions.calendar import epoch_ntz

SESSION_GAP_MINUTES = 30


def minute_rows(located_msgs: DataFrame) -> DataFrame:
    minute = F.timestamp_diff("MINUTE", epoch_ntz(), F.col("ts"))
    return located_msgs.groupBy("user_id", minute.alias("minute")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.min(F.struct("ts", F.col("message_id").isNull().alias("_n"), "message_id", "zone_id")).alias("_first"),
    )


def sessions(located_msgs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, session_no, zone_id (of its first
    message), start_ts, end_ts, messages."""
    m = minute_rows(located_msgs)
    order = Window.partitionBy("user_id").orderBy("first_ts", "minute")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last_ts").over(order), F.col("first_ts"))
    flagged = m.withColumn("_new", F.when(gap <= gap_minutes * 60_000_000, 0).otherwise(1))
    numbered = flagged.withColumn(
        "session_no",
        F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("_first").alias("_first"),
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        F.sum("messages").cast("bigint").alias("messages"),
    ).select("user_id", "session_no", F.col("_first.zone_id").alias("zone_id"), "start_ts", "end_ts", "messages")


def zone_session_stats(user_sessions: DataFrame) -> DataFrame:
    """Per zone: sessions started there, distinct users, mean length in
    minutes and mean messages per session."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")) / 60_000_000.0
    return user_sessions.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg(minutes).alias("mean_minutes"),
        F.avg("messages").alias("mean_messages"),
    )
