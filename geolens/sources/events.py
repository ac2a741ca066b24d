"""The event log: nested Parquet rows turned into canonical events.

Each log row is a message, reaction or subscription whose payload sits in the
``event`` struct. The canonical form gives every row one actor (``user_id``),
one time (``ts``), one target (``message_to`` or ``channel_id``) and its
position. Rows whose type is not exactly one of the three known types are not
canonical events; :func:`rejected_events` sets them aside with a reason,
together with rows that have no actor or no time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.schemas import CANONICAL_COLUMNS, EVENT_TYPES, FLAT_EVENT_COLUMNS, RAW_EVENTS

_TRIM_WS = r"^\s+|\s+$"


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan the nested log with its declared schema.

    Nested-field pruning means a job touching only a few payload fields never
    reads the (large) message text column.
    """
    return spark.read.schema(RAW_EVENTS).parquet(path)


def flatten_raw(raw: DataFrame) -> DataFrame:
    """Raw layout with the payload fields lifted to top-level columns."""
    return raw.select("event.*", "event_type", "lat", "lon", "date").select(*FLAT_EVENT_COLUMNS)


def known_type() -> Column:
    return F.col("event_type").isin(*EVENT_TYPES) & F.col("event_type").isNotNull()


def actor() -> Column:
    """``user_id``: the reacting user, the subscribing user or the sender.

    The subscribing user is stored as text; it is trimmed of white space and
    read as a 64-bit integer, null when it is not one.
    """
    et = F.col("event_type")
    sub_user = F.regexp_replace(F.col("event.user"), _TRIM_WS, "").try_cast("bigint")
    return (
        F.when(et == "reaction", F.col("event.reaction_from"))
        .when(et == "subscription", sub_user)
        .otherwise(F.col("event.message_from"))
    )


def event_time() -> Column:
    """``ts``: ``datetime`` for reactions, subscriptions and channel posts,
    otherwise ``message_ts``. There is deliberately no fallback to the other
    field: a direct message stamped only with ``datetime`` has no time."""
    et = F.col("event_type")
    uses_datetime = (et == "reaction") | (et == "subscription") | F.col("event.message_channel_to").isNotNull()
    return F.when(uses_datetime, F.col("event.datetime")).otherwise(F.col("event.message_ts"))


def canonical_columns() -> list[Column]:
    et = F.col("event_type")
    is_msg = et == "message"
    return [
        et.alias("event_type"),
        actor().alias("user_id"),
        event_time().alias("ts"),
        F.when(is_msg, F.col("event.message_id")).alias("message_id"),
        F.when(is_msg, F.col("event.message_to")).alias("message_to"),
        F.when(et == "subscription", F.col("event.subscription_channel"))
        .when(is_msg, F.col("event.message_channel_to"))
        .alias("channel_id"),
        F.col("lat"),
        F.col("lon"),
        F.col("date"),
    ]


def canonical_events(raw: DataFrame) -> DataFrame:
    """Canonical events of known type, repeats kept.

    Columns: event_type, user_id, ts, message_id, message_to, channel_id,
    lat, lon, date.
    """
    return raw.where(known_type()).select(*canonical_columns()).select(*CANONICAL_COLUMNS)


def rejection_reason() -> Column:
    """First failed check of a raw row, or null for a usable event."""
    return (
        F.when(~known_type() | F.col("event_type").isNull(), F.lit("unknown_type"))
        .when(actor().isNull(), F.lit("no_user"))
        .when(event_time().isNull(), F.lit("no_time"))
    )


def rejected_events(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot become a usable canonical event, with its reason.

    Rows without a position are still usable and are not rejected.
    """
    return (
        raw.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("event.*", "event_type", "lat", "lon", "date", "reason")
        .select(*FLAT_EVENT_COLUMNS, "reason")
    )


def messages(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "message")


def located(events: DataFrame) -> DataFrame:
    """Rows with an actor, a time and a full position."""
    return events.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
