"""Declared schemas for the inputs and the canonical event table.

Nothing is inferred: the event log and the city lookup are read with these
schemas so that a malformed file fails loudly instead of silently changing
column types.
"""

from pyspark.sql import types as T

# Payload of one log row: a tagged union, which fields are set depends on
# ``event_type`` (message, reaction or subscription).
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_channel_to", T.LongType()),
        T.StructField("message_ts", T.TimestampNTZType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("reaction_from", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

RAW_EVENTS = T.StructType(
    [
        T.StructField("event", EVENT_PAYLOAD),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# Column order of the raw log with the payload fields lifted to the top level.
FLAT_EVENT_COLUMNS = [f.name for f in EVENT_PAYLOAD.fields] + ["event_type", "lat", "lon", "date"]

# The city lookup is a hand-kept text file: every column is read as text.
RAW_ZONES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lng", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

ZONE_COLUMNS = ["zone_id", "city", "lat", "lon", "timezone"]

CANONICAL_COLUMNS = [
    "event_type",
    "user_id",
    "ts",
    "message_id",
    "message_to",
    "channel_id",
    "lat",
    "lon",
    "date",
]

EVENT_TYPES = ("message", "reaction", "subscription")
