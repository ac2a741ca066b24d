"""The three marts and their daily refresh.

``refresh_marts`` is the daily job: it reads the log once, geocodes it once
into a work table in the shared checkpoint folder, builds the user, zone and
friend marts from that snapshot and publishes each to its own directory,
replacing the previous one whole. Each mart also has a stand-alone entry
point taking a zones path, an events path and an output path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.functions.calendar import DEFAULT_TZ
from geolens.operators import activity as act
from geolens.operators import social as so
from geolens.operators import trajectory as tr
from geolens.operators.geocode import nearest_zone
from geolens.session import work_path
from geolens.sources import lake
from geolens.sources.events import canonical_events, read_raw_events
from geolens.sources.lock import active_run
from geolens.sources.zones import parse_zones, quarantined_zones, read_zones_csv, read_zones_table

KEYS = {"user": ["user_id"], "zone": ["month", "week", "zone_id"], "friend": ["user_left", "user_right"]}
MARTS = tuple(KEYS)
# Where unusable rows of the lookup are kept: beside a single mart, or in the folder of all three.
REJECTED_SUFFIX, REJECTED_FOLDER = "_rejected_zones", "rejected_zones"
# Columns of a mart that tell when it was built, not what it holds.
RUN_STAMPS = {"friend": ("processed_dttm", "local_time")}


@dataclass(frozen=True)
class Settings:
    """What a user of the marts may choose."""

    #: Greatest distance of suggested friends.
    radius_km: float = so.FRIEND_RADIUS_KM
    #: Time zone of local times; ``None`` takes that of each user's own city.
    tz: str | None = DEFAULT_TZ
    #: Active dates that make a visit a long stay, and its city a home.
    long_stay_dates: int = tr.LONG_STAY_DATES


def geocoded_events(events: DataFrame, zones: DataFrame, from_files: bool = True) -> DataFrame:
    """Canonical events with the nearest zone of every message (null for others).

    This is the one place the marts geocode: each message row is compared to
    the zones once and the result is shared by all three marts. Pass False for
    ``from_files`` if the events are the result of a shuffle (see ``nearest_zone``).
    """
    geo = nearest_zone(events, zones, spread_input=from_files, only=F.col("event_type") == "message")
    return geo.drop("distance_km", "date")  # no mart reads them


def user_mart_from(geo: DataFrame, zones: DataFrame, settings: Settings = Settings()) -> DataFrame:
    located = geo.where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )
    if settings.tz is None:
        located = located.join(zones.select("zone_id", "timezone"), "zone_id", "left")
    return tr.user_mart(located, settings.tz, settings.long_stay_dates)


def zone_mart_from(geo: DataFrame) -> DataFrame:
    timed = geo.where(F.col("ts").isNotNull())
    msgs = timed.where(F.col("event_type") == "message")
    user_zone = act.latest_zone_per_user(msgs)
    others = (
        timed.where(F.col("event_type") != "message")
        .join(user_zone, "user_id", "left")
        .select("user_id", "event_type", F.col("user_zone_id").alias("zone_id"), "ts", "message_id")
    )
    zoned = msgs.select("user_id", "event_type", "zone_id", "ts", "message_id").unionByName(others)
    return act.zone_mart(zoned, act.registrations(zoned))


def friend_mart_from(
    geo: DataFrame, zones: DataFrame, as_of: dt.datetime, settings: Settings = Settings()
) -> DataFrame:
    pos = so.pick_latest_positions(so.located_direct_messages(geo), extra=("zone_id",))
    subs, contacts = so.subscriptions(geo), so.contact_edges(geo)
    if settings.tz is None:
        return so.friend_mart(so.friend_candidates_with_timezone(subs, pos, contacts, zones, settings.radius_km), as_of, None)
    return so.friend_mart(so.friend_candidates(subs, pos, contacts, settings.radius_km), as_of, settings.tz)


def build_mart(name: str, geo: DataFrame, zones: DataFrame, as_of: dt.datetime, settings: Settings) -> DataFrame:
    """The ``user``, ``zone`` or ``friend`` mart from geocoded events."""
    if name == "user":
        return user_mart_from(geo, zones, settings)
    if name == "zone":
        return zone_mart_from(geo)
    if name == "friend":
        return friend_mart_from(geo, zones, as_of, settings)
    raise ValueError(f"unknown mart {name!r}")


@contextmanager
def _snapshot(spark: SparkSession, events: DataFrame, zones: DataFrame, from_files: bool = True) -> Iterator[DataFrame]:
    """The geocoded log as a work table, removed at the end.

    It is written once to the shared checkpoint folder, which cuts the
    lineage: a lost executor re-reads it instead of geocoding the log again.
    """
    path = work_path(spark, "snapshot")
    try:
        geocoded_events(events, zones, from_files).write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        lake.remove(spark, path)


def refresh_marts(
    spark: SparkSession,
    zones: DataFrame,
    events: DataFrame,
    out_dir: str,
    as_of: dt.datetime,
    settings: Settings | None = None,
    from_files: bool = True,
) -> DataFrame:
    """Rebuild the user, zone and friend marts from one snapshot of the log.

    Writes ``out_dir/user``, ``out_dir/zone`` and ``out_dir/friend``, each
    replaced whole, and returns ``(mart, rows)``. A run that was stopped can be
    started again at once: it waits until the old run's claim on the folder
    has lapsed (see ``sources.lock``) and rebuilds all three. ``from_files`` is
    that of :func:`geocoded_events`.
    """
    out_dir = out_dir.rstrip("/")
    counts = []
    with active_run(spark, out_dir) as check:
        for name in MARTS:
            lake.restore(spark, f"{out_dir}/{name}")
        with _snapshot(spark, events, zones, from_files) as geo:
            for name in MARTS:
                mart = build_mart(name, geo, zones, as_of, settings or Settings())
                path = lake.write_replacing(mart, f"{out_dir}/{name}", before_publish=check)
                counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "mart string, rows bigint")


def read_lookup(spark: SparkSession, zones_path: str, rejected_path: str) -> DataFrame:
    """Valid zones of a text or Parquet lookup.

    The other rows are written to ``rejected_path``, as stored, with the reason,
    replacing those of the last run.
    """
    read = read_zones_table if zones_path.endswith(".parquet") else read_zones_csv
    return valid_zones(read(spark, zones_path), rejected_path)


def valid_zones(raw: DataFrame, rejected_path: str) -> DataFrame:
    """Valid zones of a lookup as stored; the other rows go to ``rejected_path``."""
    lake.write_replacing(quarantined_zones(raw), rejected_path)
    return parse_zones(raw)


def run_mart(spark: SparkSession, mart: str, zones_path: str, events_path: str, output_path: str,
             as_of: dt.datetime | None = None, settings: Settings | None = None,
             rejected_zones_path: str | None = None) -> int:
    """Entry point for one mart: read zones and events, write the mart.

    The zones may be the ``;``-separated text file or a Parquet table. The
    output directory is replaced whole. Unusable rows of the lookup are kept in
    ``rejected_zones_path``, by default beside the output. Returns the rows written.
    """
    if mart not in MARTS:
        raise ValueError(f"unknown mart {mart!r}")
    zones = read_lookup(spark, zones_path, rejected_zones_path or output_path.rstrip("/") + REJECTED_SUFFIX)
    events = canonical_events(read_raw_events(spark, events_path))
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with _snapshot(spark, events, zones) as geo:
        lake.write_replacing(build_mart(mart, geo, zones, as_of, settings or Settings()), output_path)
    return spark.read.parquet(output_path).count()
