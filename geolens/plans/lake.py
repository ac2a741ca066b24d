"""Jobs over the raw log: readers, quarantine, quality, lake layout, merging,
sampling, user lifecycle and the mart refreshes.

Jobs that write (lake layout, merged and deduplicated logs, mart refreshes)
write to a fresh folder under the shared checkpoint folder of the session and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.operators import quality as q
from geolens.operators.changes import table_changes
from geolens.operators.geocode import nearest_zone
from geolens.plans import marts
from geolens.schemas import CANONICAL_COLUMNS, FLAT_EVENT_COLUMNS
from geolens.session import work_path
from geolens.sources import lake, tables
from geolens.sources.events import canonical_events, flatten_raw, rejected_events as reject
from geolens.sources.events import read_raw_events
from geolens.sources.zones import quarantined_zones

REFRESH_AS_OF = dt.datetime(2024, 2, 1)
UPDATE_AS_OF = dt.datetime(2024, 2, 3)
INACTIVE_AS_OF = dt.datetime(2024, 2, 1)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.zones(spark, data_dir)


def rejected_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows that ``read_zones`` sets aside, as stored, with the reason."""
    return quarantined_zones(tables.raw_zones(spark, data_dir))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.events(spark, data_dir)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot become usable events, written aside with their reason."""
    out = work_path(spark, "rejected")
    reject(tables.raw_events(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.event_quality_report(tables.raw_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    both = tables.events(spark, data_dir).unionByName(tables.events(spark, data_dir, tables.UPDATE))
    return q.late_arrivals(both)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with first landing date and copy count, written by date."""
    out = work_path(spark, "dedup")
    lake.write_partitions(lake.dedup_events(tables.raw_events(spark, data_dir)), out, ["date"])
    return spark.read.parquet(out).select(*FLAT_EVENT_COLUMNS, "copies")


def merged_log(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Merge the late deliveries into the history and write it by date."""
    merged = lake.merge_update(tables.raw_events(spark, data_dir), tables.raw_events(spark, data_dir, tables.UPDATE))
    out = work_path(spark, "merged")
    lake.write_replacing(merged, out, partition_by=["date"])
    return out, read_raw_events(spark, out)


def merge_event_update(spark: SparkSession, data_dir: str) -> DataFrame:
    _, merged = merged_log(spark, data_dir)
    return flatten_raw(merged)


def lake_rows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Canonical rows with their nearest zone, as laid out in the lake."""
    z = nearest_zone(canonical_events(raw), zones, only=F.col("event_type") == "message")
    return z.select(*CANONICAL_COLUMNS, "zone_id")


def write_lake(raw: DataFrame, zones: DataFrame, out: str, quarantine: str, dates: list[dt.date] | None = None) -> str:
    """Lay the log out at ``out`` by landing date and type; rows of unknown
    type go to ``quarantine`` (flat raw layout with a reason), also by date.

    The landing dates in ``dates`` (by default those that ``raw`` has rows
    for) are replaced whole in both places; all other dates stay as they are.
    """
    if dates is None:
        dates = [r.date for r in raw.where(F.col("date").isNotNull()).select("date").distinct().collect()]
    lake.write_dates(lake_rows(raw, zones), out, dates, ["date", "event_type"])
    unknown = reject(raw).where(F.col("reason") == "unknown_type")
    lake.write_dates(unknown, quarantine, dates, ["date"])
    return out


def event_lake_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical geocoded events written partitioned by landing date and type."""
    out = work_path(spark, "lake")
    write_lake(tables.raw_events(spark, data_dir), tables.zones(spark, data_dir), out, out + "-quarantine")
    back = spark.read.parquet(out)
    return back.select(*CANONICAL_COLUMNS, "zone_id")


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.sample_events(tables.raw_events(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.user_lifecycle(tables.events(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.inactive_users(tables.events(spark, data_dir), INACTIVE_AS_OF)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rebuild of the three marts into a fresh output folder."""
    return _refreshed(spark, data_dir, tables.events(spark, data_dir), REFRESH_AS_OF)


def _refreshed(spark: SparkSession, data_dir: str, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    out = work_path(spark, "marts")
    zones = marts.valid_zones(tables.raw_zones(spark, data_dir), f"{out}/{marts.REJECTED_FOLDER}")
    return marts.refresh_marts(spark, zones, events, out, as_of)


def refresh_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late deliveries, then rebuild the three marts from the merged log."""
    _, merged = merged_log(spark, data_dir)
    return _refreshed(spark, data_dir, canonical_events(merged), UPDATE_AS_OF)


def write_mart_changes(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write what the late deliveries change in each mart to ``out/<mart>``.

    The marts before and after the deliveries are kept in ``out/old`` and
    ``out/new``. Returns the number of keys per mart and kind of change.
    """
    zones, history = tables.zones(spark, data_dir), tables.raw_events(spark, data_dir)
    update = tables.raw_events(spark, data_dir, tables.UPDATE)
    for state, delivery in (("old", update.limit(0)), ("new", update)):
        events = canonical_events(lake.merge_update(history, delivery))
        refreshed = marts.refresh_marts(spark, zones, events, f"{out}/{state}", UPDATE_AS_OF, from_files=False)
        rows = {r.mart: r.rows for r in refreshed.collect()}
    counts = []
    for mart, keys in marts.KEYS.items():
        old, new = (spark.read.parquet(f"{out}/{state}/{mart}") for state in ("old", "new"))
        table_changes(old, new, keys, marts.RUN_STAMPS.get(mart, ())).write.parquet(f"{out}/{mart}")
        kinds = [F.count_if(F.col("kind") == k).alias(k) for k in ("added", "removed", "changed")]
        found = spark.read.parquet(f"{out}/{mart}").agg(*kinds)
        unchanged = F.lit(rows[mart]) - F.col("added") - F.col("changed")
        counts.append(found.select(F.lit(mart).alias("mart"), "added", "removed", "changed", unchanged.cast("bigint").alias("unchanged")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that the late deliveries add, remove and change in the three marts."""
    return write_mart_changes(spark, data_dir, work_path(spark, "mart-changes"))
