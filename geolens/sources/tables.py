"""Locations of the input tables inside a data folder.

A data folder holds one Parquet dataset per table: ``geo_zones``,
``geo_events`` and ``geo_events_update``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geolens.sources.events import canonical_events, read_raw_events
from geolens.sources.zones import parse_zones, read_zones_table

ZONES = "geo_zones"
EVENTS = "geo_events"
UPDATE = "geo_events_update"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_events(spark: SparkSession, data_dir: str, name: str = EVENTS) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, name))


def events(spark: SparkSession, data_dir: str, name: str = EVENTS) -> DataFrame:
    return canonical_events(raw_events(spark, data_dir, name))


def raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones_table(spark, table_path(data_dir, ZONES))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_zones(raw_zones(spark, data_dir))
