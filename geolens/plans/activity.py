"""Jobs about activity per city: zone mart, weekly and daily dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.operators import activity as act
from geolens.sources import tables

# Relative standard deviation of the approximate distinct-user counter.
APPROX_RSD = 0.02


def _zoned(spark: SparkSession, data_dir: str, reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    zones = tables.zones(spark, data_dir)
    return act.zoned_events(tables.events(spark, data_dir), zones, reuse), zones


def zoned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    z, _ = _zoned(spark, data_dir)
    return z.select("user_id", "event_type", "zone_id", "ts")


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    z, _ = _zoned(spark, data_dir, reuse=True)
    return act.registrations(z)


def _period(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    z, _ = _zoned(spark, data_dir, reuse=True)
    out = act.period_counts(z, act.registrations(z), period)
    return out.select(period, "zone_id", "messages", "reactions", "subscriptions", F.col("registrations").cast("bigint"))


def zone_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _period(spark, data_dir, "week")


def zone_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _period(spark, data_dir, "month")


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly messages, reactions, subscriptions and new users per zone."""
    z, _ = _zoned(spark, data_dir, reuse=True)
    return act.zone_mart(z, act.registrations(z))


def zone_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    z, _ = _zoned(spark, data_dir, reuse=True)
    return act.zone_daily_activity(z)


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    z, _ = _zoned(spark, data_dir, reuse=True)
    return act.zone_active_users(z)


def zone_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    z, _ = _zoned(spark, data_dir, reuse=True)
    return act.zone_active_users(z, approx_rsd=APPROX_RSD)


def zone_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.zone_week_over_week(zone_weekly_counts(spark, data_dir))


def zone_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.zone_local_hour_profile(tables.events(spark, data_dir), tables.zones(spark, data_dir))


def timezone_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    z, zones = _zoned(spark, data_dir, reuse=True)
    return act.timezone_weekly_rollup(z, zones)


def registration_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users of each week and city still active in the weeks after."""
    z, _ = _zoned(spark, data_dir, reuse=True)
    return act.registration_retention(z, act.registrations(z))
