"""Physical plans: no all-pairs joins, no Python rows, pushdown at the scan."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from geolens.operators import geocode
from geolens.operators import social as so
from geolens.operators.geocode import nearest_zone
from geolens.plans import activity, lake, location, social
from geolens.schemas import RAW_EVENTS, RAW_ZONES
from geolens.session import work_path
from geolens.sources import tables
from geolens.sources.events import canonical_events, read_raw_events

JOBS = [
    location.user_mart,
    location.nearest_zone_job,
    location.zone_distances,
    activity.zone_mart,
    activity.timezone_weekly_rollup,
    social.friend_mart,
    social.never_messaged,
    social.channel_reach,
    lake.event_quality_report,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_all_pairs_joins_or_python(spark, data_dir, job):
    df = job(spark, data_dir("sf0.001"))
    df.collect()
    p = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p, bad


def test_geocoding_does_not_shuffle_a_well_split_log(spark, data_dir):
    d = data_dir("sf0.01")
    split = work_path(spark, "split-log")
    tables.raw_events(spark, d).repartition(16).write.parquet(split)
    ev = canonical_events(read_raw_events(spark, split))
    df = nearest_zone(ev.select("message_id", "lat", "lon"), tables.zones(spark, d))
    df.collect()
    assert "Exchange" not in plan_text(df)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = location.nearest_zone_job(spark, data_dir("sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(event_type" in p or "PushedFilters: [IsNotNull(event_type)" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "geo_events" in line][0]
    assert "message:string" not in scan and "subscription_channel" not in scan


def test_geocoding_is_compiled_by_the_jvm(spark, data_dir):
    """The JVM only interprets methods of more than 8,000 bytes, which is many times slower."""
    d = data_dir("sf0.01")
    df = nearest_zone(tables.events(spark, d).select("message_id", "lat", "lon"), tables.zones(spark, d), spread_input=False)
    code = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_pairs_are_shuffled_once(spark):
    """Leaving out contacts only shuffles the contacts, not the pairs again."""
    subs = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "user_id bigint, channel_id bigint")
    contacts = spark.createDataFrame([(1, 2)], "user_lo bigint, user_hi bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = [plan_text(df).count("Exchange hashpartitioning") for df in (so.co_subscribers(subs), so.never_messaged(subs, contacts))]
        assert shuffles[1] == shuffles[0] + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def small_tables(spark, folder: str) -> str:
    """A made-up log of a message, a reaction and a subscription, and a lookup of two cities."""
    at = dt.datetime(2023, 9, 1, 12)
    rows = [
        ((1, 10, 11, None, at, None, None, None, None, "hello"), "message", 1.0, 2.0, at.date()),
        ((None, None, None, None, None, at, 10, None, None, None), "reaction", None, None, at.date()),
        ((None, None, None, None, None, at, None, "10", 7, None), "subscription", None, None, at.date()),
    ]
    for name in (tables.EVENTS, tables.UPDATE):
        spark.createDataFrame(rows, RAW_EVENTS).write.parquet(tables.table_path(folder, name))
    zones = [("1", "A", "1.0", "2.0", "UTC"), ("2", "B", "50.0", "60.0", "UTC")]
    spark.createDataFrame(zones, RAW_ZONES).write.parquet(tables.table_path(folder, tables.ZONES))
    return folder


@pytest.mark.parametrize("job", [
    activity.zone_active_users,
    activity.zone_active_users_approx,
    activity.timezone_weekly_rollup,
    activity.zone_daily_activity,
    activity.registrations,
])
def test_reports_geocode_messages_once(spark, tmp_path, job):
    """Both branches, the messages and the users' latest cities, read the geocoded rows."""
    report = job(spark, small_tables(spark, str(tmp_path)))
    assert report.count() > 0 and "_nz" not in plan_text(report)


def test_merged_log_is_not_run_to_count_its_splits(spark, tmp_path, monkeypatch):
    def counted(df):
        raise AssertionError("this runs the merge once more")

    monkeypatch.setattr(geocode, "spread", counted)
    changes = lake.write_mart_changes(spark, small_tables(spark, str(tmp_path)), str(tmp_path / "out"))
    assert {(r.mart, r.added, r.removed, r.changed) for r in changes.collect()} == {(m, 0, 0, 0) for m in ("user", "zone", "friend")}


def test_pairs_are_not_shuffled_to_learn_time_zones(spark):
    """Users 1 and 2 live in city 1, user 3 beside it in city 2, all subscribed to one channel."""
    subs = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "user_id bigint, channel_id bigint")
    positions = spark.createDataFrame([(1, 10.0, 0.0, 1), (2, 10.0, 0.0, 1), (3, 10.0, 0.1, 2)], "user_id bigint, lat double, lon double, zone_id int")
    zones = spark.createDataFrame([(1, "Europe/Rome"), (2, "Asia/Tokyo")], "zone_id int, timezone string")
    contacts = spark.createDataFrame([], "user_lo bigint, user_hi bigint")
    found = so.friend_candidates_with_timezone(subs, positions, contacts, zones)
    rows = {(r.user_left, r.user_right): (r.zone_id, r.timezone) for r in found.collect()}
    rome, tokyo = "Europe/Rome", "Asia/Tokyo"
    assert found.count() == 6 and rows == {
        (1, 2): (1, rome), (2, 1): (1, rome), (1, 3): (None, rome), (2, 3): (None, rome), (3, 1): (None, tokyo), (3, 2): (None, tokyo)
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Joined last, by city: no join looks up the left user of the finished pairs.
    assert not re.search(r"Join LeftOuter, \(user_left", plan) and re.search(r"Join LeftOuter, \(own_zone", plan)
