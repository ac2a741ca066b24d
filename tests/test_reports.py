"""Reports and travel summaries against results worked out by hand.

All events, visits and cities are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from geolens import cli
from geolens.operators import activity, quality, trajectory
from geolens.schemas import RAW_EVENTS
from geolens.session import checkpoint_dir
from geolens.sources.events import canonical_events

DAY = dt.date(2024, 1, 10)
NOON = dt.datetime(2024, 1, 10, 12)
VISITS = "user_id long, visit_no int, zone_id int, first_date date, active_dates long"


def log(spark, rows):
    """Rows as (event_type, payload, lat, lon, landing date)."""
    names = RAW_EVENTS["event"].dataType.names
    return spark.createDataFrame([({n: p.get(n) for n in names}, *rest) for p, *rest in rows], RAW_EVENTS)


def direct(mid, sender, ts, text="hi"):
    return {"message_id": mid, "message_from": sender, "message_to": 9, "message_ts": ts, "message": text}


def test_quality_report_counts_repeats_and_gaps(spark):
    zero = direct(1, 1, NOON)
    raw = log(spark, [
        (zero, "message", 0.0, 5.0, DAY),
        (zero, "message", -0.0, 5.0, DAY),  # the same position
        (zero, "message", 0.0, 5.0, DAY + dt.timedelta(1)),  # landed again: late, no repeat within its date
        (direct(1, 1, NOON + dt.timedelta(microseconds=1)), "message", 0.0, 5.0, DAY),
        (direct(2, None, NOON), "message", None, 5.0, DAY),
        ({"message_id": 2, "message_to": 9, "message_channel_to": None, "message_from": 3}, "message", 1.0, 5.0, DAY),
        ({"message_id": 2, "message_to": None, "message_channel_to": 9, "message_from": 3}, "message", 1.0, 5.0, DAY),
        (direct(3, 1, None), None, 1.0, None, DAY),
    ])
    report = quality.event_quality_report(raw)
    assert [tuple(r) for r in report.orderBy("date").collect()] == [
        (DAY, 7, 1, 0, 1, 2, 1, 2),
        (DAY + dt.timedelta(1), 1, 0, 1, 0, 0, 0, 0),
    ]
    plan = report._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("event#" in line for line in exchanges)
    assert "SortAggregate" not in plan


def test_late_arrivals_and_lifecycle(spark):
    events = canonical_events(log(spark, [
        (direct(1, 1, NOON), "message", 1.0, 5.0, DAY),
        (direct(2, 1, NOON - dt.timedelta(2)), "message", 1.0, 5.0, DAY),
        (direct(3, 1, NOON - dt.timedelta(2)), "message", 1.0, 5.0, DAY),
        ({"reaction_from": 1, "datetime": NOON + dt.timedelta(hours=1)}, "reaction", None, None, DAY),
    ]))
    assert [tuple(r) for r in quality.late_arrivals(events).collect()] == [(DAY, 2, 2)]
    (life,) = quality.user_lifecycle(events).collect()
    assert (life.first_ts, life.first_type) == (NOON - dt.timedelta(2), "message")
    assert (life.last_ts, life.last_type) == (NOON + dt.timedelta(hours=1), "reaction")
    assert (life.events, life.active_dates) == (4, 2)


def test_week_over_week_needs_the_week_directly_before(spark):
    monday = dt.date(2024, 1, 1)
    weeks = [(1, monday, 10), (1, monday + dt.timedelta(7), 4), (1, monday + dt.timedelta(21), 6), (None, monday, 3)]
    out = activity.zone_week_over_week(spark.createDataFrame(weeks, "zone_id int, week date, messages long"))
    assert [tuple(r)[2:] for r in out.orderBy("week").collect()] == [(10, 0, 10), (4, 10, -6), (6, 0, 6)]


def test_moves_between_homes_and_travelled_distance(spark):
    stays = [(1, 1, 1, 30), (1, 2, 2, 3), (1, 3, 1, 28), (1, 4, 2, 40), (2, 1, 1, 50)]
    visits = spark.createDataFrame([(u, n, z, DAY + dt.timedelta(100 * n), days) for u, n, z, days in stays], VISITS)
    moves = trajectory.home_city_moves(visits).collect()
    # The short trip to zone 2 is no home, and coming back to zone 1 is no move.
    assert [(r.user_id, r.from_zone_id, r.to_zone_id, r.to_visit_no) for r in moves] == [(1, 1, 2, 4)]
    zones = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 90.0)], "zone_id int, lat double, lon double")
    travel = {r.user_id: (r.legs, r.travel_km) for r in trajectory.user_travel_km(visits, zones).collect()}
    quarter = 6371 * 3.141592653589793 / 2
    assert travel == {1: (3, pytest.approx(3 * quarter)), 2: (0, 0.0)}


def test_command_line_settings_change_the_marts(spark):
    work = f"{checkpoint_dir(spark)}/cli-{uuid.uuid4().hex[:8]}"
    os.makedirs(work.replace("file:", ""))
    with open(f"{work}/cities.csv".replace("file:", ""), "w", encoding="utf-8") as f:
        f.write("id;city;lat;lng;timezone\n1;Alpha;-33.0;151.0;Australia/Sydney\n2;Beta;-20,5;140.0;Australia/Brisbane\n")

    def subscribed(user):
        return {"user": str(user), "subscription_channel": 7, "datetime": NOON}

    # Users 1 and 2 share a channel and are 11 km apart; neither wrote to the other.
    log(spark, [
        (direct(1, 1, NOON), "message", -33.0, 151.0, DAY), (direct(2, 2, NOON), "message", -33.1, 151.0, DAY),
        (direct(3, 1, NOON + dt.timedelta(1)), "message", -33.0, 151.0, DAY),
        (subscribed(1), "subscription", None, None, DAY), (subscribed(2), "subscription", None, None, DAY),
    ]).write.parquet(f"{work}/events")

    def mart(job, name, *options):
        assert cli.main([job, f"{work}/cities.csv", f"{work}/events", f"{work}/{name}", *options]) == 0
        return spark.read.parquet(f"{work}/{name}").collect()

    stamp = ["--as-of", "2024-02-01T00:00:00"]
    assert len(mart("friend", "far", *stamp, "--rejected-zones", f"{work}/rejected")) > 0
    assert mart("friend", "near", *stamp, "--radius-km", "1") == []
    assert [r.id for r in spark.read.parquet(f"{work}/rejected").collect()] == ["2"]
    assert {r.user_id: r.home_city for r in mart("user", "long")} == {1: None, 2: None}
    assert {r.user_id: r.home_city for r in mart("user", "short", "--long-stay-dates", "2")} == {1: "Alpha", 2: None}
