"""Hand-built inputs for the rules that the generated tables rarely hit.

All rows here are made up for the tests: a few users, cities and messages
placed to exercise ties, visits, home cities and friend suggestions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from geolens.functions.calendar import local_time, week_start, month_start
from geolens.functions.geo import haversine_km
from geolens.operators import activity as act
from geolens.operators import geocode
from geolens.operators import social as so
from geolens.operators import trajectory as tr
from geolens.schemas import RAW_EVENTS
from geolens.sources.events import canonical_events, rejected_events
from geolens.sources.zones import parse_zones, quarantined_zones

T0 = dt.datetime(2024, 1, 1)


def zones_df(spark, rows):
    return parse_zones(spark.createDataFrame(rows, "id string, city string, lat string, lng string, timezone string"))


def raw(spark, rows):
    """Rows as (event_type, payload dict, lat, lon, date)."""
    fields = [f.name for f in RAW_EVENTS["event"].dataType.fields]
    data = [({k: p.get(k) for k in fields}, t, la, lo, d or dt.date(2024, 1, 1)) for t, p, la, lo, d in rows]
    return spark.createDataFrame(data, RAW_EVENTS)


def msg(mid, user, ts, lat, lon, to=None, channel=None):
    p = {"message_id": mid, "message_from": user, "message_to": to, "message_channel_to": channel}
    p["datetime" if channel is not None else "message_ts"] = ts
    return ("message", p, lat, lon, ts.date())


def test_haversine_known_distances(spark):
    cases = [
        ((-33.865, 151.2094, -37.8136, 144.9631), 713.705),
        ((-32.9167, 151.75, -32.7167, 151.55), 29.050),
        ((-27.4678, 153.0281, -27.6167, 152.7667), 30.632),
        ((0.0, 179.9, 0.0, -179.9), 22.239),
        ((0.0, 0.0, 0.0, 180.0), 20015.087),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    for g, (_, want) in zip(got, cases):
        assert g == pytest.approx(want, abs=1e-3)
    nulls = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_local_time_and_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 6, 15, 30),), (dt.datetime(2024, 4, 6, 16, 30),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(local_time("ts", "Australia/Sydney")).collect()]
    assert got == [dt.datetime(2024, 4, 7, 2, 30)] * 2
    one = spark.createDataFrame([(dt.datetime(2024, 2, 1, 10),)], "ts timestamp_ntz")
    r = one.select(week_start("ts"), month_start("ts")).first()
    assert (r[0], r[1]) == (dt.date(2024, 1, 29), dt.date(2024, 2, 1))


def test_zone_parsing_quarantines_bad_coordinates(spark):
    rows = [
        ("1", "Alpha ", "-33.5", "151.0", "Australia/Sydney"),
        ("2", "Béta", " -34.0", "150.0", "Australia/Sydney"),
        ("3", "Gamma", "-35.0", "149,5", "Australia/Sydney"),
        ("4", "Delta", "abc", "149.0", "Australia/Sydney"),
    ]
    raw_z = spark.createDataFrame(rows, "id string, city string, lat string, lng string, timezone string")
    valid = {r.zone_id: r for r in parse_zones(raw_z).collect()}
    assert set(valid) == {1, 2}
    assert valid[1].city == "Alpha " and valid[2].lat == -34.0
    assert sorted(r.id for r in quarantined_zones(raw_z).collect()) == ["3", "4"]


def _lookup(spark):
    return zones_df(spark, [("1", "West", "0", "-1", "UTC"), ("2", "East", "0", "1", "UTC")])


def test_nearest_zone_ties_and_nulls(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, None), (3, 0.0, 0.9), (3, 0.0, 0.9)], "id int, lat double, lon double")
    got = sorted((r.id, r.zone_id) for r in geocode.nearest_zone(pts, _lookup(spark)).collect())
    assert got == [(1, 1), (2, None), (3, 2), (3, 2)]
    ties = sorted((r.id, r.zone_id) for r in geocode.nearest_zone_ties(pts, _lookup(spark)).collect() if r.id == 1)
    assert ties == [(1, 1), (1, 2)]
    assert {r.zone_id for r in geocode.nearest_zone(pts, _lookup(spark).limit(0)).collect()} == {None}


def test_city_names_with_quotes_survive_the_index(spark):
    # Made-up city names with a quote, a backslash and an accent.
    z = zones_df(spark, [("1", "O'Brien\\Town", "-30", "150", "Australia/Sydney"), ("2", "Méra", "-20", "140", "UTC")])
    pts = spark.createDataFrame([(1, -30.1, 150.1), (2, -20.0, 140.2)], "id int, lat double, lon double")
    got = sorted((r.id, r.city, r.timezone) for r in geocode.nearest_zone(pts, z, with_timezone=True).collect())
    assert got == [(1, "O'Brien\\Town", "Australia/Sydney"), (2, "Méra", "UTC")]


def test_canonical_rules_and_quarantine(spark):
    rows = [
        ("message", {"message_id": 1, "message_from": 7, "message_channel_to": 5, "datetime": T0, "message_ts": T0 - dt.timedelta(hours=1)}, 0.0, 0.0, None),
        ("message", {"message_id": 2, "message_from": 7, "message_to": 8, "datetime": T0}, 0.0, 0.0, None),
        ("subscription", {"user": " \t42 ", "subscription_channel": 9, "datetime": T0}, None, None, None),
        ("subscription", {"user": "id:42", "subscription_channel": 9, "datetime": T0}, None, None, None),
        ("Message", {"message_id": 3, "message_from": 7, "message_ts": T0}, 0.0, 0.0, None),
        (None, {"message_id": 4}, None, None, None),
    ]
    r = raw(spark, rows)
    ev = {(e.event_type, e.message_id, e.user_id): e for e in canonical_events(r).collect()}
    assert ev[("message", 1, 7)].ts == T0 and ev[("message", 1, 7)].channel_id == 5
    assert ev[("message", 2, 7)].ts is None
    users = sorted([e.user_id for e in canonical_events(r).collect() if e.event_type == "subscription"], key=str)
    assert users == sorted([42, None], key=str)
    reasons = sorted(x.reason for x in rejected_events(r).collect())
    assert reasons == ["no_time", "no_user", "unknown_type", "unknown_type"]


def _located(spark, rows, zones):
    return tr.located_messages(canonical_events(raw(spark, rows)), zones)


def _zones_ab(spark):
    return zones_df(spark, [("1", "A", "-30", "150", "UTC"), ("2", "B", "-20", "140", "UTC")])


def _visit_rows(days, zone_coords, start=0, user=1):
    out = []
    for i, d in enumerate(days):
        lat, lon = zone_coords
        out.append(msg(1000 * user + start + i, user, T0 + dt.timedelta(days=d, hours=1), lat, lon, to=99))
    return out


A, B = (-30.0, 150.0), (-20.0, 140.0)


def test_visits_returns_and_same_day_changes(spark):
    z = _zones_ab(spark)
    rows = _visit_rows([0], A) + _visit_rows([1], A, 10) + _visit_rows([2], B, 20) + _visit_rows([3], A, 30)
    th = tr.travel_history(tr.visits(tr.user_city_days(_located(spark, rows, z)))).first()
    assert (th.travel_count, th.travel_array) == (3, ["A", "B", "A"])
    same_day = [msg(1, 2, T0 + dt.timedelta(hours=1), *A), msg(2, 2, T0 + dt.timedelta(hours=2), *B), msg(3, 2, T0 + dt.timedelta(hours=3), *A)]
    th2 = tr.travel_history(tr.visits(tr.user_city_days(_located(spark, same_day, z)))).first()
    assert th2.travel_array == ["A", "B"]


@pytest.mark.parametrize(
    "layout, home",
    [
        ([(A, range(27))], None),
        ([(A, range(0, 56, 2))], "A"),
        ([(A, [0, 60])], None),
        ([(A, range(14)), (B, [14]), (A, range(15, 29))], None),
        ([(A, range(40)), (B, range(40, 68))], "B"),
    ],
)
def test_home_city_is_latest_long_stay(spark, layout, home):
    rows, k = [], 0
    for coords, days in layout:
        rows += _visit_rows(list(days), coords, start=k)
        k += 100
    h = tr.home_city(tr.visits(tr.user_city_days(_located(spark, rows, _zones_ab(spark))))).collect()
    assert (h[0].home_city if h else None) == home


def test_current_city_tie_goes_to_higher_message_id(spark):
    rows = [msg(5, 1, T0, *A), msg(6, 1, T0, *B)]
    cur = tr.current_city(_located(spark, rows, _zones_ab(spark))).first()
    assert cur.act_city == "B"


def test_registrations_and_inherited_zones(spark):
    z = _zones_ab(spark)
    rows = [
        msg(1, 1, T0, *A),
        ("reaction", {"reaction_from": 1, "datetime": T0 + dt.timedelta(hours=1)}, None, None, None),
        msg(2, 1, T0 + dt.timedelta(hours=2), *B),
        ("reaction", {"reaction_from": 2, "datetime": T0}, None, None, None),
        msg(3, 2, T0 + dt.timedelta(hours=1), *A),
        msg(4, 3, T0, *A),
        ("reaction", {"reaction_from": 3, "datetime": T0}, None, None, None),
    ]
    zoned = act.zoned_events(canonical_events(raw(spark, rows)), z)
    reaction_zone = {r.user_id: r.zone_id for r in zoned.collect() if r.event_type == "reaction"}
    assert reaction_zone == {1: 2, 2: 1, 3: 1}
    regs = sorted(r.user_id for r in act.registrations(zoned).collect())
    assert regs == [1, 3]


def test_zone_mart_repeats_straddling_week(spark):
    z = _zones_ab(spark)
    rows = [msg(1, 1, dt.datetime(2024, 1, 31, 10), *A), msg(2, 1, dt.datetime(2024, 2, 1, 10), *A)]
    zoned = act.zoned_events(canonical_events(raw(spark, rows)), z)
    mart = act.zone_mart(zoned, act.registrations(zoned)).collect()
    assert len(mart) == 2
    assert all(r.week_message == 2 and r.month_message == 1 for r in mart)


def _friend_rows(pos1, pos2, extra=()):
    rows = [
        ("subscription", {"user": "1", "subscription_channel": 10, "datetime": T0}, None, None, None),
        ("subscription", {"user": "2", "subscription_channel": 10, "datetime": T0}, None, None, None),
        ("subscription", {"user": "1", "subscription_channel": 11, "datetime": T0}, None, None, None),
        ("subscription", {"user": "2", "subscription_channel": 11, "datetime": T0}, None, None, None),
        msg(1, 1, T0, *pos1, to=50),
        msg(2, 2, T0, *pos2, to=51),
    ]
    return rows + list(extra)


def _pairs(spark, rows, radius=30.0):
    ev = canonical_events(raw(spark, rows))
    z = zones_df(spark, [("1", "N", "-32.9167", "151.75", "UTC"), ("2", "M", "-32.7167", "151.55", "UTC"),
                         ("3", "Br", "-27.4678", "153.0281", "UTC"), ("4", "Ip", "-27.6167", "152.7667", "UTC")])
    c = so.friend_candidates(so.subscriptions(ev), so.latest_position(ev, z), so.contact_edges(ev), radius)
    return sorted((r.user_left, r.user_right, r.shared_channels, r.zone_id) for r in c.collect())


def test_friend_pairs_both_orders_once(spark):
    near = (-32.9167, 151.75)
    assert _pairs(spark, _friend_rows(near, (-32.92, 151.76))) == [(1, 2, 2, 1), (2, 1, 2, 1)]


def test_friend_pairs_excluded_by_contact_even_without_position(spark):
    near = (-32.9167, 151.75)
    contact = [msg(9, 2, T0, None, None, to=1)]
    assert _pairs(spark, _friend_rows(near, (-32.92, 151.76), contact)) == []


def test_friend_pairs_across_cities_and_radius(spark):
    assert _pairs(spark, _friend_rows((-32.9167, 151.75), (-32.7167, 151.55))) == [(1, 2, 2, None), (2, 1, 2, None)]
    assert _pairs(spark, _friend_rows((-32.9167, 151.75), (-32.7167, 151.55)), radius=1.0) == []
    assert _pairs(spark, _friend_rows((-27.4678, 153.0281), (-27.6167, 152.7667))) == []


def test_friend_pairs_need_direct_message_position(spark):
    rows = _friend_rows((-32.9167, 151.75), (-32.92, 151.76))
    rows[-1] = msg(2, 2, T0, -32.92, 151.76, channel=77)
    assert _pairs(spark, rows) == []
