"""Nearest zones against distances to all zones, for lookups of very different size."""

from __future__ import annotations

import numpy as np
import pytest

from geolens.operators import geocode
from geolens.session import work_path

RADIUS = 6371.0


def distances(lat, lon, zones):
    """Haversine distance in km from each position to each zone."""
    p, q, zp, zq = np.radians(lat)[:, None], np.radians(lon)[:, None], np.radians(zones[:, 0]), np.radians(zones[:, 1])
    a = np.sin((zp - p) / 2) ** 2 + np.cos(p) * np.cos(zp) * np.sin((zq - q) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.sqrt(np.minimum(a, 1)))


def lookup(count):
    """Made-up zones: half of them all over the globe, half in a few crowded places."""
    random = np.random.default_rng(count)
    spread = np.c_[np.degrees(np.arcsin(random.uniform(-1, 1, count // 2))), random.uniform(-180, 180, count // 2)]
    places = np.r_[[[-37.8, 145.0], [-33.9, 151.2], [89.5, 10.0], [0.0, 179.9]], random.uniform(-60, 60, (46, 2))]
    places = places[random.integers(0, len(places), count - count // 2)]
    return np.r_[spread, places + random.normal(0, 0.4, places.shape).clip(-0.5, 0.5)]


def positions(zones):
    random = np.random.default_rng(1)
    near = zones[random.integers(0, len(zones), 300)] + random.normal(0, 0.3, (300, 2))
    # Edges of cells, the poles, the date line, and positions beyond the usual range.
    odd = [[-90, 0], [90, 0], [0, 180], [0, -180], [-35, 145], [5, 5], [90.2, 10], [-37, 505], [0, -180.3], [45, 365]]
    far = np.c_[random.uniform(-90, 90, 300), random.uniform(-180, 180, 300)]
    return np.r_[near, far, np.array(odd, float)]


def frames(spark, zones, points):
    z = spark.createDataFrame(
        [(k, f"city{k}", float(a), float(b), "UTC") for k, (a, b) in enumerate(zones)],
        "zone_id int, city string, lat double, lon double, timezone string",
    )
    p = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in enumerate(points)], "id int, lat double, lon double")
    return z, p


@pytest.mark.parametrize("count", [1, 38, 300, 60_000])
def test_nearest_of_all_zones(spark, count):
    zones = lookup(count)
    points = positions(zones)
    z, p = frames(spark, zones, points)
    km = distances(points[:, 0], points[:, 1], zones)
    found = sorted(geocode.nearest_zone(p, z).collect())
    assert [r.id for r in found] == list(range(len(points)))
    assert np.allclose([r.distance_km for r in found], km.min(axis=1), atol=1e-6)
    assert np.allclose(km[np.arange(len(points)), [r.zone_id for r in found]], km.min(axis=1), atol=1e-6)
    assert all(r.city == f"city{r.zone_id}" for r in found)


@pytest.mark.parametrize("count", [38, 300, 60_000])
def test_all_zones_at_the_least_distance(spark, count):
    zones = np.repeat(lookup(count // 2), 2, axis=0)  # each place holds two zones
    points = positions(zones)[::4]
    z, p = frames(spark, zones, points)
    km = distances(points[:, 0], points[:, 1], zones)
    found = {(r.id, r.zone_id) for r in geocode.nearest_zone_ties(p, z, tolerance_km=0.5).collect()}
    sure, maybe = (set(zip(*map(np.ndarray.tolist, np.nonzero(km <= km.min(axis=1)[:, None] + t)))) for t in (0.5 - 1e-6, 0.5 + 1e-6))
    assert sure <= found <= maybe
    lowest = {r.id: r.zone_id for r in geocode.nearest_zone(p, z).collect()}
    assert all(zone % 2 == 0 for zone in lowest.values())


def test_large_lookup_in_a_stream(spark):
    zones = lookup(60_000)
    z, p = frames(spark, zones, positions(zones))
    source, state, name = work_path(spark, "positions"), work_path(spark, "state"), "geocoded_stream"
    p.write.parquet(source)
    stream = geocode.nearest_zone(spark.readStream.schema(p.schema).parquet(source), z)
    stream.writeStream.format("memory").queryName(name).option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
    want = geocode.nearest_zone(p, z)
    assert sorted(spark.table(name).collect()) == sorted(want.collect())


def test_ties_of_a_small_lookup_go_to_the_lowest_id(spark):
    """Two zones at one place, one a hair's breadth away, and positions that are missing or not numbers."""
    zones = np.array([[0.0, 1.0], [0.0, -1.0], [0.0, -1.0], [0.0, -1.0 - 1e-9]])
    z, p = frames(spark, zones, np.array([[0.0, 0.0], [0.0, -2.0], [0.0, 2.0], [np.nan, 0.0]]))
    p = p.unionByName(spark.sql("SELECT 4 AS id, CAST(NULL AS DOUBLE) AS lat, 1.0D AS lon"))
    assert [r.zone_id for r in sorted(geocode.nearest_zone(p, z).collect())] == [0, 3, 0, 0, None]


def test_zones_are_ranked_once_for_each_position(spark):
    """Every use of the ranks is the same expression, condition included, so Spark computes them once."""
    z, p = frames(spark, lookup(38), np.array([[0.0, 0.0]]))
    plan = geocode.nearest_zone(p, z)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") == plan.count("THEN sort_array(") > 0
