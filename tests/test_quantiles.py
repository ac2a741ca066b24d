"""Distance quantiles per zone are actual distances within 1% of the exact ranks."""

from __future__ import annotations

import bisect

from conftest import duckdb_rows

from geolens.plans import location
from geolens.plans.oracle import job_sql


def test_quantiles_within_rank_bounds(spark, data_dir):
    d = data_dir("sf0.01")
    got = {r.zone_id: r for r in location.zone_distance_quantiles(spark, d).collect()}
    dist = {}
    for zone_id, km in duckdb_rows(d, job_sql("nearest_zone").replace("SELECT * FROM (", "SELECT zone_id, distance_km FROM (", 1)):
        if zone_id is not None:
            dist.setdefault(zone_id, []).append(km)
    assert set(got) == set(dist)
    for zone_id, values in dist.items():
        values.sort()
        n = len(values)
        row = got[zone_id]
        assert row.messages == n
        for est, q in ((row.median_km, 0.5), (row.p90_km, 0.9)):
            lo = bisect.bisect_left(values, est - 1e-9)
            hi = bisect.bisect_right(values, est + 1e-9)
            assert hi > lo, "estimate is not one of the zone's distances"
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1
