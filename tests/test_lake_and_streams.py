"""Lake writes, merging of deliveries, sampling, components and stream restarts."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from geolens.operators.graph import connected_components
from geolens.plans import lake as lake_jobs
from geolens.plans import location
from geolens.session import work_path
from geolens.sources import lake, tables
from geolens.sources.events import flatten_raw


def test_merge_is_idempotent_and_counts_identities(spark, data_dir):
    d = data_dir("sf0.001")
    hist, upd = tables.raw_events(spark, d), tables.raw_events(spark, d, tables.UPDATE)
    once = lake.merge_update(hist, upd)
    twice = lake.merge_update(once, upd)
    assert_same_rows(spark_rows(flatten_raw(once)), spark_rows(flatten_raw(twice)))
    both = hist.unionByName(upd)
    ids = both.where(F.col("event.message_id").isNotNull()).select("event.message_id").distinct().count()
    rest = both.where(F.col("event.message_id").isNull()).select("event", "event_type", "lat", "lon").distinct().count()
    assert once.count() == ids + rest


def test_dedup_copies_sum_to_input(spark, data_dir):
    raw = tables.raw_events(spark, data_dir("sf0.001"))
    d = lake.dedup_events(raw)
    assert d.agg(F.sum("copies")).first()[0] == raw.count()


def test_partition_rewrite_replaces_only_that_date(spark, data_dir):
    d = data_dir("sf0.001")
    rows = lake_jobs.lake_rows(tables.raw_events(spark, d), tables.zones(spark, d))
    out = work_path(spark, "lake-test")
    lake.write_partitions(rows, out, ["date", "event_type"])
    day = rows.select(F.min("date")).first()[0]
    before = spark.read.parquet(out).count()
    one_day = rows.where(F.col("date") == day)
    lake.write_partitions(one_day, out, ["date", "event_type"])
    assert spark.read.parquet(out).count() == before
    assert spark.read.parquet(out).where(F.col("date") == day).count() == one_day.count()


def test_sample_is_reproducible_and_near_fraction(spark, data_dir):
    raw = tables.raw_events(spark, data_dir("sf0.01"))
    a = lake.sample_events(raw, 0.1, 7)
    b = lake.sample_events(raw.repartition(5), 0.1, 7)
    assert_same_rows(spark_rows(a), spark_rows(b))
    n, k = raw.count(), a.count()
    assert abs(k - n * 0.1) <= 5 * (n * 0.1 * 0.9) ** 0.5 + raw.count() - raw.distinct().count()
    assert lake.sample_events(raw, 0.1, 8).exceptAll(a).count() > 0


def test_components_match_brute_force(spark, data_dir):
    from geolens.operators.social import contact_edges

    edges = contact_edges(tables.events(spark, data_dir("sf0.01"))).where(F.col("user_lo") != F.col("user_hi"))
    pairs = [(r.user_lo, r.user_hi) for r in edges.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = [(x, min(group)) for group in members.values() for x in group]
    got = connected_components(edges, "user_lo", "user_hi")
    assert_same_rows(spark_rows(got), expected)


def test_approx_active_users_within_bounds(spark, data_dir):
    from geolens.plans import activity

    d = data_dir("sf0.01")
    exact = {(r.week, r.zone_id): r.active_users for r in activity.zone_active_users(spark, d).collect()}
    approx = {(r.week, r.zone_id): r.active_users for r in activity.zone_active_users_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    close = sum(1 for k, v in exact.items() if abs(approx[k] - v) <= max(1, 0.1 * v) if v >= 10 or abs(approx[k] - v) <= 1)
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= max(1, 0.25 * v) for k, v in exact.items())


def test_refresh_writes_three_marts_and_reruns_identically(spark, data_dir):
    import datetime as dt

    from geolens.plans import marts

    d = data_dir("sf0.001")
    out = work_path(spark, "refresh-test")
    z, ev = tables.zones(spark, d), tables.events(spark, d)
    first = {r.mart: r.rows for r in marts.refresh_marts(spark, z, ev, out, dt.datetime(2024, 2, 1)).collect()}
    snap = {m: spark_rows(spark.read.parquet(f"{out}/{m}")) for m in marts.MARTS}
    second = {r.mart: r.rows for r in marts.refresh_marts(spark, z, ev, out, dt.datetime(2024, 2, 1)).collect()}
    assert first == second and set(first) == {"user", "zone", "friend"}
    for m in marts.MARTS:
        assert_same_rows(spark_rows(spark.read.parquet(f"{out}/{m}")), snap[m])
    assert first["user"] == location.user_mart(spark, d).count()


def test_lake_layout_prunes_to_one_partition(spark, data_dir):
    d = data_dir("sf0.001")
    out = work_path(spark, "lake-prune")
    rows = lake_jobs.lake_rows(tables.raw_events(spark, d), tables.zones(spark, d))
    lake.write_partitions(rows, out, ["date", "event_type"])
    day = rows.select(F.min("date")).first()[0]
    sel = spark.read.parquet(out).where((F.col("date") == day) & (F.col("event_type") == "message"))
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_type" in plan.split("PartitionFilters")[1].split("]")[0]
    assert sel.count() == rows.where((F.col("date") == day) & (F.col("event_type") == "message")).count()


def test_refresh_after_update_matches_sql_over_the_merged_log(spark, data_dir):
    """The marts rebuilt after the merge have the sizes the plain SQL gives
    when run over the merged log that the job wrote."""
    import duckdb

    from geolens.plans.oracle import job_sql

    d = data_dir("sf0.01")
    path, _ = lake_jobs.merged_log(spark, d)
    got = {r.mart: r.rows for r in lake_jobs.refresh_after_update(spark, d).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    local = path.replace("file:", "")
    con.execute(
        "CREATE VIEW geo_events AS SELECT event, event_type, lat, lon, CAST(date AS DATE) AS date "
        f"FROM read_parquet('{local}/**/*.parquet', hive_partitioning = true)"
    )
    con.execute(f"CREATE VIEW geo_zones AS SELECT * FROM read_parquet('{d}/geo_zones.parquet')")
    want = dict(con.execute(job_sql("refresh_marts")).fetchall())
    assert got == want


def test_refresh_refuses_a_second_active_run(spark, data_dir, monkeypatch):
    import datetime as dt

    import pytest

    from geolens.plans import marts
    from geolens.sources import lock

    monkeypatch.setattr(lock, "RENEW_SECONDS", 0.3)

    d = data_dir("sf0.001")
    out = work_path(spark, "refresh-lock")
    with lock.active_run(spark, out), pytest.raises(RuntimeError, match="another refresh"):
        marts.refresh_marts(spark, tables.zones(spark, d), tables.events(spark, d), out, dt.datetime(2024, 2, 1))
    done = marts.refresh_marts(spark, tables.zones(spark, d), tables.events(spark, d), out, dt.datetime(2024, 2, 1))
    assert done.count() == 3


def test_utc_instant_round_trip_in_any_session_zone(spark):
    import datetime as dt

    from geolens.functions.calendar import utc_instant, utc_wall_clock

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 4, 7, 2, 30, 0, 123456),)], "ts timestamp_ntz")
        r = df.select(utc_wall_clock(utc_instant("ts")).alias("back"), F.unix_micros(utc_instant("ts")).alias("us")).first()
        assert r.back == dt.datetime(2024, 4, 7, 2, 30, 0, 123456)
        assert r.us == int((dt.datetime(2024, 4, 7, 2, 30, 0, 123456) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
