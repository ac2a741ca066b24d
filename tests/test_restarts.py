"""Writes, refreshes and streams that are stopped part way and started again."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from geolens.plans import activity
from geolens.plans import lake as lake_jobs
from geolens.plans import marts
from geolens.session import checkpoint_dir, work_path
from geolens.sources import lake, lock, tables

AS_OF = dt.datetime(2024, 2, 1)


class Stopped(Exception):
    """Stands for the end of the process."""


def _stop(*args, **kwargs):
    raise Stopped


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_stop_between_the_two_renames_is_mended_at_the_next_start(spark):
    out = work_path(spark, "gap")
    lake.write_replacing(spark.range(3), out)
    moved = lake.publish(spark, None, out)  # the first rename only
    assert moved and not lake.path_exists(spark, out)
    lake.restore(spark, out)
    assert spark.read.parquet(out).count() == 3


def test_failed_publish_puts_the_old_table_back(spark):
    out = work_path(spark, "put-back")
    lake.write_replacing(spark.range(3), out)
    with pytest.raises(Exception):
        lake.publish(spark, out + "-never-written", out)
    assert spark.read.parquet(out).count() == 3


def test_rewriting_a_landing_date_leaves_none_of_its_old_rows(spark, data_dir):
    d = data_dir("sf0.001")
    raw, zones = tables.raw_events(spark, d), tables.zones(spark, d)
    out = work_path(spark, "dates")
    lake_jobs.write_lake(raw, zones, out, out + "-bad")
    day = raw.where("event_type = 'reaction'").select(F.min("date")).first()[0]
    others = spark_rows(spark.read.parquet(out).where(F.col("date") != day))
    without = raw.where((F.col("date") == day) & (F.col("event_type") != "reaction"))
    lake_jobs.write_lake(without, zones, out, out + "-bad", [day])
    now = spark.read.parquet(out)
    assert now.where((F.col("date") == day) & (F.col("event_type") == "reaction")).count() == 0
    assert now.where(F.col("date") == day).count() == without.count() > 0
    assert_same_rows(spark_rows(now.where(F.col("date") != day)), others)
    # A date that lost all its rows disappears, from the quarantine too.
    lake_jobs.write_lake(raw.limit(0), zones, out, out + "-bad", [day])
    assert spark.read.parquet(out).where(F.col("date") == day).count() == 0


def test_stopped_refresh_starts_again_and_leaves_no_work_tables(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lock, "LAPSE_SECONDS", 1.0)
    d = data_dir("sf0.001")
    zones, events = tables.zones(spark, d), tables.events(spark, d)
    out = work_path(spark, "stopped-refresh")
    os.makedirs(_local(out) + "/_running")
    open(_local(out) + "/_running/1", "w").close()  # the claim of a killed run
    build = marts.build_mart
    monkeypatch.setattr(marts, "build_mart", lambda name, *rest: _stop() if name == "zone" else build(name, *rest))
    with pytest.raises(Stopped):
        marts.refresh_marts(spark, zones, events, out, AS_OF)
    monkeypatch.setattr(marts, "build_mart", build)
    done = marts.refresh_marts(spark, zones, events, out, AS_OF)
    assert {r.mart for r in done.collect()} == set(marts.MARTS)
    assert all(spark.read.parquet(f"{out}/{r.mart}").count() == r.rows for r in done.collect())
    assert not [n for n in os.listdir(_local(checkpoint_dir(spark))) if n.startswith("geolens-snapshot")]


def test_only_the_first_run_after_a_stop_waits(spark, monkeypatch):
    monkeypatch.setattr(lock, "LAPSE_SECONDS", 3.0)
    out = work_path(spark, "claims")
    os.makedirs(_local(out) + "/_running")
    open(_local(out) + "/_running/4", "w").close()  # the claim of a killed run
    waits = []
    for _ in range(3):
        start = time.monotonic()
        with lock.active_run(spark, out) as check:
            waits.append(time.monotonic() - start)
            check()
    assert waits[0] >= 3 and max(waits[1:]) < 2


def test_zoned_events_leave_no_files(spark, data_dir):
    before = set(os.listdir(_local(checkpoint_dir(spark))))
    for _ in range(2):
        assert activity.zoned_events(spark, data_dir("sf0.001")).count() > 0
    assert set(os.listdir(_local(checkpoint_dir(spark)))) == before


def test_every_mart_run_sets_unusable_zones_aside(spark, data_dir):
    d, out = data_dir("sf0.001"), work_path(spark, "one-mart")
    marts.run_mart(spark, "user", tables.table_path(d, tables.ZONES), tables.table_path(d, tables.EVENTS), out)
    assert_same_rows(spark_rows(spark.read.parquet(out + "_rejected_zones")), spark_rows(lake_jobs.rejected_zones(spark, d)))


def test_change_tables_turn_the_old_marts_into_the_new(spark, data_dir):
    from geolens.operators.changes import apply_changes

    out = work_path(spark, "changes")
    counts = {r.mart: r for r in lake_jobs.write_mart_changes(spark, data_dir("sf0.001"), out).collect()}
    assert set(counts) == set(marts.MARTS)
    for mart, keys in marts.KEYS.items():
        stamps = marts.RUN_STAMPS.get(mart, ())
        old, new = (spark.read.parquet(f"{out}/{state}/{mart}").drop(*stamps) for state in ("old", "new"))
        n = counts[mart]
        assert n.added + n.changed + n.unchanged == new.count()
        assert n.removed + n.changed + n.unchanged == old.count()
        got = apply_changes(old, spark.read.parquet(f"{out}/{mart}"), keys)
        assert_same_rows(spark_rows(got.select(*new.columns)), spark_rows(new))
