"""The text city file reader, the mart entry points and the generic top-1."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from geolens.functions.ordering import top1_per_key
from geolens.plans import marts
from geolens.session import checkpoint_dir
from geolens.sources.zones import parse_zones, quarantined_zones, read_zones_csv

# A made-up city file in the lookup's text format: ';'-separated, header,
# one decimal comma and one leading blank.
CITY_FILE = """id;city;lat;lng;timezone
1;Alpha ;-33.8650;151.2094;Australia/Sydney
2;Béta; -37.8136;144.9631;Australia/Melbourne
3;Gamma;-27.4678;153,0281;Australia/Brisbane
"""


def _city_file(spark) -> str:
    folder = f"{checkpoint_dir(spark)}/cities-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    path = f"{folder}/cities.csv"
    with open(path.replace("file:", ""), "w", encoding="utf-8") as f:
        f.write(CITY_FILE)
    return path


def test_city_file_is_read_as_text_and_quarantined(spark):
    raw = read_zones_csv(spark, _city_file(spark))
    assert [f.dataType.simpleString() for f in raw.schema.fields] == ["string"] * 5
    valid = {r.zone_id: (r.city, r.lat) for r in parse_zones(raw).collect()}
    assert valid == {1: ("Alpha ", -33.865), 2: ("Béta", -37.8136)}
    assert [r.id for r in quarantined_zones(raw).collect()] == ["3"]


def test_mart_entry_point_writes_and_replaces(spark, data_dir):
    zones = _city_file(spark)
    events = f"{data_dir('sf0.001')}/geo_events.parquet"
    out = f"{checkpoint_dir(spark)}/user-mart-{uuid.uuid4().hex[:8]}"
    first = marts.run_mart(spark, "user", zones, events, out)
    second = marts.run_mart(spark, "user", zones, events, out)
    assert first == second > 0
    assert spark.read.parquet(out).count() == first
    friend = marts.run_mart(spark, "friend", zones, events, out + "-friend", dt.datetime(2024, 2, 1))
    assert friend >= 0


def test_top1_per_key_with_and_without_ties(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w")], "k string, v int, p string")
    one = top1_per_key(df, ["k"], [F.col("v"), F.col("p")])
    assert sorted((r.k, r.p) for r in one.collect()) == [("a", "x"), ("b", "w")]
    tied = top1_per_key(df, ["k"], [F.col("v")], ties=True)
    assert sorted((r.k, r.p) for r in tied.collect()) == [("a", "x"), ("a", "y"), ("b", "w")]
