"""Joins that split hot keys give the pairs of plain joins, in bounded parts."""

from __future__ import annotations

from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from geolens.operators import skew
from geolens.operators import social as so
from geolens.sources import tables


def test_hot_keys_are_found_and_sized(spark, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_ROWS", 10)
    df = spark.createDataFrame([(1, i) for i in range(25)] + [(2, 0)], "k int, v int")
    assert [tuple(r) for r in skew.parts_per_key(df, ["k"], "parts").collect()] == [(1, 3)]


def test_no_join_key_holds_more_than_its_share_of_pairs(spark, monkeypatch):
    """A key with 2,000 rows on each side is cut into blocks of about 100 x 100."""
    monkeypatch.setattr(skew, "BLOCK_ROWS", 100)
    left = spark.range(2000).select(F.lit(1).alias("k"), F.col("id").alias("a"))
    right = spark.range(2000).select(F.lit(1).alias("k"), F.col("id").alias("b"))
    hot = skew.parts_per_key(left, ["k"], "_left_parts").join(skew.parts_per_key(right, ["k"], "_right_parts"), ["k"], "full")
    for side, own, other, by in ((left, "_left", "_right", "a"), (right, "_right", "_left", "b")):
        blocks = skew._dealt(side, hot, ["k"], own, other, by).groupBy("_left", "_right").count().collect()
        assert len(blocks) == 400 and max(r["count"] for r in blocks) < 150
    pairs = skew.block_join(left, right, ["k"], "a", "b")
    assert pairs.columns == ["k", "a", "b"]
    assert pairs.count() == pairs.distinct().count() == 4_000_000


def test_split_pairs_equal_plain_pairs(spark, data_dir, monkeypatch):
    d = data_dir("sf0.01")
    ev = tables.events(spark, d)
    subs, contacts = so.subscriptions(ev), so.contact_edges(ev)
    positions = so.latest_position(ev, tables.zones(spark, d))
    plain = [spark_rows(so.co_subscribers(subs)), spark_rows(so.never_messaged(subs, contacts)),
             spark_rows(so.friend_candidates(subs, positions, contacts))]
    # Split every key with more than 5 rows across tasks.
    monkeypatch.setattr(skew, "BLOCK_ROWS", 5)
    assert skew.parts_per_key(subs, ["channel_id"], "parts").count() > 0
    split = [so.co_subscribers(subs), so.never_messaged(subs, contacts), so.friend_candidates(subs, positions, contacts)]
    for got, want in zip(split, plain):
        assert_same_rows(spark_rows(got), want)


def test_users_with_long_lists_pair_like_all_others(spark, monkeypatch):
    """Users 1 to 9 share channels 7 and 8, 1 and 2 also 9; 1 has messaged 3, 4 and 5."""
    rows = [(u, c) for u in range(1, 10) for c in (7, 8)] + [(1, 9), (2, 9)]
    subs = spark.createDataFrame(rows, "user_id bigint, channel_id bigint")
    contacts = spark.createDataFrame([(1, 3), (1, 4), (1, 5)], "user_lo bigint, user_hi bigint")
    positions = subs.select("user_id").distinct().selectExpr("user_id", "10D lat", "user_id / 1000 lon", "1 zone_id")
    pairs = {(a, b) for a in range(1, 10) for b in range(1, 10) if a != b}
    apart = {p for p in pairs if not (1 in p and {3, 4, 5} & set(p))}
    for most in (1_000, 2, 1):  # no list too long, then those of users 1 and 2, then all
        monkeypatch.setattr(so, "MAX_LISTED", most)
        assert sorted(map(tuple, so.co_subscribers(subs).collect())) == sorted(pairs)
        assert sorted(map(tuple, so.never_messaged(subs, contacts).collect())) == sorted(apart)
        found = so.friend_candidates(subs, positions, contacts).select("user_left", "user_right", "shared_channels").collect()
        assert sorted(map(tuple, found)) == sorted((a, b, 3 if a + b == 3 else 2) for a, b in apart)


def test_rows_paired_by_one_task_do_not_grow_with_the_table(spark, monkeypatch):
    """Twelve channels of ten users each, with room for ten rows in a task."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    subs = spark.range(120).selectExpr("id user_id", "id % 12 channel_id")
    positions = subs.selectExpr("user_id", "10D lat", "20D lon", "1 zone_id")
    contacts = spark.createDataFrame([], "user_lo bigint, user_hi bigint")
    for found in (so.co_subscribers(subs), so.friend_candidates(subs, positions, contacts)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression" in plan and ", 12" in plan.split("RepartitionByExpression", 1)[1].splitlines()[0]
        assert found.count() == 12 * 10 * 9
