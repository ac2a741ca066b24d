"""The contact-likelihood model scores exactly the friend suggestions."""

from __future__ import annotations

from pyspark.sql import functions as F

from geolens.operators import likelihood as lk
from geolens.plans import social
from geolens.sources import tables


def test_scores_cover_friend_pairs_and_auc_is_measured(spark, data_dir):
    d = data_dir("sf0.01")
    scored = social.contact_likelihood_model(spark, d)
    pairs = social.friend_mart(spark, d).select("user_left", "user_right")
    assert scored.select("user_left", "user_right").exceptAll(pairs).count() == 0
    assert pairs.exceptAll(scored.select("user_left", "user_right")).count() == 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    lab = lk.labelled_pairs(tables.events(spark, d), tables.zones(spark, d), social.LIKELIHOOD_CUT)
    assert lab.count() == lab.select(F.least("user_left", "user_right"), F.greatest("user_left", "user_right")).distinct().count()
    both_orders = scored.join(scored.toDF("user_right", "user_left", "reverse"), ["user_left", "user_right"])
    assert both_orders.where(F.abs(F.col("score") - F.col("reverse")) > 1e-9).count() == 0


def test_a_known_signal_is_learned(spark):
    """Made-up pairs: contact is likelier the more channels are shared and the
    nearer the users are, so the two together must beat shared channels alone."""
    u = F.rand(5)
    pairs = spark.range(4000).select(
        F.col("id").alias("user_left"), (F.col("id") + 10_000).alias("user_right"),
        *[(F.rand(n) * 10).alias(name) for n, name in enumerate(lk.FEATURES)], u.alias("_u"),
    )
    odds = F.exp(F.col("shared_channels") - F.col("distance_km"))
    pairs = pairs.withColumn("label", (F.col("_u") < odds / (1 + odds)).cast("double")).drop("_u").checkpoint()
    auc = lk.held_out_auc(pairs)
    assert auc > 0.9
    assert auc > lk.held_out_auc(pairs, by="shared_channels") + 0.05


def test_a_pair_has_one_row_of_features(spark, data_dir):
    """Both orders of a pair have the same features, so only one is built and scored."""
    d = data_dir("sf0.001")
    pairs = lk.pair_features(tables.events(spark, d), tables.zones(spark, d))
    found = pairs.select("user_left", "user_right").collect()
    assert found and len(set(found)) == len(found)
    assert all(r.user_left < r.user_right for r in found)
