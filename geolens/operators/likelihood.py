"""How likely a friend-suggestion pair is to start direct contact.

The log is cut at a date. Pairs that would have been suggested from the
history before the cut (sharing a channel, no contact yet, latest positions
within the radius) get features from that history; the label says whether
the pair exchanged a first direct message after the cut. A logistic
regression (Spark ML, trained where the data lies) learns the score, and the
same features computed over the whole history score today's suggestions.

A pair is one row while learning, lower id left, and its features do not
depend on the order of its users. So the two orders of a pair never fall on
both sides of a split, and both get the same score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.operators import social as so

FEATURES = [
    "shared_channels",
    "distance_km",
    "same_zone",
    "fewer_contacts",
    "more_contacts",
    "fewer_events",
    "more_events",
    "fewer_channels",
    "more_channels",
]


PER_USER = ("contacts", "events", "channels")


def _before(events: DataFrame, cut: dt.datetime) -> DataFrame:
    return events.where(F.col("ts") < F.lit(cut).cast("timestamp_ntz"))


def pair_features(events: DataFrame, zones: DataFrame, radius_km: float = so.FRIEND_RADIUS_KM) -> DataFrame:
    """Friend candidates of ``events``, each pair once, with per-pair and per-user features."""
    subs = so.subscriptions(events)
    degree = so.contact_degree(events).select("user_id", "contacts")
    activity = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    channels = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("channels"))
    users = so.latest_position(events, zones)
    for counted in (activity, degree, channels):
        users = users.join(counted, "user_id", "left")
    out = so.friend_pairs(subs, users.fillna(0, list(PER_USER)), so.contact_edges(events), radius_km, per_user=PER_USER)
    for what in PER_USER:
        out = out.withColumn("fewer_" + what, F.least(what + "_left", what + "_right"))
        out = out.withColumn("more_" + what, F.greatest(what + "_left", what + "_right"))
    return out.withColumn("same_zone", F.col("zone_id").isNotNull().cast("double")).select(
        "user_left", "user_right", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )


def labelled_pairs(events: DataFrame, zones: DataFrame, cut: dt.datetime) -> DataFrame:
    """Candidates as of ``cut``, each pair once, with ``label`` 1 if they made contact afterwards."""
    later = so.contact_edges(events.where(F.col("ts") >= F.lit(cut).cast("timestamp_ntz"))).select(
        F.col("user_lo").alias("user_left"), F.col("user_hi").alias("user_right"), F.lit(1.0).alias("label")
    )
    return pair_features(_before(events, cut), zones).join(later, ["user_left", "user_right"], "left").fillna(0.0, ["label"])


def pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def train(labelled: DataFrame) -> PipelineModel:
    return pipeline().fit(labelled)


def held_out_auc(labelled: DataFrame, seed: int = 7, test_fraction: float = 0.3, by: str | None = None) -> float:
    """Area under the ROC curve on pairs held out from training.

    With ``by`` nothing is trained and that feature alone ranks the pairs: a
    baseline for the model to beat. Which pairs are held out depends on their
    users only.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "user_left", "user_right"), F.lit(1_000_000)) / 1_000_000
    train_part, test_part = labelled.where(u >= test_fraction), labelled.where(u < test_fraction)
    if by:
        return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=by).evaluate(test_part)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(train(train_part).transform(test_part))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(user_left, user_right, score)``: probability of starting contact."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select("user_left", "user_right", vector_to_array("probability")[1].alias("score"))
