"""Jobs about the social graph: contacts, co-subscribers and friend suggestions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.operators import social as so
from geolens.operators import trajectory as tr
from geolens.operators.geocode import shared
from geolens.operators.graph import connected_components
from geolens.sources import tables

# Run time stamped on friend suggestions when none is given.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.events(spark, data_dir)


def co_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.co_subscribers(so.subscriptions(_events(spark, data_dir)))


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.contact_edges(_events(spark, data_dir))


def never_messaged(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    return so.never_messaged(so.subscriptions(ev), so.contact_edges(ev))


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.latest_position(_events(spark, data_dir), tables.zones(spark, data_dir))


def friend_candidates_from(events: DataFrame, zones: DataFrame, radius_km: float = so.FRIEND_RADIUS_KM) -> DataFrame:
    return so.friend_candidates(
        so.subscriptions(events), so.latest_position(events, zones), so.contact_edges(events), radius_km
    )


def friend_mart_from(
    events: DataFrame, zones: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, radius_km: float = so.FRIEND_RADIUS_KM
) -> DataFrame:
    return so.friend_mart(friend_candidates_from(events, zones, radius_km), as_of)


def friend_mart(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Users sharing a channel, never in contact, latest positions within 30 km."""
    return friend_mart_from(_events(spark, data_dir), tables.zones(spark, data_dir), as_of)


def friend_mart_1km(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return friend_mart_from(_events(spark, data_dir), tables.zones(spark, data_dir), as_of, radius_km=1.0)


def friend_mart_own_time(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The friend mart with ``local_time`` in the time zone of the left user's city."""
    ev, zones = _events(spark, data_dir), tables.zones(spark, data_dir)
    found = so.friend_candidates_with_timezone(so.subscriptions(ev), so.latest_position(ev, zones), so.contact_edges(ev), zones)
    return so.friend_mart(found, as_of, None)


def friend_candidates_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    c = friend_candidates_from(_events(spark, data_dir), tables.zones(spark, data_dir))
    return c.select("user_left", "user_right", "shared_channels", "distance_km", "zone_id")


def friend_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return so.friend_top_k(friend_candidates_scored(spark, data_dir), k)


def friend_pairs_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.friend_pairs_per_zone(friend_mart(spark, data_dir))


def contact_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.contact_degree(_events(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = so.contact_edges(_events(spark, data_dir))
    cc = connected_components(edges, "user_lo", "user_hi")
    return cc.select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir)
    cur = tr.current_city(tr.located_messages(ev, tables.zones(spark, data_dir)))
    return so.channel_reach(so.subscriptions(ev, require_time=False), cur)


def channel_post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.channel_post_activity(_events(spark, data_dir))


# The history is cut here to learn who starts contact after a suggestion.
LIKELIHOOD_CUT = dt.datetime(2024, 1, 1)


def contact_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score today's friend suggestions by the chance they start direct contact.

    Trained on the suggestions the history before ``LIKELIHOOD_CUT`` would
    have made, labelled by contact after it.
    """
    from geolens.operators import likelihood as lk

    ev, zones = _events(spark, data_dir), tables.zones(spark, data_dir)
    # Training reads the pairs several times, but not who they are.
    model = lk.train(shared(lk.labelled_pairs(ev, zones, LIKELIHOOD_CUT).select(*lk.FEATURES, "label")))
    return so.mirrored(lk.score(model, lk.pair_features(ev, zones)))


def channel_local_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and city, subscribers whose current city is that city."""
    ev, zones = _events(spark, data_dir), tables.zones(spark, data_dir)
    cur = tr.current_city(tr.located_messages(ev, zones))
    return so.channel_local_reach(so.subscriptions(ev, require_time=False), cur, zones)


def channel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five channels per user: those most subscribed to by people now in the same city."""
    ev = _events(spark, data_dir)
    cur = tr.current_city(tr.located_messages(ev, tables.zones(spark, data_dir)))
    return so.channel_suggestions(so.subscriptions(ev, require_time=False), cur)


# Suggestions are tested on contacts made from this time on.
BACKTEST_CUT = dt.datetime(2023, 12, 1)


def friend_suggestion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past suggestions that later messaged each other, by distance and shared channels."""
    return so.suggestion_backtest(_events(spark, data_dir), tables.zones(spark, data_dir), BACKTEST_CUT)
