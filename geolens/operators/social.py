"""The social graph: subscriptions, direct-message contacts, friend suggestions.

* Subscriptions are (user, channel) edges; co-subscribers are pairs of users
  sharing a channel.
* Contacts are unordered user pairs joined by a direct message in either
  direction, keyed by ``(least, greatest)`` so that "never messaged" is an
  equi anti-join rather than a join on an ``OR``.
* Friend suggestions are co-subscribers who are not contacts and whose latest
  direct-message positions lie within a radius. Positions are attached to the
  subscriptions first and candidate pairs are found per (channel, grid cell)
  with hot groups salted, so far-apart subscribers of a big channel are never
  paired only to be thrown away.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolens.functions.calendar import DEFAULT_TZ, local_time, week_start
from geolens.functions.geo import haversine_km
from geolens.functions.ordering import latest_by, latest_key
from geolens.operators.geocode import nearest_zone, shared
from geolens.operators.proximity import pairs_within
from geolens.operators.skew import block_join, tasks_for

FRIEND_RADIUS_KM = 30.0
# Channels, and contacts, of a user that travel with each of their subscriptions, at most.
MAX_LISTED = 1_000


def subscriptions(events: DataFrame, require_time: bool = True) -> DataFrame:
    """Distinct (user_id, channel_id) of subscription rows; subscribing twice
    changes nothing."""
    subs = events.where(
        (F.col("event_type") == "subscription") & F.col("user_id").isNotNull() & F.col("channel_id").isNotNull()
    )
    if require_time:
        subs = subs.where(F.col("ts").isNotNull())
    return subs.select("user_id", "channel_id").distinct()


def direct_messages(events: DataFrame) -> DataFrame:
    return events.where(
        (F.col("event_type") == "message") & F.col("message_to").isNotNull() & F.col("user_id").isNotNull()
    )


def contact_edges(events: DataFrame) -> DataFrame:
    """Distinct unordered pairs (user_lo, user_hi) joined by a direct message."""
    dm = direct_messages(events)
    return dm.select(
        F.least("user_id", "message_to").alias("user_lo"), F.greatest("user_id", "message_to").alias("user_hi")
    ).distinct()


def mirrored(pairs: DataFrame, per_user: tuple[str, ...] = ()) -> DataFrame:
    """Both orders of pairs that are held once; the other columns are copied.

    Of ``<name>_left`` and ``<name>_right``, for the names in ``per_user``, each
    order keeps the value of its left user, as ``<name>``.
    """
    orders = F.array(
        *[
            F.struct(F.col("user" + l).alias("l"), F.col("user" + r).alias("r"), *[F.col(c + l).alias(c) for c in per_user])
            for l, r in (("_left", "_right"), ("_right", "_left"))
        ]
    )
    sides = [c + side for c in ("user", *per_user) for side in ("_left", "_right")]
    rest = [c for c in pairs.columns if c not in sides]
    both = pairs.select(F.explode(orders).alias("_pair"), *rest)
    own = [F.col("_pair." + c).alias(c) for c in per_user]
    return both.select(F.col("_pair.l").alias("user_left"), F.col("_pair.r").alias("user_right"), *rest, *own)


def _with_lists(subs: DataFrame, contacts: DataFrame | None) -> DataFrame:
    """``subs`` with the user's channels below (``_below``) and above (``_above``) that of the row,
    and ``_met``, their contacts of a higher id.

    All three are null for users with more than :data:`MAX_LISTED` channels or such contacts.
    """
    users, none = subs.groupBy("user_id").agg(F.sort_array(F.collect_list("channel_id")).alias("_all")), F.array().cast("array<bigint>")
    met = none
    if contacts is not None:
        higher = contacts.groupBy(F.col("user_lo").alias("user_id")).agg(F.collect_list("user_hi").alias("_higher"))
        users, met = users.join(higher, "user_id", "left"), F.coalesce("_higher", none)
    few = (F.size("_all") <= MAX_LISTED) & (F.size(met) <= MAX_LISTED)
    lists = users.select("user_id", F.when(few, F.col("_all")).alias("_own"), F.when(few, met).alias("_met"), F.posexplode("_all"))
    below, above = F.slice("_own", F.lit(1), F.col("pos")), F.slice("_own", F.col("pos") + 2, F.size("_own"))
    return lists.select("user_id", F.col("col").alias("channel_id"), below.alias("_below"), above.alias("_above"), "_met")


def _pairs_once(
    left: DataFrame, right: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Rows of ``join(left, right)``, which pairs users once for each channel they share.

    The first table holds every pair that are not contacts once, with
    ``shared_channels``. Both users bring their lists (:func:`_with_lists`), so a
    pair is kept in the lowest shared channel only and never has to be
    shuffled, though pairs are far more than subscriptions. The second table has the
    pairs with a user whose lists are too long, contacts and repeats included.
    """
    few_left, few_right = F.col("_below_left").isNotNull(), F.col("_below_right").isNotNull()
    once = join(left.where(few_left), right.where(few_right)).where(
        ~F.arrays_overlap("_below_left", "_below_right") & ~F.array_contains("_met", F.col("user_right"))
    )
    rest = join(left.where(~few_left), right).unionByName(join(left.where(few_left), right.where(~few_right)))
    shared_channels = F.size(F.array_intersect("_above_left", "_above_right")) + 1
    return once.withColumn("shared_channels", shared_channels.cast("bigint")), rest


def co_subscriber_pairs(subs: DataFrame, contacts: DataFrame | None = None) -> DataFrame:
    """Pairs of users sharing at least one channel, each once, lower id left; without ``contacts`` if given."""
    listed = shared(_with_lists(subs, contacts))
    tasks = tasks_for(listed)
    left, right = (
        listed.select(F.col("user_id").alias("user" + side), "channel_id", *[F.col(c).alias(c + side) for c in ("_below", "_above")], *met)
        for side, met in (("_left", ["_met"]), ("_right", []))
    )

    def join(l: DataFrame, r: DataFrame) -> DataFrame:
        return block_join(l, r, ["channel_id"], "user_left", "user_right", tasks).where(F.col("user_left") < F.col("user_right"))

    once, rest = (found.select("user_left", "user_right") for found in _pairs_once(left, right, join))
    rest = rest.distinct()
    return once.unionByName(rest if contacts is None else without_contacts(rest, contacts, lower_left=True))


def co_subscribers(subs: DataFrame) -> DataFrame:
    """Ordered pairs of different users sharing at least one channel."""
    return mirrored(co_subscriber_pairs(subs))


def never_messaged(subs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Ordered pairs of co-subscribers without a direct message either way."""
    return mirrored(co_subscriber_pairs(subs, contacts))


def without_contacts(pairs: DataFrame, contacts: DataFrame, lower_left: bool = False) -> DataFrame:
    """Drop ordered pairs that are contacts in either direction.

    With ``lower_left`` the lower id of every pair is on the left. Pairs that
    were grouped by their users are then not shuffled again.
    """
    if lower_left:
        c = contacts.select(F.col("user_lo").alias("user_left"), F.col("user_hi").alias("user_right"))
        return pairs.join(c, ["user_left", "user_right"], "left_anti")
    keyed = pairs.withColumn("_lo", F.least("user_left", "user_right")).withColumn(
        "_hi", F.greatest("user_left", "user_right")
    )
    c = contacts.select(F.col("user_lo").alias("_lo"), F.col("user_hi").alias("_hi"))
    return keyed.join(c, ["_lo", "_hi"], "left_anti").drop("_lo", "_hi")


def pick_latest_positions(located_dms: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest located direct message per user by (ts, message_id) descending.

    Columns: user_id, lat, lon, ts and the ``extra`` columns of that row.
    """
    payload = [F.col("lat"), F.col("lon"), *[F.col(c) for c in extra]]
    latest = located_dms.groupBy("user_id").agg(latest_by(payload, latest_key()).alias("p"))
    return latest.select(
        "user_id",
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.col("p._k_ts").alias("ts"),
        *[F.col("p." + c).alias(c) for c in extra],
    )


def located_direct_messages(events: DataFrame) -> DataFrame:
    return direct_messages(events).where(
        F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def latest_position(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Each user's latest located direct message: its own lat/lon, zone and ts."""
    pos = pick_latest_positions(located_direct_messages(events))
    # Geocode only the one position per user, not every message.
    return nearest_zone(pos, zones, spread_input=False).select("user_id", "lat", "lon", "zone_id", "ts")


def friend_candidates(
    subs: DataFrame,
    positions: DataFrame,
    contacts: DataFrame,
    radius_km: float = FRIEND_RADIUS_KM,
    left_users: DataFrame | None = None,
) -> DataFrame:
    """Ordered non-contact pairs sharing a channel with positions within ``radius_km``.

    Columns: user_left, user_right, shared_channels, distance_km, zone_id.
    With ``left_users`` (a ``user_id`` column) only pairs whose left user is
    among them are built. Otherwise each pair is built once and mirrored.
    """
    pairs = friend_pairs(subs, positions, contacts, radius_km, left_users)
    return mirrored(pairs) if left_users is None else pairs


def friend_pairs(
    subs: DataFrame,
    positions: DataFrame,
    contacts: DataFrame,
    radius_km: float = FRIEND_RADIUS_KM,
    left_users: DataFrame | None = None,
    per_user: tuple[str, ...] = (),
) -> DataFrame:
    """The pairs of :func:`friend_candidates`, each once with the lower id left unless ``left_users`` is given.

    Columns of ``positions`` named in ``per_user`` are added for both users, as
    ``<name>_left`` and ``<name>_right``. They travel with the pairs, which
    are far more than the users and so are shuffled only once.
    """
    lists = [] if left_users is not None else ["_below", "_above", "_met"]
    subs = subs if left_users is not None else _with_lists(subs, contacts)
    placed = subs.join(positions.select("user_id", "lat", "lon", "zone_id", *per_user), "user_id")
    placed = placed if left_users is not None else shared(placed)
    tasks = None if left_users is not None else tasks_for(placed)
    left_placed = placed if left_users is None else placed.join(left_users.select("user_id").distinct(), "user_id", "left_semi")
    sides = []
    for rows, side, own in ((left_placed, "_left", lists), (placed, "_right", lists[:2])):
        named = {"user_id": "user" + side, "zone_id": "zone" + side, **{c: c + side for c in ("_below", "_above", *per_user)}}
        sides.append(rows.select(*[F.col(c).alias(named.get(c, c)) for c in ("user_id", "channel_id", "lat", "lon", "zone_id", *own, *per_user)]))

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        ordered = F.col("user_left") < F.col("user_right") if left_users is None else F.col("user_left") != F.col("user_right")
        return pairs_within(left, right, radius_km, keys=["channel_id"], extra=ordered, spread_by=("user_left", "user_right"), tasks=tasks)

    zone = F.when(F.col("zone_left") == F.col("zone_right"), F.col("zone_left"))
    users = [c + side for c in per_user for side in ("_left", "_right")]

    def scored(pairs: DataFrame) -> DataFrame:
        found = pairs.groupBy("user_left", "user_right").agg(
            F.count(F.lit(1)).alias("shared_channels"),
            F.min("distance_km").alias("distance_km"),
            F.min(zone).alias("zone_id"),
            *[F.min(c).alias(c) for c in users],
        )
        return without_contacts(found, contacts, lower_left=left_users is None)

    if left_users is not None:
        return scored(near(*sides))
    once, rest = _pairs_once(*sides, near)
    return once.select("user_left", "user_right", "shared_channels", "distance_km", zone.alias("zone_id"), *users).unionByName(scored(rest))


def refresh_pairs(previous: DataFrame, changed: DataFrame, affected: DataFrame) -> DataFrame:
    """Replace the pairs touching ``affected`` users with ``changed``.

    ``changed`` holds the recomputed pairs whose left user is affected; the
    relation is symmetric, so their reverses are the pairs whose right user
    is affected. Pairs between unaffected users cannot have changed.
    """
    a = affected.select("user_id").distinct()
    kept = previous.join(a.withColumnRenamed("user_id", "user_left"), "user_left", "left_anti").join(
        a.withColumnRenamed("user_id", "user_right"), "user_right", "left_anti"
    )
    cols = ["user_left", "user_right", "shared_channels", "distance_km", "zone_id"]
    swapped = changed.select(
        F.col("user_right").alias("user_left"), F.col("user_left").alias("user_right"), *cols[2:]
    )
    return kept.select(*cols).unionByName(changed.select(*cols)).unionByName(swapped).dropDuplicates(["user_left", "user_right"])


def friend_candidates_with_timezone(
    subs: DataFrame, positions: DataFrame, contacts: DataFrame, zones: DataFrame, radius_km: float = FRIEND_RADIUS_KM
) -> DataFrame:
    """:func:`friend_candidates` with ``timezone``: that of the city of the left user's latest position.

    Pairs bring the cities of their users along and only look them up, so that
    they are not shuffled, and sorted, by user once more.
    """
    placed = positions.withColumn("own_zone", F.col("zone_id"))
    pairs = friend_pairs(subs, placed, contacts, radius_km, per_user=("own_zone",))
    cities = zones.select(F.col("zone_id").alias("own_zone"), "timezone")
    return mirrored(pairs, ("own_zone",)).join(cities, "own_zone", "left").drop("own_zone")


def friend_mart(candidates: DataFrame, as_of: dt.datetime, tz: str | None = DEFAULT_TZ) -> DataFrame:
    """Friend suggestions stamped with the run time ``as_of`` (UTC).

    ``tz=None`` uses each row's own ``timezone`` column for ``local_time``.
    """
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return candidates.select(
        "user_left",
        "user_right",
        stamp.alias("processed_dttm"),
        "zone_id",
        local_time(stamp, F.col("timezone") if tz is None else tz).alias("local_time"),
    )


def friend_top_k(candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best suggestions per user: most shared channels, then nearest."""
    order = Window.partitionBy("user_left").orderBy(
        F.col("shared_channels").desc(), F.col("distance_km").asc(), F.col("user_right").asc()
    )
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("user_left", "rank", "user_right", "shared_channels", "distance_km")


def friend_pairs_per_zone(mart: DataFrame) -> DataFrame:
    return mart.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_left").alias("users")
    )


def contact_degree(events: DataFrame) -> DataFrame:
    """Distinct recipients, senders and contacts per user over direct messages."""
    edges = (
        direct_messages(events)
        .where(F.col("user_id") != F.col("message_to"))
        .select(F.col("user_id").alias("src"), F.col("message_to").alias("dst"))
        .distinct()
    )
    sides = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("other"), F.lit(True).alias("out")).unionByName(
        edges.select(F.col("dst").alias("user_id"), F.col("src").alias("other"), F.lit(False).alias("out"))
    )
    return sides.groupBy("user_id").agg(
        F.count_if(F.col("out")).alias("sent_to"),
        F.count_if(~F.col("out")).alias("received_from"),
        F.count_distinct("other").alias("contacts"),
    )


def channel_reach(subs: DataFrame, current_zone: DataFrame) -> DataFrame:
    """Subscribers per channel, how many are located, in how many cities, top city."""
    cu = subs.join(current_zone.select("user_id", "zone_id"), "user_id", "left")
    per_zone = cu.groupBy("channel_id", "zone_id").agg(F.count(F.lit(1)).alias("n"))
    located = F.col("zone_id").isNotNull()
    return per_zone.groupBy("channel_id").agg(
        F.sum("n").cast("bigint").alias("subscribers"),
        F.coalesce(F.sum(F.when(located, F.col("n"))), F.lit(0)).cast("bigint").alias("located_subscribers"),
        F.count("zone_id").alias("zones"),
        F.max(F.when(located, F.struct(F.col("n"), (-F.col("zone_id")).alias("neg_zone"))))["neg_zone"].alias("_neg"),
    ).select(
        "channel_id", "subscribers", "located_subscribers", "zones", (-F.col("_neg")).cast("int").alias("top_zone_id")
    )


def channel_post_activity(events: DataFrame) -> DataFrame:
    posts = events.where(
        (F.col("event_type") == "message") & F.col("channel_id").isNotNull() & F.col("ts").isNotNull()
    )
    return posts.groupBy("channel_id", week_start("ts").alias("week")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("posters")
    )


def channel_local_reach(subs: DataFrame, current_zone: DataFrame, zones: DataFrame) -> DataFrame:
    """Per channel and city: subscribers currently in that city, and their
    share of the channel's located subscribers."""
    cu = subs.join(current_zone.select("user_id", "zone_id"), "user_id")
    per_zone = cu.groupBy("channel_id", "zone_id").agg(F.count(F.lit(1)).alias("local_subscribers"))
    total = Window.partitionBy("channel_id")
    out = per_zone.withColumn("share", F.col("local_subscribers") / F.sum("local_subscribers").over(total))
    return out.join(zones.select("zone_id", "city"), "zone_id", "left").select(
        "channel_id", "zone_id", "city", "local_subscribers", "share"
    )


def channel_suggestions(subs: DataFrame, current_zone: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` channels with most subscribers in a user's city that they lack.

    Channels are ranked once per city. If the i-th of a user's own channels
    there has rank ``r``, then ``r - i`` channels before it are new to them. So
    the place of their n-th new channel is ``n`` plus the number of own
    channels with ``r - i < n``, found without listing any other channel.
    """
    users = current_zone.select("user_id", "zone_id").where(F.col("zone_id").isNotNull())
    local = subs.join(users, "user_id")
    order = Window.partitionBy("zone_id").orderBy(F.col("local_subscribers").desc(), "channel_id")
    ranked = local.groupBy("zone_id", "channel_id").agg(F.count(F.lit(1)).alias("local_subscribers")).select(
        "*", F.row_number().over(order).alias("_place")
    )
    own = local.join(ranked, ["zone_id", "channel_id"])
    new_before = F.col("_place") - F.row_number().over(Window.partitionBy("user_id").orderBy("_place"))
    skipped = own.select("user_id", new_before.alias("_new")).groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("_new") < n) for n in range(1, k + 1)]).alias("_skipped")
    )
    wanted = users.join(skipped, "user_id", "left").select(
        "user_id", "zone_id", F.posexplode(F.coalesce("_skipped", F.array_repeat(F.lit(0).cast("bigint"), k)))
    )
    wanted = wanted.select("user_id", "zone_id", (F.col("pos") + 1).alias("rank"), (F.col("pos") + 1 + F.col("col")).alias("_place"))
    return wanted.join(ranked, ["zone_id", "_place"]).select("user_id", "rank", "channel_id", "local_subscribers")


def suggestion_backtest(events: DataFrame, zones: DataFrame, cut: dt.datetime) -> DataFrame:
    """How many co-subscribers of the time before ``cut`` messaged each other after it.

    Counted per distance band and number of shared channels, over pairs that
    had not messaged each other before and both have a position.
    """
    at = F.lit(cut).cast("timestamp_ntz")
    past, future = events.where(F.col("ts") < at), events.where(F.col("ts") >= at)
    placed = subscriptions(past).join(latest_position(past, zones).select("user_id", "lat", "lon"), "user_id")
    left = placed.select(F.col("user_id").alias("user_left"), "channel_id", F.col("lat").alias("_la"), F.col("lon").alias("_lo"))
    right = placed.select(F.col("user_id").alias("user_right"), "channel_id", F.col("lat").alias("_ra"), F.col("lon").alias("_ro"))
    pairs = block_join(left, right, ["channel_id"], "user_left", "user_right").where(F.col("user_left") < F.col("user_right"))
    pairs = pairs.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("shared_channels"), F.min(haversine_km("_la", "_lo", "_ra", "_ro")).alias("_km")
    )
    later = contact_edges(future).select(
        F.col("user_lo").alias("user_left"), F.col("user_hi").alias("user_right"), F.lit(True).alias("_met")
    )
    band = F.when(F.col("_km") <= 1, "0-1 km").when(F.col("_km") <= 30, "1-30 km").otherwise("over 30 km")
    found = without_contacts(pairs, contact_edges(past), lower_left=True).join(later, ["user_left", "user_right"], "left")
    return found.groupBy(band.alias("band"), "shared_channels").agg(
        F.count(F.lit(1)).alias("pairs"), F.count("_met").alias("contacted")
    )
