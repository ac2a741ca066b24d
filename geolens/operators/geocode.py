"""Nearest-city geocoding of positioned events.

A zone is the area closest to a city centre; there is no polygon and no
maximum distance. Events are neither shuffled nor sorted to find theirs:

* A lookup of up to :data:`MAX_UNROLLED_ZONES` zones, the normal case, is compiled
  into the plan as constants, a few multiplications for each zone.
* A larger one is compared by cells. The globe is cut into cells and an index lists
  for each the zones that can be the nearest to some point in it: those that are at
  most twice the cell's reach farther from its middle than the nearest one. It starts
  with a few wide cells and cuts them further, each time with the zones that are
  left, until there are more cells than zones. An event looks up its cell and is
  compared with those few zones only.

The index is an ordinary DataFrame over the lookup and part of the query, also of a
streaming one. Up to :data:`MAX_BROADCAST_ZONES` zones it is broadcast; a larger one
is joined like any other table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geolens.functions.geo import EARTH_RADIUS_KM, haversine_km

# Greatest edge of the cells that events look up, in degrees, and least number of cells for each zone.
LARGEST_CELL, CELLS_PER_ZONE = 5.0, 2
# Largest lookup compiled into the plan as constant expressions.
MAX_UNROLLED_ZONES = 256
# Zones of a cell compared in generated code; further ones are looped over.
UNROLLED = 8
# Largest lookup whose index is broadcast: about ten entries of 100 bytes for each zone.
MAX_BROADCAST_ZONES = 10_000
# Distances this close to the least one count as a tie.
TIE_TOLERANCE_KM = 1e-9
# Whole numbers that rank zones by ``1 - cos(angle)``: units in 1, and units by which rounding may be off.
_RANK_UNITS, _RANK_ERROR = 2.0**50, 8
# Room for rounding in the distances that the index rests on.
_MARGIN_KM = 1e-3

_OUT = ["zone_id", "city", "distance_km"]


def _zone() -> Column:
    """A zone with its centre in radians and the cosine of its latitude, computed once for all events."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return F.struct("zone_id", "city", "timezone", "lat", "lon", lat.alias("lat_r"), lon.alias("lon_r"), F.cos(lat).alias("cos_lat"))


def _possible(cells: DataFrame, edge: float, slack_km: float) -> DataFrame:
    """The zones of each cell (``row``, ``col``, ``z``) that can be nearest within it.

    Rows and columns count cells of ``edge`` degrees from the south and the date line.
    """
    lat, lon = (F.col("row") + 0.5) * edge - 90, (F.col("col") + 0.5) * edge - 180
    # Greatest distance from the middle: half an edge along both axes, as wide as nearest to the equator.
    widest = F.cos(F.radians(F.greatest(F.abs(lat) - edge / 2, F.lit(0.0))))
    reach = 2 * EARTH_RADIUS_KM * F.asin(math.sin(math.radians(edge / 4)) * F.sqrt(1 + widest * widest))
    far = cells.withColumn("km", haversine_km(lat, lon, F.col("z.lat"), F.col("z.lon")))
    far = far.withColumn("nearest", F.min("km").over(Window.partitionBy("row", "col")))
    return far.where(F.col("km") <= F.col("nearest") + 2 * reach + slack_km + _MARGIN_KM).select("row", "col", "z")


def zone_index(zones: DataFrame, cells: int, slack_km: float = 0.0) -> tuple[DataFrame, float]:
    """``(row, col, zones)``, the zones that can be nearest in each cell, and the edge of the cells in degrees.

    There are at least ``cells`` cells. With ``slack_km`` they also list zones
    that are so much farther away than the nearest one.
    """
    found, edge, cut = zones.select(F.lit(0).alias("row"), F.lit(0).alias("col"), _zone().alias("z")), 180.0, 6
    found = found.withColumn("col", F.explode(F.array(F.lit(0), F.lit(1))))
    while edge > LARGEST_CELL or 2 * (180 / edge) ** 2 < cells:
        parts = found.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(cut * cut - 1))))
        row, col = F.col("row") * cut + F.floor(F.col("k") / cut), F.col("col") * cut + F.col("k") % cut
        edge /= cut
        found = _possible(parts.select(row.cast("int").alias("row"), col.alias("col"), "z"), edge, slack_km)
        cut = 3 if edge > 10 else 2
    return found.groupBy("row", "col").agg(F.sort_array(F.collect_list("z")).alias("zones")), edge


def _has_position(lat: str = "lat", lon: str = "lon") -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores.

    Geocoding is CPU-bound per row and runs where the rows are. When a scan
    yields fewer splits than the cluster has cores (a single small file),
    the rows are redistributed first; a large input already has far more
    splits than cores and is left as it is. Meant for inputs read straight
    from files: for those, counting splits plans the scan without running it.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Hash of the whole row: deterministic on retry, unlike round-robin.
    return df.repartition(cores, F.xxhash64(*[F.col(c) for c in df.columns]))


def shared(df: DataFrame) -> DataFrame:
    """Materialise geocoded rows once for a job that reads them in several branches.

    A job reading the same geocoded rows in several branches (per-user latest
    zone, registrations, period counts) would otherwise scan and geocode the
    log once per branch. The rows are written once as a Parquet work table in
    the shared checkpoint folder and read back: the geocoding runs once (an
    RDD checkpoint would compute it twice), later branches read only the
    columns they need, and the lineage is cut, so a lost executor re-reads
    the table instead of re-running the scan.
    """
    if df.isStreaming:
        return df
    from geolens.session import work_path

    path = work_path(df.sparkSession, "geocoded")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _looked_up(df: DataFrame, zones: DataFrame, lat: str, lon: str, only: Column | None, slack_km: float) -> DataFrame:
    """``df`` with the zones ``_nz`` that each row is to be compared with; null without a full position."""
    asked = _has_position(lat, lon) if only is None else _has_position(lat, lon) & only
    count = zones.count()
    if count <= MAX_UNROLLED_ZONES:
        # Projected first: Spark evaluates a scalar subquery once, but not inside a higher-order function.
        every = zones.agg(F.sort_array(F.collect_list(_zone())).alias("zones")).scalar()
        return df.withColumn("_nz", every).withColumn("_nz", F.when(asked, F.col("_nz")))
    index, edge = zone_index(zones, CELLS_PER_ZONE * count, slack_km)
    index = index.select(F.col("row").alias("_nz_row"), F.col("col").alias("_nz_col"), F.col("zones").alias("_nz"))
    if count <= MAX_BROADCAST_ZONES:
        index = F.broadcast(index)
    # Positions beyond the poles or the date line are those of the same point in the usual range.
    usual = F.abs(F.col(lat)).between(0, 90) & F.abs(F.col(lon)).between(0, 180)
    p, q = F.radians(lat), F.radians(lon)
    north = F.when(usual, F.col(lat)).otherwise(F.degrees(F.asin(F.sin(p)))) + 90
    east = F.when(usual, F.col(lon)).otherwise(F.degrees(F.atan2(F.cos(p) * F.sin(q), F.cos(p) * F.cos(q)))) + 180
    cell = {
        name: F.when(asked, F.least(F.floor(x / edge), F.lit(round(span / edge) - 1)).cast("int"))
        for name, x, span in (("_nz_row", north, 180), ("_nz_col", east, 360))
    }
    return df.withColumns(cell).join(index, list(cell), "left").select(*df.columns, "_nz")


def _compiled_nearest(df: DataFrame, rows: list[dict], lat: str, lon: str, asked: Column) -> DataFrame:
    """``df`` with the zone ``_nz`` nearest to each row, of a small, known list; null where not ``asked``.

    Zones are ranked by the dot product of their direction with that of the
    position, as seen from the Earth's centre: a few multiplications for each,
    and sines and cosines only once per row. A rank is a whole number that
    holds ``1 - product`` above the zone's place in the list. Where the two
    nearest zones are closer than rounding can tell apart, the row compares
    their haversine terms, so that ties go to the lowest zone id.
    """
    p, q = F.radians(lat), F.radians(lon)
    direction = {"_nz_x": F.cos(p) * F.cos(q), "_nz_y": F.cos(p) * F.sin(q), "_nz_z": F.sin(p)}
    # Never null or NaN: positions that are not numbers are as far from every zone.
    df = df.withColumns({n: F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)) for n, c in direction.items()})
    zones, ranks = [], []
    for place, r in enumerate(rows):
        z_lat, z_lon = math.radians(r["lat"]), math.radians(r["lon"])
        x, y, z = math.cos(z_lat) * math.cos(z_lon), math.cos(z_lat) * math.sin(z_lon), math.sin(z_lat)
        # As SQL text, so that the plan is built in one step.
        ranks.append(
            f"shiftleft(CAST((1.0D - (_nz_x * {x!r}D + _nz_y * {y!r}D + _nz_z * {z!r}D)) * {_RANK_UNITS!r}D AS BIGINT), 8) + {place}L"
        )
        known = {"zone_id": F.lit(r["zone_id"]), "city": F.lit(r["city"]).cast("string"), "timezone": F.lit(r["timezone"]).cast("string"),
                 "lat_r": F.lit(z_lat), "lon_r": F.lit(z_lon), "cos_lat": F.lit(math.cos(z_lat)), "place": F.lit(place)}
        zones.append(F.struct(*[c.alias(n) for n, c in known.items()]))
    every = F.array(*zones)
    # Only rows that ask are ranked. With the condition inside, Spark sees that all uses below are the same and ranks once.
    ranked = F.when(asked, F.expr(f"sort_array(array({', '.join(ranks)}))"))
    first, second = (F.get(ranked, F.lit(k)) for k in (0, 1))
    exact = F.array_min(F.transform(every, lambda z: F.struct(_haversine_term(z, lat, lon).alias("a"), z["place"].alias("place"))))
    unclear = F.shiftright(second, 8) - F.shiftright(first, 8) <= _RANK_ERROR
    # One column for all of this: the lambda keeps it out of whole-stage code, where the ranks
    # of many zones make one method, too long for the JVM to compile.
    place = F.when(unclear, exact["place"]).otherwise(first.bitwiseAND(F.lit(255)).cast("int"))
    df = df.withColumn("_nz_place", place)
    # Exploded, one row each: a later filter on the zone then does not repeat the ranking.
    df = df.withColumn("_nz_place", F.explode(F.array("_nz_place")))
    return df.withColumn("_nz", F.get(every, F.col("_nz_place"))).drop("_nz_x", "_nz_y", "_nz_z", "_nz_place")


def _haversine_term(z: Column, lat: str, lon: str) -> Column:
    """``sin²(d / 2R)`` of the distance ``d`` between a position and zone ``z``, which orders zones like the distance."""
    s1, s2 = F.sin((z["lat_r"] - F.radians(lat)) / 2), F.sin((z["lon_r"] - F.radians(lon)) / 2)
    a = s1 * s1 + F.cos(F.radians(lat)) * z["cos_lat"] * s2 * s2
    return F.when(a > 1.0, F.lit(1.0)).otherwise(a)


def _km(a: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def nearest_zone(
    df: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    prefix: str = "",
    with_timezone: bool = False,
    spread_input: bool = True,
    only: Column | None = None,
) -> DataFrame:
    """Add ``zone_id``, ``city`` and ``distance_km`` of the nearest zone.

    Ties go to the lowest ``zone_id``. A row without a full position gets
    nulls. Every input row gives exactly one output row. ``spread_input``
    applies :func:`spread`; pass False for an input that is itself the result
    of a shuffle (its partition count is only known by running it). Rows
    failing ``only`` get nulls without any distance being computed.
    """
    df = spread(df) if spread_input else df
    names = _OUT + (["timezone"] if with_timezone else [])
    # At most MAX_UNROLLED_ZONES + 1 rows are fetched, so this read is bounded.
    head = [r.asDict() for r in zones.orderBy("zone_id").limit(MAX_UNROLLED_ZONES + 1).collect()]
    if 0 < len(head) <= MAX_UNROLLED_ZONES:
        asked = _has_position(lat, lon) if only is None else _has_position(lat, lon) & only
        found = _compiled_nearest(df, head, lat, lon, asked)
        fields = {n: F.col("_nz")[n] for n in names if n != "distance_km"} | {"distance_km": _km(_haversine_term(F.col("_nz"), lat, lon))}
        return found.withColumns({prefix + n: fields[n] for n in names}).drop("_nz")
    found = _looked_up(df, zones, lat, lon, only, 0.0)

    def measured(z: Column, k: Column) -> Column:
        return F.struct(_haversine_term(z, lat, lon).alias("a"), z["zone_id"].alias("zone_id"), k.alias("k"))

    near = [F.get("_nz", F.lit(k)) for k in range(UNROLLED)]
    first = [F.when(z.isNotNull(), measured(z, F.lit(k))) for k, z in enumerate(near)]
    others = F.slice("_nz", UNROLLED + 1, F.size("_nz"))
    rest = F.when(F.size("_nz") > UNROLLED, F.array_min(F.transform(others, lambda z, k: measured(z, k + UNROLLED))))
    found = found.withColumn("_nz_best", F.least(*first, rest))
    chosen = F.get("_nz", F.col("_nz_best.k"))
    fields = {"zone_id": chosen["zone_id"], "city": chosen["city"], "distance_km": _km(F.col("_nz_best.a")), "timezone": chosen["timezone"]}
    return found.withColumns({prefix + n: fields[n] for n in names}).drop("_nz", "_nz_best")


def nearest_zone_ties(
    df: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon", tolerance_km: float = TIE_TOLERANCE_KM
) -> DataFrame:
    """Like :func:`nearest_zone` but one row per zone tied for nearest.

    Distances within ``tolerance_km`` of the least count as equal. A row
    without a full position gives one row with null zone columns.
    """
    found = _looked_up(spread(df), zones, lat, lon, None, tolerance_km)
    measured = F.transform("_nz", lambda z: F.struct(_km(_haversine_term(z, lat, lon)).alias("km"), z.alias("z")))
    # Distances and their minimum are separate columns so that each is computed once per row.
    found = found.withColumn("_nz", measured).withColumn("_nz_least", F.array_min(F.transform("_nz", lambda c: c["km"])))
    tied = F.filter("_nz", lambda c: c["km"] <= F.col("_nz_least") + F.lit(tolerance_km))
    found = found.withColumn("_nz_tie", F.explode_outer(tied))
    fields = {"zone_id": F.col("_nz_tie.z.zone_id"), "city": F.col("_nz_tie.z.city"), "distance_km": F.col("_nz_tie.km")}
    return found.withColumns(fields).drop("_nz", "_nz_least", "_nz_tie")
