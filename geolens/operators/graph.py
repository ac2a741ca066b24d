"""Connected components of an undirected graph held as an edge DataFrame.

Edges are rewired in two alternating steps until nothing changes. In the large
step every node links its larger neighbours to its smallest neighbour; in the
small step it links its smaller neighbours and itself to the smallest of them.
Both keep the components, and paths shrink by about half each time, whatever
their order, so the number of rounds grows with the logarithm of the path
length. In the end every node has one edge, to the smallest id it is connected
to.

A node with very many neighbours is one hot key: its smallest neighbour is
found by an aggregate that combines map-side, and its edges then meet that one
row in a join whose skewed partitions adaptive execution splits. Each round is
stored as a work table in the shared checkpoint folder, which also cuts the
lineage; the table of the round before is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.session import work_path
from geolens.sources.lake import remove


def _stored(edges: DataFrame, old: str | None = None) -> tuple[DataFrame, str]:
    """``edges`` as a work table, and its path. ``old`` is the table it replaces."""
    spark, path = edges.sparkSession, work_path(edges.sparkSession, "edges")
    edges.write.parquet(path)
    if old:
        remove(spark, old)
    return spark.read.schema(edges.schema).parquet(path), path


def _linked(edges: DataFrame, to: DataFrame) -> DataFrame:
    """``edges`` (u, v) with the smallest neighbour ``m`` of ``u``, itself included."""
    least = to.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").distinct()


def large_step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    return _distinct(_linked(both, both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def small_step(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _linked(down, down)
    return _distinct(linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(linked.select("u", "m")))


def _stamp(edges: DataFrame) -> tuple:
    """Count and digest of an edge set, to tell whether a round changed it."""
    row = edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
        F.sum(F.xxhash64("v", "u").cast("decimal(38,0)")),
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", on_round=None) -> DataFrame:
    """``(node, component)``: component is the smallest node id connected to it.

    Nodes that appear only in edges to themselves are their own component.
    ``on_round`` is called with the number of each finished round.
    """
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    given, _ = _stored(given)
    current, path = _stored(_distinct(given))
    stamp, rounds = _stamp(current), 0
    while True:
        current, path = _stored(small_step(large_step(current)), path)
        rounds += 1
        if on_round:
            on_round(rounds)
        new = _stamp(current)
        if new == stamp:
            break
        stamp = new
    nodes = given.select("u").union(given.select("v")).distinct()
    return nodes.join(current, "u", "left").select(
        F.col("u").alias("node"), F.coalesce("v", "u").alias("component")
    )
