"""Merkle manifest: one digest that vouches for every row of a table.

Each row becomes a leaf, the SHA-256 of its fields. Per group, every ``FANOUT``
consecutive nodes are hashed into one of the next level until one is left, the
group's subroot; the subroots make a tree of the same kind, whose root stands for
the whole table. A row's path holds the other nodes of its run on each level.
With it, anyone who holds the row can work out the root again, and the result
differs if the row was changed.

A level is one window over its nodes: columns at fixed offsets before and after
a node hold its siblings, and the first node of each run hashes the run into its
parent. A run is a window partition of its own, so the offsets end at its edges
and a group of any size spreads over all tasks. Texts are read once, where they lie;
only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geolens.llm.common import saved, table

FANOUT = 16

# The upper and lower case letters that a changed copy of a text confuses.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes; null and empty differ."""
    def encoded(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, fields)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings in ``path``, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``node``, their place in their tree from 0, and the tree's ``size``.

    Rows are dealt by ranges of (tree, id), so a tree may span many tasks; the
    rows of its earlier ranges are then counted, not sorted again.
    """
    keys = ["tree", "id", "digest"]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = leaves.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    dealt = saved(dealt.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)  # the partition lies above the lower 33 bits
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    ranges = ranges.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    placed = dealt.withColumn("part", part).join(ranges, ["tree", "part"])
    return placed.withColumn("node", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _hashed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, digest, ...) with the ``top`` of their tree and their ``path`` to it."""
    parent = F.floor(F.col("node") / FANOUT)
    run = Window.partitionBy("tree", "parent").orderBy("node")
    before = F.concat(*[F.coalesce(F.lag("digest", k).over(run), F.lit("")) for k in range(FANOUT - 1, 0, -1)])
    after = F.concat(*[F.coalesce(F.lead("digest", k).over(run), F.lit("")) for k in range(1, FANOUT)])

    levels = [saved(_numbered(leaves).withColumn("parent", parent), "level")]
    while not (open_ := levels[-1].where("size > 1")).isEmpty():
        first = open_.withColumn("digest", F.sha2(F.concat("digest", after), 256)).where(F.col("node") % FANOUT == 0)
        level = first.select(
            "tree", "digest", F.col("parent").alias("node"), F.ceil(F.col("size") / FANOUT).alias("size")
        )
        levels.append(saved(level.withColumn("parent", parent), "level"))

    above = None
    for level in reversed(levels):
        none = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
        if above is None:
            found = level.withColumns({"top": F.col("digest"), "path": none})
        else:
            up = above.select("tree", F.col("node").alias("parent"), F.col("top").alias("_top"), F.col("path").alias("_path"))
            own = F.array(F.struct(F.col("before"), F.col("after")))
            found = level.withColumns({"before": before, "after": after}).join(up, ["tree", "parent"], "left").withColumns({
                "top": F.coalesce("_top", "digest"),
                "path": F.when(F.col("size") > 1, F.concat(own, "_path")).otherwise(none),
            })
        above = found.drop("before", "after", "_top", "_path", "parent", "size")
        if level is not levels[0]:
            above = saved(above, "paths")
    return above


def manifest(df: DataFrame, leaf: Column, group: Column, row_id: Column, note: Column | None = None) -> DataFrame:
    """``(id, note, leaf, subroot, root, path)`` for every row of ``df``.

    ``leaf`` is the row's digest, usually :func:`row_digest` of its fields, and
    ``group`` a text; rows without one form a group of their own. Groups are
    ordered by group, null first, and their rows by ``row_id``, null first, then
    digest, so repeated rows and ids have a fixed place. ``note`` is handed through.
    An empty table gives no rows. Other columns of ``df`` play no part.
    """
    note = F.lit(None).cast("string") if note is None else note
    # A leading mark tells a missing group from an empty name and sorts it first.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = saved(df.select(tree.alias("tree"), row_id.alias("id"), leaf.alias("digest"), note.alias("note")), "digests")
    rows = _hashed(leaves)
    subroots = leaves.limit(0) if leaves.isEmpty() else rows.groupBy("tree").agg(F.first("top").alias("digest"))
    tops = _hashed(saved(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), "subroots"))
    tops = tops.select(F.col("id").alias("tree"), F.col("top").alias("root"), F.col("path").alias("_up"))
    return rows.join(saved(tops, "tops"), "tree").select(
        "id", "note", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "_up").alias("path"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, tried on copies of which a fifth were changed.

    The changed copies have their text in lower case. ``verified`` tells whether
    a copy leads to the root: changed ones do not, unless nothing was to change.
    """
    docs = table(spark, data_dir, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
        row_digest(*rest, F.translate("text", _UPPER, _LOWER)),
    )
    found = manifest(docs, row_digest(*rest, F.col("text")), F.col("source"), F.col("doc_id"), changed)
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("note", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
