"""Splitting a corpus into shards of nearly equal bytes by histogram sort.

Every row gets a sort key: a hash of its text, then a hash of its id, as hex
digits. A shard is a range of keys. The boundaries between shards are searched
for by exact counting: each round counts the bytes below evenly spaced probes
(one per key prefix) inside the ranges that still hold a boundary, across all
partitions, and narrows each range to the prefix its target falls into. A
boundary is settled once the bytes below it are within the tolerance. Only the
counts (a few thousand per boundary) reach the driver. Rows are exchanged
once, at the end.

Equal texts share the first half of the key and so stay in one shard, unless
one text repeats so often that a boundary must cut its group to keep the
shards equal. Null texts count no bytes; each row counts one byte more than
its text, as for a line end. Repeated rows are told apart by their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geolens.llm.common import saved, table

SHARDS = 8
# Bytes a boundary may lie off its target, as a share of one shard.
TOLERANCE = 0.002
# The same between two different texts, before a group of equal texts is cut.
GROUP_TOLERANCE = 0.01
# Key prefixes counted in successive rounds; 16 digits tell texts apart.
PREFIXES = (3, 6, 9, 12, 16, 19, 22, 25, 28, 32, 36, 40, 44, 48)
TEXT_DIGITS = 16
# Sorts after every hex digit, so ``prefix + END`` bounds all keys with that prefix.
END = "g"
# Rows numbered together when slots are given out.
ROWS_PER_CELL = 4000


def _digits(*cols) -> Column:
    return F.lpad(F.hex(F.xxhash64(*cols)), 16, "0")


def shard_boundaries(keyed: DataFrame, shards: int) -> list[str]:
    """Keys at which shards 1 to ``shards - 1`` begin; ``keyed`` has ``_key`` and ``size``."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    # Per boundary still searched for: the prefix it lies in and the bytes below that prefix.
    searched = {i: ("", 0) for i in range(1, shards)} if total else {}
    found: dict[int, str] = {}
    for digits in PREFIXES:
        if not searched:
            break
        ranges = sorted({p for p, _ in searched.values()})
        inside = keyed.where(F.substring("_key", 1, len(ranges[0])).isin(ranges)) if ranges[0] else keyed
        probes = inside.groupBy(F.substring("_key", 1, digits).alias("p")).agg(F.sum("size").alias("b")).collect()
        counts = sorted((r["p"], r["b"]) for r in probes)
        allowed = share * (GROUP_TOLERANCE if digits == TEXT_DIGITS else TOLERANCE)
        for i, (prefix, below) in list(searched.items()):
            target = share * i
            for p, size in (c for c in counts if c[0].startswith(prefix)):
                if below + size >= target:
                    break
                below += size
            before, after = target - below, below + size - target
            if min(before, after) <= allowed or digits == PREFIXES[-1]:
                found[i] = p if before <= after else p + END
                del searched[i]
            else:
                searched[i] = (p, below)
    return [found[i] for i in sorted(found)]


def shard_by_bytes(df: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... per shard)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = saved(
        df.select(
            id_col,
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.concat(
                _digits(text), _digits(F.col(id_col), F.lit("id")), _digits(F.monotonically_increasing_id())
            ).alias("_key"),
        ),
        "shard-keys",
    )
    shard = F.lit(0)
    for boundary in shard_boundaries(keyed, shards):
        shard = shard + (F.col("_key") >= boundary).cast("int")
    cells = -(-keyed.count() // ROWS_PER_CELL) or 1
    placed = keyed.withColumn("shard", shard).withColumn("_cell", F.pmod(F.xxhash64("_key"), F.lit(cells)))
    sizes = placed.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    nth = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key"))
    return (
        placed.withColumn("_nth", nth)
        .join(starts, ["shard", "_cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("_start") + F.col("_nth") - 1).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal bytes."""
    placed = shard_by_bytes(table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
