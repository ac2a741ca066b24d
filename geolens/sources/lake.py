"""The event lake: writing the log and its derived tables, merging deliveries.

Writes go through Spark's file committer, so a failed or retried task never
leaves partial files in the result. Tables that must be replaced as a whole
are written to a staging folder first and then moved into place
(:func:`publish`), so readers see either the previous table or the new one.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.schemas import EVENT_PAYLOAD, FLAT_EVENT_COLUMNS
from geolens.sources.events import flatten_raw

# ---------------------------------------------------------------------------
# File-system helpers (Hadoop FileSystem API, so any cluster store works).


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a work table. Callers pass only tables that they wrote themselves in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _attempt() -> str:
    """Name of one write attempt; names of later attempts sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _side_folder(path: str, kind: str) -> str:
    """Where staged or replaced copies of ``path`` lie: beside it, hidden from Spark's readers."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{kind}/{name}"


def restore(spark: SparkSession, path: str) -> None:
    """Put the newest replaced copy back if a stopped run left nothing at ``path``."""
    if path_exists(spark, path):
        return
    fs, replaced = _fs(spark, _side_folder(path, "_replaced"))
    if fs.exists(replaced):
        copies = sorted(s.getPath().toString() for s in fs.listStatus(replaced))
        if copies:
            fs.rename(_fs(spark, copies[-1])[1], _fs(spark, path)[1])


def publish(spark: SparkSession, staged: str | None, final: str) -> str | None:
    """Move a fully written table from ``staged`` to ``final``; return where the old one went.

    The old table is moved aside, not deleted: how long to keep old copies is
    the operator's choice. Between the two renames there is no table at
    ``final``. If the second one fails, the old table is put back; if the run
    is stopped there, :func:`restore` does so at the next start. With nothing
    staged, the old table is only moved aside.
    """
    fs, final_p = _fs(spark, final)
    retired = None
    if fs.exists(final_p):
        retired = f"{_side_folder(final, '_replaced')}/{_attempt()}"
        retired_p = _fs(spark, retired)[1]
        fs.mkdirs(retired_p.getParent())
        if not fs.rename(final_p, retired_p):
            raise RuntimeError(f"could not move {final} aside")
    if staged is None:
        return retired
    fs.mkdirs(final_p.getParent())
    try:
        moved = fs.rename(_fs(spark, staged)[1], final_p)
    except Exception:
        restore(spark, final)
        raise
    if not moved:
        restore(spark, final)
        raise RuntimeError(f"could not publish {staged} to {final}")
    return retired


def _write_staged(df: DataFrame, path: str, partition_by: list[str] | None) -> str:
    """Write ``df`` to a folder of this attempt alone, so a stopped attempt never blocks the next."""
    staged = f"{_side_folder(path, '_staging')}/{_attempt()}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(staged)
    else:
        df.write.parquet(staged)
    return staged


def replace_table(df: DataFrame, path: str) -> str | None:
    """As :func:`write_replacing`, but returns where the replaced table went, if there was one."""
    restore(df.sparkSession, path)
    return publish(df.sparkSession, _write_staged(df, path, None), path)


def write_replacing(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    before_publish: Callable[[], None] | None = None,
) -> str:
    """Write ``df`` as Parquet replacing ``path`` whole, never partly.

    The table is written under ``<parent>/_staging/`` and moved into place
    only once complete; a run stopped part way leaves ``path`` untouched.
    ``before_publish`` is called in between and may raise to keep the old table.
    """
    restore(df.sparkSession, path)
    staged = _write_staged(df, path, partition_by)
    if before_publish:
        before_publish()
    publish(df.sparkSession, staged, path)
    return path


def write_dates(df: DataFrame, path: str, dates: Iterable[dt.date], partition_by: list[str]) -> str:
    """Replace the given landing dates of a table partitioned by ``date`` first.

    Each date's folder is exchanged whole, so partitions below it that receive
    no rows this time, and dates left without any row, do not keep old ones.
    Dates in ``df`` that are not listed are replaced too; all others stay.
    """
    spark = df.sparkSession
    staged = _write_staged(df, path, partition_by)
    fs, p = _fs(spark, staged)
    written = {s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()}
    for day in sorted(written | {f"date={d.isoformat()}" for d in dates}):
        restore(spark, f"{path}/{day}")
        publish(spark, f"{staged}/{day}" if day in written else None, f"{path}/{day}")
    return path


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions it holds rows for (dynamic partition overwrite).

    The ``rebalance`` hint lets adaptive execution size the files: a large
    partition value is split over several tasks and small ones are
    coalesced, instead of every task writing a file for every value.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


# ---------------------------------------------------------------------------
# Derived tables of the raw log.

_ROW_FIELDS = ["event", "event_type", "lat", "lon"]


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per group of exact copies (ignoring the landing date).

    ``date`` becomes the group's earliest landing date and ``copies`` counts
    its rows. Copies are combined map-side before the shuffle.
    """
    g = raw.groupBy(*_ROW_FIELDS).agg(F.min("date").alias("date"), F.count(F.lit(1)).alias("copies"))
    return g.select("event.*", "event_type", "lat", "lon", "date", "copies").select(*FLAT_EVENT_COLUMNS, "copies")


def merge_update(history: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert a delivery into the history: one row per event identity.

    Identity is ``event.message_id`` when present, otherwise the whole row
    apart from ``date``. The kept version comes from the identity's latest
    landing date -- among versions of that date the greatest by lat, lon and
    message text (nulls lowest), then by the remaining fields -- and ``date``
    is the identity's earliest landing date, so a re-sent row keeps its first
    partition. Merging the same delivery again changes nothing.
    """
    both = history.unionByName(update)
    rest = [f.name for f in EVENT_PAYLOAD.fields if f.name not in ("message_id", "message")]
    # Every field once: the event is put together again from the fields that rank it.
    version = F.struct("date", "lat", "lon", "event.message", *["event." + n for n in rest], "event_type")
    keyed = both.where(F.col("event.message_id").isNotNull())
    by_id = keyed.groupBy(F.col("event.message_id").alias("message_id")).agg(F.max(version).alias("v"), F.min("date").alias("date"))
    event = F.struct(*[F.col(n if n == "message_id" else "v." + n).alias(n) for n in EVENT_PAYLOAD.names])
    by_id = by_id.select(event.alias("event"), "v.event_type", "v.lat", "v.lon", "date")
    unkeyed = both.where(F.col("event.message_id").isNull())
    by_row = unkeyed.groupBy(*_ROW_FIELDS).agg(F.min("date").alias("date"))
    return by_id.unionByName(by_row.select("event", "event_type", "lat", "lon", "date"))


def sample_events(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproducible Bernoulli sample of the raw log, in the flat layout.

    Whether a row is kept is decided by a 64-bit hash of the seed and the
    row's content, so the sample is the same for any partitioning or cluster
    size, copies of a row are decided together, and another seed gives an
    independent sample.
    """
    flat = flatten_raw(raw)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in FLAT_EVENT_COLUMNS])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return flat.where(u < F.lit(float(fraction)))
