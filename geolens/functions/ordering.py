"""Ordering keys for "latest row" and "first row" per group.

Picking one row per key is done with ``max``/``min`` over a struct whose
leading fields are the sort key. This is an ordinary aggregate, so Spark
combines it map-side before the shuffle: a user with a third of all rows sends
one partial result per task instead of all their rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_asc(c) -> list[Column]:
    """Sort-key fields that order ``c`` ascending with nulls after values."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def latest_key(ts="ts", tiebreak="message_id") -> list[Column]:
    """Fields for ``max``: latest ``ts``, then highest ``tiebreak``.

    Struct comparison ranks null below any value, so under ``max`` a null
    tiebreak loses to a present one: the descending, nulls-last order.
    """
    return [F.col(ts).alias("_k_ts"), F.col(tiebreak).alias("_k_tb")]


def latest_by(payload: list[Column], key: list[Column]) -> Column:
    """Aggregate column: the payload of the row with the greatest key."""
    return F.max(F.struct(*key, *payload))


def earliest_by(payload: list[Column], key: list[Column]) -> Column:
    """Aggregate column: the payload of the row with the smallest key."""
    return F.min(F.struct(*key, *payload))


def top1_per_key(df, keys: list[str], order: list[Column], ties: bool = False):
    """First row per key in ``order``; with ``ties`` every row tied for first.

    ``row_number``/``rank`` filtered to 1, which Spark plans as a
    ``WindowGroupLimit`` that trims each partition before the shuffle. For a
    single best row per key where the order is a plain key, prefer
    :func:`latest_by`/:func:`earliest_by`, which combine map-side.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    rank = F.rank() if ties else F.row_number()
    return df.withColumn("_top", rank.over(w)).where(F.col("_top") == 1).drop("_top")
