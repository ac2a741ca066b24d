"""Skew-safe equi-joins: the pairs of a hot key are dealt over many tasks.

A single key (one channel, one broadcast account) may hold a large share of
all rows. In a plain shuffle join every row of that key lands in one task, and
its work is the number of left rows times the number of right rows. Here both
sides are counted per key first (aggregates that combine map-side). A side with
``n`` rows of a key is cut into ``ceil(n / BLOCK_ROWS)`` parts by a hash of a
column, and each left part meets each right part as a join key of its own. So
every pair still meets exactly once, and no join key holds much more than
``BLOCK_ROWS`` squared pairs, however large the channel. A row is copied once
for each part of the other side, at most once per ``BLOCK_ROWS`` pairs built.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key and side that meet those of the other side in one task.
BLOCK_ROWS = 4_000
# Rows of a table for each task that pairs them.
ROWS_PER_TASK = 25_000


def tasks_for(table: DataFrame) -> int:
    """Tasks to pair the rows of ``table`` in, which is read from files and so counted without computing it.

    They grow with the table, so that the rows that one task sorts do not.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_PER_TASK))


def parts_per_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Keys with more than ``BLOCK_ROWS`` rows and the number of parts to cut them into.

    At most ``rows / BLOCK_ROWS`` keys qualify, so the result is small.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias(name)
    return df.groupBy(*keys).agg(parts).where(F.col(name) > 1)


def _dealt(df: DataFrame, hot: DataFrame, keys: list[str], own: str, other: str, spread_by: str) -> DataFrame:
    """Rows with the part of their own side and a copy for every part of the other."""

    def parts(name: str) -> Column:
        return F.coalesce(F.col(name + "_parts"), F.lit(1))

    # Broadcast, or every row would be shuffled once more only to learn its parts.
    rows = df.join(F.broadcast(hot), keys, "left")
    rows = rows.withColumn(own, F.pmod(F.xxhash64(spread_by), parts(own)).cast("int"))
    rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), parts(other) - 1)))
    return rows.drop(own + "_parts", other + "_parts")


def block_join(
    left: DataFrame, right: DataFrame, keys: list[str], left_col: str, right_col: str, tasks: int | None = None
) -> DataFrame:
    """Inner equi-join on ``keys`` with the pairs of hot keys split across tasks.

    ``left_col`` and ``right_col`` are columns that spread a key's rows evenly
    (a user id, say). Result columns are those of a plain ``left.join(right, keys)``.
    Without ``tasks`` (see :func:`tasks_for`) Spark chooses their number by the bytes
    shuffled, which say little about the rows and less about the pairs.
    """
    hot = parts_per_key(left, keys, "_left_parts").join(parts_per_key(right, keys, "_right_parts"), keys, "full")
    dealt_left = _dealt(left, hot, keys, "_left", "_right", left_col)
    dealt_right = _dealt(right, hot, keys, "_right", "_left", right_col)
    keys = [*keys, "_left", "_right"]
    if tasks:
        dealt_left, dealt_right = dealt_left.repartition(tasks, *keys), dealt_right.repartition(tasks, *keys)
    return dealt_left.join(dealt_right, keys).drop("_left", "_right")
