"""Exact deduplication of texts, with frequent texts taken out before the shuffle.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one blank. A few texts (boilerplate, mirrored pages) may
make up a large share of a corpus; shuffled by digest, each would land in one
task. So the work is split:

1. A Misra-Gries summary (``freqItems``) with a fixed number of counters finds
   every digest that holds more than ``1 / COUNTERS`` of the rows.
2. An exact count verifies those candidates and names the row that stays. At
   most ``COUNTERS`` rows result, so they are broadcast, and all other rows of
   these groups are settled where they lie.
3. The remaining digests are rare and go through an ordinary shuffle.

Null texts count as empty. Of equal texts the smallest id stays; null ids come
last, and of rows that also share the id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geolens.llm.common import SPACES, saved, table

# Counters of the Misra-Gries summary, and so the most rows ever broadcast.
COUNTERS = 1000


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text with each run of white space as one blank."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " "), 256))


def frequent_winners(digests: DataFrame, id_col: str) -> DataFrame:
    """``(_digest, _winner, _count)`` of the frequent digests, exactly counted."""
    found = digests.stat.freqItems(["_digest"], 1.0 / COUNTERS)
    candidates = found.select(F.explode(found.columns[0]).alias("_digest"))
    return (
        digests.join(F.broadcast(candidates), "_digest", "left_semi")
        .groupBy("_digest")
        .agg(F.min(id_col).alias("_winner"), F.count(F.lit(1)).alias("_count"))
        .where("_count > 1 AND _winner IS NOT NULL")
    )


def _split(digests: DataFrame, winners: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows settled by the broadcast winners, and those that still need comparing."""
    tagged = digests.join(F.broadcast(winners), "_digest", "left")
    loses = F.col("_winner").isNotNull() & F.coalesce(F.col(id_col) > F.col("_winner"), F.lit(True))
    return tagged.where(loses), tagged.where(~loses)


def _by_digest(id_col: str):
    return Window.partitionBy("_digest").orderBy(F.col(id_col).asc_nulls_last())


def mark_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    digests = saved(df.select(id_col, text_digest(text_col).alias("_digest")), "digests")
    winners = saved(frequent_winners(digests, id_col), "frequent")
    settled, rest = _split(digests, winners, id_col)
    group = Window.partitionBy("_digest")
    marked = rest.select(
        id_col,
        F.min(id_col).over(group).alias("keep_id"),
        F.coalesce("_count", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(_by_digest(id_col)) == 1).alias("kept"),
        "_digest",
    ).unionByName(
        settled.select(
            id_col, F.col("_winner").alias("keep_id"), F.col("_count").alias("group_size"),
            F.lit(False).alias("kept"), "_digest",
        )
    )
    return marked.withColumn("text_sha256", F.lower(F.hex("_digest"))).drop("_digest")


def drop_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with their columns unchanged."""
    keyed = df.withColumn("_digest", text_digest(text_col))
    winners = saved(frequent_winners(saved(keyed.select(id_col, "_digest"), "digests"), id_col), "frequent")
    _, rest = _split(keyed, winners, id_col)
    return rest.withColumn("_nth", F.row_number().over(_by_digest(id_col))).where("_nth = 1").select(*df.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier document's text, and which row stands for them."""
    return mark_duplicates(table(spark, data_dir, "documents"))
