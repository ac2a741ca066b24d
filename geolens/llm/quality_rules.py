"""Quality rules whose thresholds follow each language and source.

Per document, counts of words, symbols, repeated lines and repeated word
triples are taken from the whole text with built-in functions. Two base rules
are fixed. The others compare a document's rates with its peers: mergeable KLL
quantile sketches hold the distribution of each rate per language and source,
and a rate is an outlier beyond its group's upper quartile plus
``SPREADS`` times the distance from the median to that quartile. Where much of
a source is junk, the junk sets these quantiles, so the limit is also bounded by
``LOW_SPREADS`` times the distance between two low quantiles, which junk of up to
half the source does not reach. It is never less than a small slack above the
higher of the two. Unlike a fixed cutoff this follows languages and sources that
differ, and unlike "drop the worst 5 %" it drops nothing from a clean group.
Sources with few documents use their language's sketch, merged from those of its
sources.

Null texts have no words. Null languages and sources form a group of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.common import SPACES, keep_rows, let, row_key, saved, table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
SYMBOLS = r"[#*$%&|<>]"
# Rates judged against the group, with the least slack over the group's usual rate.
RATES = {"symbol_rate": 0.1, "line_rate": 0.4, "repeat_rate": 0.35, "length_rate": 2.5}
SPREADS = 6.0
# For a normal or an exponential distribution this bound lies near the other or above it.
LOW_SPREADS = 12.0
# Documents a source needs for thresholds of its own.
MIN_GROUP = 200


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice in the text.

    Each window of three words becomes one number: its hash above, its position
    in the low bits. After sorting, equal windows are neighbours.
    """

    def covered(windows: Column, bits: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)

        last = F.size(windows) - 1
        repeated = F.filter(
            windows,
            lambda x, k: F.when(k > 0, same(x, windows[k - 1])).otherwise(False)
            | F.when(k < last, same(x, windows[k + 1])).otherwise(False),
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        places = F.array_sort(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
        three = F.lit(3).cast("long")

        def total(p: Column) -> Column:
            new = F.transform(p, lambda x, k: F.when(k > 0, F.least(three, x - p[k - 1])).otherwise(three))
            return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(places, total)

    def windows(w: Column, bits: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(w) - 3),
                lambda i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(
                    i.cast("long")
                ),
            )
        )

    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w).cast("long")))
        return F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(
            let(windows(w, bits), lambda s: covered(s, bits))
        )

    return let(words, count)


def text_counts(text: Column) -> dict[str, Column]:
    """The base counts of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    per_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return {
        "_words": per_words,
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))),
    }


def measured(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per row of ``df``: id, group, counts and rates."""
    counts = text_counts(F.col(text_col))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return df.select(
        id_col,
        row_key(id_col, text_col).alias("row_key"),
        F.coalesce(F.col("lang"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source"), F.lit("")).alias("source"),
        *(c.alias(n) for n, c in counts.items()),
    ).select(
        id_col, "row_key", "lang", "source", "_words.*", "n_symbols",
        (F.col("_lines.n") - F.col("_lines.d")).cast("long").alias("n_dup_lines"), F.col("_lines.n").alias("n_lines"),
    ).withColumns({
        "symbol_rate": F.col("n_symbols") / words,
        "line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "length_rate": F.col("word_chars") / words,
    })


def thresholds(measures: DataFrame) -> DataFrame:
    """``(lang, source, max_<rate>...)`` from quantile sketches."""
    sketched = measures.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATES)
    )
    by_lang = sketched.groupBy("lang").agg(*(F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATES))

    def limit(rate: str, slack: float) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(rate)).otherwise(F.col(f"lang_{rate}"))
        low, usual, middle, upper = (
            F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.4, 0.5, 0.75)
        )
        outlier = F.least(upper + SPREADS * (upper - middle), usual + LOW_SPREADS * (usual - low))
        return F.greatest(usual + slack, outlier).alias(f"max_{rate}")

    return sketched.join(by_lang, "lang").select("lang", "source", *(limit(r, s) for r, s in RATES.items()))


def judge(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``df``."""
    measures = saved(measured(df, id_col, text_col), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    usual = F.lit(True)
    for rate in RATES:
        usual = usual & (F.col(rate) <= F.col(f"max_{rate}"))
    return (
        measures.join(thresholds(measures), ["lang", "source"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & usual)
    )


def drop_low_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that pass, with their columns unchanged."""
    return keep_rows(df, judge(df, id_col, text_col).where("kept"), id_col, text_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
