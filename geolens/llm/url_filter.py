"""Filtering URLs by rules and, where no rule fits, by a character language model.

Rules name a host and a path; the longest that fits decides. The URLs they
accept and reject train two variable-order Markov models: the probability of a
character is estimated from its last ``ORDER`` characters, smoothed by the
estimate from one character less, down to the even distribution. A URL without
a rule is judged by the difference of its log-likelihoods per character,
against a threshold half way between the mean of accepted and of rejected URLs.

All counting and scoring is done with joins and aggregates. URLs are compared
by shape (host and path, with every digit as ``0``), and each shape is scored
once. Without accepted or without rejected URLs there is nothing to learn, and
URLs without a rule are allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.common import saved, table

# Verdict, host and path of each rule. A rule also covers subdomains and longer paths.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
ORDER = 4
# Weight of the estimate from the shorter context, in characters seen.
SMOOTHING = 2.0
CHARACTERS = 128
# Rows of one shape are spread over so many tasks.
SALTS = 16
START, END = "\x02", "\x03"


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def ruled(df: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``df`` (with ``host`` and ``path``) and the longest fitting ``rule`` with its ``ruling``."""
    rule = ruling = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, ruling = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruling)
    return df.withColumns({"rule": rule, "ruling": ruling})


def _grams(shapes: DataFrame) -> DataFrame:
    """Each character of each shape with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit(START * ORDER), "shape", F.lit(END))
    places = F.sequence(F.lit(1), F.length("shape") + 1)
    return shapes.select("*", F.explode(F.transform(places, lambda i: F.substring(padded, i, ORDER + 1))).alias("gram"))


def model(shapes: DataFrame) -> DataFrame:
    """``(gram, gain)``: log of accepted over rejected probability of each gram's last character.

    ``shapes`` has ``shape`` and the counts ``accepted`` and ``rejected``.
    """
    sides = ("accepted", "rejected")
    full = saved(_grams(shapes).groupBy("gram").agg(*(F.sum(c).alias(c) for c in sides)), "grams")
    shorter = None
    for order in range(ORDER + 1):
        last = F.substring("gram", ORDER + 1 - order, order + 1)
        grams = full.groupBy(last.alias("gram")).agg(*(F.sum(c).alias(c) for c in sides))
        before = grams.groupBy(F.substring("gram", 1, order).alias("context")).agg(*(F.sum(c).alias(f"all_{c}") for c in sides))
        grams = grams.withColumn("context", F.substring("gram", 1, order)).join(before, "context")
        if shorter is None:
            grams = grams.withColumns({f"less_{c}": F.lit(1.0 / CHARACTERS) for c in sides})
        else:
            grams = grams.withColumn("shorter", F.substring("gram", 2, order)).join(shorter, "shorter")
        chance = {
            c: (F.col(c) + SMOOTHING * F.col(f"less_{c}")) / (F.col(f"all_{c}") + SMOOTHING) for c in sides
        }
        estimates = saved(grams.select("gram", *(p.alias(f"less_{c}") for c, p in chance.items())), f"order-{order}")
        shorter = estimates.withColumnRenamed("gram", "shorter")
    return estimates.select("gram", F.log(F.col("less_accepted") / F.col("less_rejected")).alias("gain"))


def judge_urls(df: DataFrame, rules: list[tuple[str, str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``score`` (null where a rule fits) and ``verdict``.

    Columns of ``df`` with these names are replaced. If no URL is accepted by a
    rule, or none rejected, there is nothing to compare with and the other URLs are
    allowed.
    """
    host, path = host_and_path(F.col(url_col))
    made = ["host", "path", "rule", "score", "verdict"]
    pages = ruled(df.withColumns({"host": host, "path": path}).drop("rule", "score", "verdict"), rules)
    pages = pages.withColumn("_shape", F.translate(F.concat("host", "path"), "123456789", "0" * 9))
    shapes = saved(
        pages.groupBy(F.col("_shape").alias("shape")).agg(
            F.count_if(F.col("ruling") == "allow").alias("accepted"),
            F.count_if(F.col("ruling") == "block").alias("rejected"),
        ),
        "shapes",
    )
    scored = _grams(shapes).join(model(shapes), "gram").groupBy("shape", "accepted", "rejected")
    scored = saved(scored.agg(F.avg("gain").alias("score")), "scored")
    means = scored.agg(*(F.sum(F.col("score") * F.col(c)) / F.nullif(F.sum(c), F.lit(0)) for c in ("accepted", "rejected"))).first()
    threshold = sum(means) / 2 if None not in tuple(means) else float("-inf")
    spread = scored.select(
        F.col("shape").alias("_shape"), "score", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    open_ = pages.where("ruling IS NULL").withColumn("_salt", (F.rand(0) * SALTS).cast("int"))
    judged = open_.join(spread, ["_shape", "_salt"], "left").withColumn(
        "verdict", F.when(F.col("score") < threshold, "block").otherwise("allow")
    )
    decided = pages.where("ruling IS NOT NULL").withColumns({"score": F.lit(None).cast("double"), "verdict": F.col("ruling")})
    columns = [*(c for c in df.columns if c not in made), *made]
    return judged.select(*columns).unionByName(decided.select(*columns))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
