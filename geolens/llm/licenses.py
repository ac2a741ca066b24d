"""License of every file in a tree, from its own notice or the nearest directory above.

A file's own notice decides. The best of these counts:

* an SPDX tag, whose expression is taken as written;
* licence files as a whole, compared with full licence texts;
* lines that mention licensing, compared with short notices;
* the licence under which the text puts itself ("this file is released under
  ...", also across line ends), and the one in a licence file's title.

A licence that is only mentioned, such as that of another project, decides nothing.

Texts are compared by the cosine of their TF-IDF vectors; words outside the
templates count as the rarest. Vectors stay sparse: texts are joined with the
template words they contain.

A file without a notice takes the license of the nearest directory, going up,
that has a licence file (``LICENSE``, ``COPYING``, ``NOTICE``, with any
extension). A licence file that is not recognised is ``unknown``, and so is what
lies below it. A ``NOTICE`` that does not speak of licensing only gives credits
and decides nothing.

Paths use ``/``. Rows with the same path count as one file. Null texts have no
notice; files without a path have no directory.
"""

from __future__ import annotations

import math
import re
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolens.llm.common import saved

# License identifiers and the notices that name them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
# A line without any of these stems is no notice.
STEMS = r"(?i)licen[cs]|permi(t|ssion)|redistribut|copying"
# Names of licenses with their versions; any signs and line ends may stand between the words.
_VERSION = r"\W+(?:as\W+published\W+by\W+the\W+free\W+software\W+foundation\W+)?(?:either\W+)?(?:version\W+|v\W*)?"
NAMES = [
    ("Apache-2.0", rf"\bapache\W+(?:software\W+)?licen[cs]e{_VERSION}2(?:\.0)?\b|\bapache-2\.0\b"),
    ("MIT", r"\bmit\W+licen[cs]e\b"),
    ("GPL-3.0", rf"\bgnu\W+general\W+public\W+licen[cs]e{_VERSION}3\b|\bgpl[- ]?v?3\b"),
    ("GPL-2.0", rf"\bgnu\W+general\W+public\W+licen[cs]e{_VERSION}2\b|\bgpl[- ]?v?2\b"),
    ("LGPL-3.0", rf"\bgnu\W+lesser\W+general\W+public\W+licen[cs]e{_VERSION}3\b|\blgpl[- ]?v?3\b"),
    ("LGPL-2.1", rf"\bgnu\W+lesser\W+general\W+public\W+licen[cs]e{_VERSION}2\.1\b|\blgpl[- ]?v?2\.1\b"),
    ("AGPL-3.0", rf"\bgnu\W+affero\W+general\W+public\W+licen[cs]e{_VERSION}3\b|\bagpl[- ]?v?3\b"),
    ("MPL-2.0", rf"\bmozilla\W+public\W+licen[cs]e{_VERSION}2\.0\b|\bmpl[- ]?v?2\.0\b"),
    ("BSD-3-Clause", r"\bbsd\W+3\W+clause\b|\b3\W+clause\W+bsd\b"),
    ("BSD-2-Clause", r"\bbsd\W+2\W+clause\b|\b2\W+clause\W+bsd\b"),
    ("CC-BY-4.0", r"\bcc\W+by\W+4\.0\b|\bcreative\W+commons\W+attribution\W+4\.0\b"),
    ("CC-BY-NC-4.0", r"\bcc\W+by\W+nc\W+4\.0\b|\bcreative\W+commons\W+attribution\W+noncommercial\W+4\.0\b"),
]
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
# Every text that one of the names fits has one of these, which are quicker to look for.
NAME_STEMS = STEMS + r"|gpl|\bmpl[- ]?v?2|apache-2|clause|creative\W+commons|\bcc\W+by"
UNKNOWN = "unknown"
# A license named within so many characters of a licence file's start is its title and decides.
TITLE = 80
# Where a text puts itself under a license, whose name follows at once.
OWN_GRANT = (
    r"(?i)(?:\A\W{0,20}|\.\W{1,20}|\b(?:this|these)\b[^.,;:]{0,200}?\W|\bit\W{1,9}(?=under\W{1,9}the\W{1,9}terms))"
    r"(?:(?:is|are|was|were)\W{1,9})?(?:(?:licen[cs]ed|released|distributed|published|available)\W{1,9})?"
    r"under\W{1,9}(?:the\W{1,9})?(?:terms\W{1,9}of\W{1,9}(?:the\W{1,9})?)?"
)
# Characters after a grant in which the license's name and version lie.
GRANTED = 160
LEAST_COSINE = 0.7
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[^/]*)?$"
NOTICE_FILE = r"(?i)(^|/)notice(\.[^/]*)?$"
WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def _template_words(templates: list[tuple[str, str]]) -> tuple[list[tuple], float]:
    """``(number, license, word, weight)`` with unit vectors, and the weight of unknown words."""
    texts = [set(re.findall(WORD, text.lower())) for _, text in templates]
    rarity = {w: 1 + math.log((1 + len(texts)) / (1 + sum(w in t for t in texts))) for t in texts for w in t}
    rows = []
    for k, words in enumerate(texts):
        norm = math.sqrt(sum(rarity[w] ** 2 for w in words))
        rows += [(k, templates[k][0], w, rarity[w], rarity[w] / norm) for w in sorted(words)]
    return rows, 1 + math.log(1 + len(texts))


def full_texts() -> list[tuple[str, str]]:
    """Identifier and full text of the licenses that come with this package."""
    folder = package_files("geolens.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def _most_similar(lines: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``(key, best)`` for each distinct ``line`` that is similar to a template; ``key`` is its hash."""
    rows, unknown = _template_words(templates)
    weights = lines.sparkSession.createDataFrame(
        rows, "template int, license string, word string, rarity double, weight double"
    )
    words = lines.dropDuplicates(["key"]).select(
        "key", F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(f"({WORD})"), F.lit(1))).alias("words")
    )
    known = F.broadcast(weights.select("word", "rarity").distinct())
    norm = words.select("key", F.explode("words").alias("word")).join(known, "word", "left").groupBy("key").agg(
        F.sqrt(F.sum(F.pow(F.coalesce("rarity", F.lit(unknown)), F.lit(2)))).alias("norm")
    )
    shared = words.select("key", F.explode("words").alias("word")).join(F.broadcast(weights), "word")
    cosine = shared.groupBy("key", "template", "license").agg(F.sum(F.col("rarity") * F.col("weight")).alias("dot"))
    return (
        cosine.join(norm, "key")
        .withColumn("similarity", F.col("dot") / F.col("norm"))
        .where(F.col("similarity") >= LEAST_COSINE)
        .groupBy("key")
        .agg(F.max(F.struct("similarity", "license")).alias("best"))
    )


def _named(path: Column, text: Column) -> Column:
    """The license of the SPDX tag, a licence file's title or the first own grant, as ``(similarity, license)``."""
    tag = F.regexp_extract(text, SPDX_TAG, 1)
    heading = F.substring(text, 1, TITLE + GRANTED)
    places = F.array(*(
        F.struct(F.regexp_instr(heading, F.lit(f"(?i){name}")).alias("place"), F.lit(license).alias("license"))
        for license, name in NAMES
    ))
    title = F.array_min(F.filter(places, lambda p: p["place"].between(1, TITLE)))["license"]
    grants = F.regexp_extract_all(text, F.lit(rf"{OWN_GRANT}((?s:.{{1,{GRANTED}}}))"), F.lit(1))
    licenses = F.transform(
        grants, lambda g: F.coalesce(*(F.when(g.rlike(rf"(?i)\A(?:{name})"), license) for license, name in NAMES))
    )
    sure = F.coalesce(F.nullif(tag, F.lit("")), F.when(path.rlike(LICENSE_FILE), title))
    license = F.coalesce(sure, F.get(F.filter(licenses, lambda x: x.isNotNull()), F.lit(0)))
    similarity = F.when(sure.isNotNull(), F.lit(1.0)).otherwise(F.lit(LEAST_COSINE))
    return F.when(license.isNotNull(), F.struct(similarity.alias("similarity"), license.alias("license")))


def notices(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(path, license, similarity)``: the best matching notice of each file that has one."""
    speaking = files.where(F.col("text").rlike(NAME_STEMS))
    lines = speaking.select("path", F.explode(F.split("text", "\n")).alias("line"))
    # A notice that many files share is compared once.
    key = F.xxhash64("line").alias("key")
    lines = saved(lines.where(F.col("line").rlike(STEMS)).distinct().select("*", key), "license-lines")
    whole = files.where(F.col("path").rlike(LICENSE_FILE) & F.col("text").isNotNull())
    whole = saved(whole.select("path", F.col("text").alias("line")).select("*", key), "license-files")
    found = [units.join(_most_similar(units, known), "key").select("path", "best")
             for units, known in ((lines, templates), (whole, full_texts()))]
    named = speaking.select("path", _named(F.col("path"), F.col("text")).alias("best")).where("best IS NOT NULL")
    return found[0].unionByName(found[1]).unionByName(named).groupBy("path").agg(F.max("best").alias("best")).select(
        "path", "best.license", "best.similarity"
    )


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(path, license, similarity, inherited_from)`` for every path in ``files`` (``path``, ``text``)."""
    own = saved(notices(files, templates), "notices")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    paths = files.groupBy("path").agg(F.max(F.coalesce(F.col("text").rlike(STEMS), F.lit(False))).alias("speaks"))
    decides = F.col("path").rlike(LICENSE_FILE) & (~F.col("path").rlike(NOTICE_FILE) | F.col("speaks"))
    paths = paths.join(own, "path", "left").select(
        "path", F.coalesce("license", F.when(decides, F.lit(UNKNOWN))).alias("license"), "similarity"
    )
    granted = paths.where("license IS NOT NULL").where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.max(F.struct("similarity", "license")).alias("grant")
    )
    # Every directory above the file; the longest that grants a license is the nearest.
    above = paths.where("license IS NULL").select("path", F.split(folder, "/").alias("parts")).select(
        "path",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.size("parts")), lambda n: F.array_join(F.slice("parts", 1, n), "/"))
        ).alias("folder"),
    )
    nearest = above.distinct().join(granted, "folder").groupBy("path").agg(
        F.max(F.struct(F.length("folder").alias("depth"), "folder", "grant")).alias("near")
    )
    return paths.join(nearest, "path", "left").select(
        "path",
        F.coalesce("license", "near.grant.license").alias("license"),
        "similarity",
        F.col("near.folder").alias("inherited_from"),
    )
