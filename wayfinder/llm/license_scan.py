"""Known licence texts among documents, by a digest of their canonical form.

Canonical texts have lower-case words separated by single blanks: copyright lines are gone,
signs and line breaks count as blanks, and equivalent spellings are one.  A text is a licence
if the digest of its canonical form is that of a known one.  Both a whole document and each of
its lines are such texts, since a notice usually takes a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfinder.llm.licence_digests import FULL_TEXTS

#: Licence notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
]

#: Equivalent spellings, as words of canonical text.
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("non commercial", "noncommercial"), ("creative commons", "cc"), ("v", "version"),
    ("organisation", "organization"), ("favour", "favor"),
]

#: Each text of ``FULL_TEXTS`` and ``NOTICES`` has one of these in its canonical form, which no
#: spelling changes, so texts and lines without them need no digest.
MARKS = r"(?i)licen|warrant"

#: Lines that name a holder.  Lines of running text can begin with "copyright" or "(c)" too.
_COPYRIGHT = (
    r"(?im)^[^\p{L}\p{N}\r\n]*(?:copyright\b(?!\W+(?:notices?|holders?|owners?|ownership|laws?|lines?|disclaimers?|interests?"
    r"|licen[cs]es?|treaty|permission|resulting|status|doctrines|patent|like|of|and|or|on|in|is"
    r"|the (?:software|library|program))\b)|\(c\)(?=\W*(?:[0-9]{4}|copyright))|©|all rights reserved).*$"
)


def canonical(text: Column) -> Column:
    """Words in lower case between single blanks, without copyright lines."""
    text = F.regexp_replace(text, _COPYRIGHT, " ")
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(text, " +", " "))


def known_digests(spark: SparkSession, licences: list[tuple[str, str]]) -> DataFrame:
    """Digest and licence id of these and the full texts; of equal texts the first id counts."""
    listed = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(licences)], "place int, licence string, text string"
    )
    known = listed.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence", "place")
    full = spark.createDataFrame(
        [(digest, name, len(licences) + i) for i, (name, digest) in enumerate(FULL_TEXTS)],
        "digest string, licence string, place int",
    )
    return known.union(full).groupBy("digest").agg(
        F.min_by("licence", "place").alias("licence")
    )


def find_licences(docs: DataFrame, key: str, text: str = "text",
                  licences: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """For each ``key`` value: ``document_licence`` if a whole text is a licence, and
    ``notices``, the licences of single lines, sorted.

    Rows with one key are looked at together, those without a key too.  Null and empty texts
    have no licence.
    """
    given = docs.sparkSession.createDataFrame(licences, "licence string, text string")
    all_marked = licences is NOTICES or given.where(~canonical(F.col("text")).rlike(MARKS)).isEmpty()

    def marked(part: Column) -> Column:
        return part.rlike(MARKS) if all_marked else part.isNotNull()

    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text")))
    lines = F.transform(
        F.filter(F.split("text", r"\R"), marked),
        lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")),
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(marked(F.col("text"))).select(
        "key", F.explode(F.concat(whole, lines)).alias("part")
    )
    hashed = texts.select("key", "part.whole", F.sha2(canonical(F.col("part.text")), 256).alias("digest"))
    found = hashed.join(F.broadcast(known_digests(docs.sparkSession, licences)), "digest")
    licensed = found.groupBy("key").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("document_licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )
    keys = docs.select(F.col(key).alias("key"))
    return keys.join(licensed, keys["key"].eqNullSafe(licensed["key"]), "left").select(
        keys["key"].alias(key),
        "document_licence",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
    )
