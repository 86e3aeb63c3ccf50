"""Licence scan: look up whole texts and whole lines among known licence texts by digest.

Texts are brought to a canonical form first, so that copies that differ only in case, punctuation,
line breaks, copyright lines or equivalent spellings share one digest.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN_TEXTS = Path(__file__).parent / "licences"

# One-line statements by which files declare a licence, with the licence's SPDX identifier.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under CC0 1.0.": "CC0-1.0",
}

# Spellings that count as the same word, after lower-casing.
SPELLINGS = {
    "licence": "license",
    "sublicence": "sublicense",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "per cent": "percent",
    "noninfringement": "non infringement",
    "merchantibility": "merchantability",
}

COPYRIGHT_LINE = r"^(portions )?(c )?copyright( c)?( \d{4}| year|$)|^c \d{4}|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case, words only, without blank and copyright lines."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    words = reduce(lambda c, s: F.replace(c, F.lit(s[0]), F.lit(s[1])), SPELLINGS.items(), words)
    lines = F.transform(F.split(words, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(COPYRIGHT_LINE))


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_licences(spark: SparkSession, extra: dict[str, str] | None = None) -> DataFrame:
    """(digest, licence) of the known texts and notices; ``extra`` maps further texts to names."""
    texts = {p.read_text(encoding="utf-8"): p.stem for p in sorted(KNOWN_TEXTS.glob("*.txt"))}
    rows = list((texts | NOTICES | (extra or {})).items())
    known = spark.createDataFrame(rows, "text string, licence string")
    return (known.select(digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest"), "licence")
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id, text_digest, licence, notices.

    ``licence`` names the known licence that the whole text equals in canonical form, else null;
    ``notices`` lists the licences that single lines of the text declare, sorted, or is empty. A
    null, empty or wordless text has neither. Repeated rows give one row. The known texts are a
    fixed list shipped with the library, so their digests are broadcast.
    """
    known = known_licences(docs.sparkSession, extra)
    texts = docs.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    texts = texts.select("doc_id", "lines", digest(F.array_join("lines", " ")).alias("text_digest"))
    units = texts.select("doc_id", "text_digest", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text_digest").alias("digest"))),
        F.transform(F.array_distinct("lines"), lambda x: F.struct(F.lit(False).alias("whole"), digest(x).alias("digest"))),
    )).alias("unit")).select("doc_id", "text_digest", "unit.*")
    found = units.join(F.broadcast(known), "digest", "left")
    return found.groupBy("doc_id", "text_digest").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
