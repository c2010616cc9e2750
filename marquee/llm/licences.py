"""Licence scan by canonical digests.

Texts are brought to one canonical form and their digests joined with those of
known licence texts.  A document matches as a whole, or by a line that is a
licence notice.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.names import col
from marquee.session import table_path

#: Licence names and texts: notices by which authors license a work, and licences in full.  Those in the data
#: file stand there with and without the parts that copies often leave out, such as the heading.
LICENCES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n"
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
        "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE.",
    ),
    *((row["name"], row["text"]) for row in map(json.loads, files(__package__).joinpath("licences.jsonl").read_text("utf-8").splitlines())),
)

#: Spellings that count as the same word.
SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("http ", "https "), ("noncommercial", "non commercial"))

#: A line that says whose copyright it is, in lower case; others may begin with the word where a sentence is broken.
COPYRIGHT_LINE = (
    r"^\W*(?:copyright(?!\w|\s*$|\s*[,;.\"-]|\s+(?:holders?|notices?|and|or|owners?|ownership|laws?|licen[sc]es?|on|in|is|are|if|then|permission"
    r"|treaty|patent|statement|those|lines?|disclaimer|interests?|including|resulting|doctrines|more|the software|the library)\b|\s*\(c\)\s+(?:year|yyyy)\s+name)|\(c\)\s*(?:copyright\s*)?\d|©)"
)
#: The clause of BSD licences that names the owner, in canonical form.
OWNER = "neither the name .{1,200}? nor the names of its contributors"


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case, without copyright lines, punctuation and extra spaces; empty lines go."""

    def canonical(line: Column) -> Column:
        plain = F.concat(F.trim(F.regexp_replace(line, "[^\\p{L}\\p{N}]+", " ")), F.lit(" "))
        for spelling, common in SPELLINGS:
            plain = F.replace(plain, F.lit(spelling), F.lit(common))
        return F.trim(plain)

    lines = F.filter(F.split(F.lower(text), "\n"), lambda x: ~x.rlike(COPYRIGHT_LINE))
    return F.filter(F.transform(lines, canonical), lambda x: ~x.isin("", "all rights reserved"))


def _whole(lines: Column) -> Column:
    """A text's canonical lines as one, whoever owns it."""
    return F.regexp_replace(F.array_join(lines, " "), OWNER, "neither owner nor contributors")


def find_licences(
    documents: DataFrame, licences: Sequence[tuple[str, str]] = LICENCES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``licence`` and ``notices`` of every document.

    ``licence`` names the licence whose text the whole document is, if any;
    ``notices`` names, in order and once each, those that one of its lines is.
    A null or empty text matches nothing.  Rows that share a key give one row.
    """
    spark = documents.sparkSession
    whole = _whole(canonical_lines(F.col("text")))
    known = (
        spark.createDataFrame(list(licences), "name string, text string")
        .select(F.sha2(whole, 256).alias("digest"), "name")
        .groupBy("digest")
        .agg(F.min("name").alias("name"))
    )
    lines = documents.select(
        col(key).alias("_key"), F.explode(F.array(canonical_lines(F.coalesce(col(text), F.lit(""))))).alias("lines")
    )
    units = F.concat(
        F.array(F.struct(_whole(F.col("lines")).alias("unit"), F.lit(True).alias("whole"))),
        F.transform("lines", lambda x: F.struct(x.alias("unit"), F.lit(False).alias("whole"))),
    )
    digests = lines.select("_key", F.explode(units).alias("u")).select("_key", "u.whole", F.sha2("u.unit", 256).alias("digest"))
    return (
        digests.join(F.broadcast(known), "digest", "left")  # one row per licence text given
        .groupBy("_key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices"),
        )
        .withColumnRenamed("_key", key)
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(spark.read.parquet(table_path(tables_dir, "documents")))
