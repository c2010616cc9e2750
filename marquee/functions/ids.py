"""Film-database ids inside links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "tt" and seven ASCII digits; an eight-digit id yields its first seven digits.
IMDB_ID = r"tt[0-9]{7}"


def extract_pattern(text: Column, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in the text, null when there is none."""
    token = F.regexp_extract(text, pattern, 0)
    return F.when(token != "", token)


def imdb_id(link_text: Column) -> Column:
    """The film-database id inside a link text."""
    return extract_pattern(link_text, IMDB_ID)
