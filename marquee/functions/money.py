"""Free-text money to dollar amounts.

Infobox budgets and box-office figures are written as ``$21.5 million``,
``US$ 1.5 Billion``, ``$2,700,000`` or ranges such as ``$10–12 million``.
Two written forms are recognised; everything else is unknown (null).
Patterns use Java regex flags so that ``\\s`` and ``\\d`` cover Unicode like
Python's ``re``: ``(?U)`` for Unicode classes, ``(?d)`` so that ``.`` stops
only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Form one: "$123.4 million" or "billion", with the misspellings millon/billon.
MONEY_FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# Form two: "$123,456,789" -- one to three digits, then groups of three.
MONEY_FORM_TWO = r"\$\s*\d{1,3}(?:[,\.]\d{3})+"
# A range "$10–12 million": from the first "$" to the last hyphen, en dash or
# em dash on that line that is not followed by a lowercase letter.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"
# A citation mark such as "[3]" and the white space after it.
CITATION_MARK = r"\[\d+\]\s*"

# Unicode \s and \d as in Python; "." stops only at a line feed.
FLAGS = "(?U)(?d)"


def collapse_range(text: Column) -> Column:
    """Replace the first range on the text's first line holding a ``$`` by ``$``.

    Keeps the upper end of ``$10–12 million``; greedy, so a later dash as in
    ``(1990-91)`` swallows the amount.
    """
    return F.regexp_replace(text, F.lit(FLAGS + r"^([^$]*?)" + MONEY_RANGE), F.lit(r"$1\$"))


def strip_citations(text: Column) -> Column:
    """Remove citation marks like ``[3]`` and the white space after them."""
    return F.regexp_replace(text, F.lit(FLAGS + CITATION_MARK), F.lit(""))


def money_token(text: Column) -> Column:
    """The leftmost money expression in the text, form one winning at equal start."""
    pattern = f"{FLAGS}(?i)(?:{MONEY_FORM_ONE}|{MONEY_FORM_TWO})"
    return F.regexp_extract(text, pattern, 0)


def has_form_one(text: Column) -> Column:
    """Whether the text holds a '$N million/billion' form anywhere (case ignored)."""
    return text.rlike(f"{FLAGS}(?i){MONEY_FORM_ONE}")


def has_form_two(text: Column) -> Column:
    """Whether the text holds a '$N,NNN,NNN' form anywhere."""
    return text.rlike(f"{FLAGS}(?i){MONEY_FORM_TWO}")


def token_to_dollars(token: Column) -> Column:
    """Dollar value of one money token; null for an empty or unreadable token."""
    number = F.regexp_extract(token, FLAGS + r"(\d[\d.,]*)", 1)
    unit = F.lower(F.right(token, F.lit(7)))
    scale = F.when(unit.endswith("on") & unit.contains("m"), 1e6).when(unit.endswith("on"), 1e9).otherwise(1.0)
    return F.replace(number, F.lit(","), F.lit("")).try_cast("double") * scale


def parse_money(text: Column, citations: bool = False) -> Column:
    """Free text to a dollar amount: collapse a range, optionally drop citations, read the token."""
    cleaned = collapse_range(text)
    if citations:
        cleaned = strip_citations(cleaned)
    return token_to_dollars(money_token(cleaned))


def add_dollars(df: DataFrame, text: str, out: str, citations: bool = False) -> DataFrame:
    """Add ``out``, the dollar amount of the text column ``text``.

    The token is computed in its own projection: it is read four times by
    the conversion, and the optimizer keeps a non-trivial expression that is
    read several times in a projection of its own instead of inlining it.
    """
    cleaned = collapse_range(F.col(text))
    if citations:
        cleaned = strip_citations(cleaned)
    return df.withColumn(out, money_token(cleaned)).withColumn(out, token_to_dollars(F.col(out)))
