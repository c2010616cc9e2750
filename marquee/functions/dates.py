"""Free-text release dates to DATE.

Four written forms are tried at each position, leftmost match first and the
lower form winning at the same position (month names are case-sensitive):

1. ``July 14, 1995`` -- month, a two-digit day starting 1, 2 or 3, year;
2. ``1995-07-14`` -- year, any character, month, any character, day;
3. ``July 1995`` -- first day of that month;
4. ``1995`` -- January 1 of that year.

A day below 10 is not written with two digits in form 1, so ``July 4, 1995``
reads as form 4.  Non-existent dates give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full English month names, January to December.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(MONTHS) + ")"

DATE_FORM_ONE = _MONTH + r"\s[123]\d,\s\d{4}"
DATE_FORM_TWO = r"\d{4}.[01]\d.[123]\d"
DATE_FORM_THREE = _MONTH + r"\s\d{4}"
DATE_FORM_FOUR = r"\d{4}"
DATE_FORMS = (DATE_FORM_ONE, DATE_FORM_TWO, DATE_FORM_THREE, DATE_FORM_FOUR)

# Unicode \s and \d as in Python; "." stops only at a line feed.
FLAGS = "(?U)(?d)"


def has_date_form(text: Column, form: int) -> Column:
    """Whether the text contains a match of form 1 to 4 anywhere."""
    return text.rlike(FLAGS + DATE_FORMS[form - 1])


def date_token(text: Column) -> Column:
    """The leftmost date expression in the text, or ''."""
    return F.regexp_extract(text, FLAGS + "(?:" + "|".join(DATE_FORMS) + ")", 0)


def token_to_date(token: Column) -> Column:
    """Date of one token; the form is told apart by the token's shape.

    A token from ``date_token`` starting with a letter is form 1 when it has a
    comma, else form 3; one of ten characters is form 2 (any separators), one
    of four is form 4.  Its single white-space characters become spaces, and
    ``try_to_date`` gives null for dates that do not exist.
    """
    spaced = F.regexp_replace(token, F.lit(FLAGS + r"\s"), F.lit(" "))
    letter = F.substring(token, 1, 1).rlike("^[A-Z]")
    iso = F.concat_ws("-", F.substring(token, 1, 4), F.substring(token, 6, 2), F.substring(token, 9, 2))
    return (
        F.when(letter & (F.instr(token, ",") > 0), F.try_to_date(spaced, "MMMM dd, yyyy"))
        .when(letter, F.try_to_date(spaced, "MMMM yyyy"))
        .when(F.length(token) == 10, F.try_to_date(iso, "yyyy-MM-dd"))
        .when(F.length(token) == 4, F.try_to_date(token, "yyyy"))
    )


def parse_release_date(text: Column) -> Column:
    """First recognisable release date in free text, or null."""
    return token_to_date(date_token(text))


def add_release_date(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the first recognisable date in the text column ``text``.

    The token gets its own projection, as the conversion reads it many times.
    """
    return df.withColumn(out, date_token(F.col(text))).withColumn(out, token_to_date(F.col(out)))
