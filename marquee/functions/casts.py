"""Conversions of text columns.

Strict conversions stop the job on the first value they cannot read, as a
cleaning step that must not silently lose data should; the checks they use
are exposed so that a report can list the offending values first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional sign, ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Decimal numbers: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Calendar dates written YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_whole_number(text: Column) -> Column:
    """Optional sign and ASCII digits, within BIGINT."""
    return F.coalesce(text.rlike(WHOLE_NUMBER) & text.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_number(text: Column) -> Column:
    """A decimal number, optionally with an exponent."""
    return F.coalesce(text.rlike(DECIMAL_NUMBER) & text.try_cast("double").isNotNull(), F.lit(False))


def is_iso_date(text: Column) -> Column:
    """A real date written YYYY-MM-DD."""
    return F.coalesce(
        text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False)
    )


def _fail(name: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot convert {name}: "), F.coalesce(text, F.lit("null"))))


def strict_bigint(text: Column, name: str) -> Column:
    """Whole-number text to BIGINT; null or unreadable text stops the job."""
    return F.when(is_whole_number(text), text.try_cast("bigint")).otherwise(_fail(name, text))


def strict_double(text: Column, name: str) -> Column:
    """Decimal text to DOUBLE; null stays null, unreadable text stops the job."""
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(is_decimal_number(text), text.try_cast("double"))
        .otherwise(_fail(name, text))
    )


def strict_date(text: Column, name: str) -> Column:
    """YYYY-MM-DD text to DATE; null stays null, anything else stops the job."""
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(is_iso_date(text), F.try_to_date(text, "yyyy-MM-dd"))
        .otherwise(_fail(name, text))
    )


def to_flag(text: Column, true_value: str = "True") -> Column:
    """True only for exactly ``true_value``; anything else, null included, is false."""
    return text.eqNullSafe(F.lit(true_value))


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds to TIMESTAMP_NTZ in UTC, whatever the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
