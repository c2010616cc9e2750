"""Free-text running times to minutes.

Two forms are looked for, leftmost first and the hour form winning at the
same position (case-sensitive): ``1 hour 42 minutes`` / ``1h 42m`` (hours,
``h`` with optional ``o``, ``u``, ``r``, ``s``, then optional minutes) and
``102 min`` (minutes then ``m``).  Missing parts count as 0; the result is
the minutes of the second form when non-zero, else hours * 60 + minutes.
So unreadable text gives 0 while a missing text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNNING_TIME = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
# Forms that measure how much of the running-time text the parser covers: "N minutes" alone, and "N m..." at the start.
STRICT_MINUTES = r"^\d*\s*minutes\z"
RELAXED_MINUTES = r"^\d*\s*m"

# Unicode \s and \d as in Python; "." stops only at a line feed.
FLAGS = "(?U)(?d)"


def parse_running_time(text: Column) -> Column:
    """Minutes as DOUBLE; 0 when nothing matches, null when the text is null."""
    pattern = FLAGS + RUNNING_TIME

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(text, pattern, group).try_cast("double"), F.lit(0.0))

    hours, minutes, only_minutes = part(1), part(2), part(3)
    return F.when(text.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(only_minutes != 0, only_minutes).otherwise(hours * 60 + minutes)
    )


def matches_strict_minutes(text: Column) -> Column:
    """The whole text is 'N minutes' (case ignored)."""
    return text.rlike(FLAGS + "(?i)" + STRICT_MINUTES)


def matches_relaxed_minutes(text: Column) -> Column:
    """The text starts with 'N m' (case ignored)."""
    return text.rlike(FLAGS + "(?i)" + RELAXED_MINUTES)


def add_running_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the minutes of the text column ``text``."""
    return df.withColumn(out, parse_running_time(F.col(text)))
