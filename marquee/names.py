"""Column-name quoting: infobox and pivot names carry dots, spaces and parentheses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that survives dots and spaces in the name."""
    return F.col(quote(name))
