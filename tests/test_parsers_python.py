"""Free-text parsers against amounts, dates and running times worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions.casts import is_decimal_number, is_iso_date, is_whole_number
from marquee.functions.dates import parse_release_date
from marquee.functions.durations import parse_running_time
from marquee.functions.money import parse_money

AMOUNTS = {
    "$7 million": 7_000_000.0,
    "US$ 3.25 Billion": 3_250_000_000.0,
    "about $2 millon (worldwide)": 2_000_000.0,
    "$48,250,000": 48_250_000.0,
    "$900,000 in rentals": 900_000.0,
    "$5\u20138 million": 8_000_000.0,
    "$1.234.567": None,
    "unknown": None,
    "40 million kroner": None,
}
DATES = {
    "Opened March 14, 1986 in Rome": datetime.date(1986, 3, 14),
    "1971-08-20": datetime.date(1971, 8, 20),
    "October 2003": datetime.date(2003, 10, 1),
    "some time in 1959": datetime.date(1959, 1, 1),
    "July 4, 1995": datetime.date(1995, 1, 1),
    "soon": None,
}
MINUTES = {"97 minutes": 97.0, "2 hours 5 minutes": 125.0, "1 hr 40 min": 100.0, "1.5 hours": 300.0, "unknown": 0.0}


@pytest.mark.parametrize(("parse", "expected"), [(parse_money, AMOUNTS), (parse_release_date, DATES), (parse_running_time, MINUTES)])
def test_parser(spark, parse, expected):
    texts = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r.text: r.value for r in texts.select("text", parse(F.col("text")).alias("value")).collect()} == expected


def test_a_line_break_is_no_part_of_a_number_or_date(spark):
    row = spark.range(1).select(
        is_whole_number(F.lit("123\n")), is_decimal_number(F.lit("1.5\n")), is_iso_date(F.lit("2001-02-03\n"))
    )
    assert tuple(row.first()) == (False, False, False)
