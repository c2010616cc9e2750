"""Free-text money, dates and running times, on hand-made values including odd ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions import dates, durations, money
from marquee.functions.ids import imdb_id

MONEY = [
    ("$21.5 million", 21500000.0, 21500000.0),
    ("$ 1.5 Billion", 1500000000.0, 1500000000.0),
    ("$3 millon", 3000000.0, 3000000.0),
    ("US$4 million", 4000000.0, 4000000.0),
    ("$2,700,000", 2700000.0, 2700000.0),
    ("$10–12 million", 12000000.0, 12000000.0),
    ("$10-12 million", 12000000.0, 12000000.0),
    ("$5 million (re-release)", 5000000.0, 5000000.0),
    ("$5 million (1990-91)", None, None),
    ("$3[2] million", None, 3000000.0),
    ("$1.234", 1.234, 1.234),
    ("$1,234 million", 1234.0, 1234.0),
    ("$1.234.567", None, None),
    ("$500", None, None),
    ("£3 million", None, None),
    ("unknown", None, None),
    # Non-breaking spaces count as white space; 4.1 * 10**6 rounds as in Python.
    ("$\u00a04.1\u00a0million", 4.1 * 10**6, 4.1 * 10**6),
    ("$8.2 million", 8.2 * 10**6, 8.2 * 10**6),
    ("about $4 billon worldwide", 4e9, 4e9),
]


@pytest.mark.parametrize("text,box_office,budget", MONEY)
def test_money(spark, text, box_office, budget):
    df = spark.createDataFrame([(text,)], "t string")
    df = money.add_dollars(df, "t", "bo")
    df = money.add_dollars(df.withColumn("u", F.lit(text)), "u", "bu", citations=True)
    row = df.first()
    assert row.bo == box_office
    assert row.bu == budget


DATES = [
    ("July 14, 1995", datetime.date(1995, 7, 14)),
    ("1995-07-14", datetime.date(1995, 7, 14)),
    ("1995/07/14", datetime.date(1995, 7, 14)),
    ("July 14, 1995 ( 1995-08-20 )", datetime.date(1995, 7, 14)),
    ("July 1995", datetime.date(1995, 7, 1)),
    ("14 July 1995", datetime.date(1995, 7, 1)),
    ("1995", datetime.date(1995, 1, 1)),
    ("july 14, 1995", datetime.date(1995, 1, 1)),
    ("July 4, 1995", datetime.date(1995, 1, 1)),
    ("1995-07-04", datetime.date(1995, 1, 1)),
    ("February 31, 1995", None),
    ("unknown", None),
    ("July 14, 1995", datetime.date(1995, 7, 14)),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_release_dates(spark, text, expected):
    df = dates.add_release_date(spark.createDataFrame([(text,)], "t string"), "t", "d")
    assert df.first().d == expected


RUNNING = [
    ("102 minutes", 102.0),
    ("102 min", 102.0),
    ("1 hour 42 minutes", 102.0),
    ("1h 42m", 102.0),
    ("2 hours", 120.0),
    ("90–95 minutes", 95.0),
    ("1 hour, 30 minutes", 60.0),
    ("1.5 hours", 300.0),
    ("unknown", 0.0),
    ("102 Minutes", 0.0),
    (None, None),
]


@pytest.mark.parametrize("text,expected", RUNNING)
def test_running_times(spark, text, expected):
    df = durations.add_running_time(spark.createDataFrame([(text,)], "t string"), "t", "m")
    assert df.first().m == expected


def test_imdb_ids(spark):
    df = spark.createDataFrame([("/tt0000042/",), ("/tt12345678/",), ("/none/",), (None,)], "t string")
    got = [r[0] for r in df.select(imdb_id(F.col("t"))).collect()]
    assert got == ["tt0000042", "tt1234567", None, None]
