"""The movies table is built whatever keys the scraped records use."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from marquee.plans import infobox, movies
from marquee.plans.catalog import clean
from marquee.sources.tables import CATALOG_COLUMNS


def test_keys_named_like_other_columns(spark):
    """Made-up film: its zero runtime and budget come from the infobox, its revenue from the catalog."""
    record = {
        "url": "u", "year": 1990, "imdb_link": "https://www.imdb.com/title/tt0000001/", "title": "A", "Directed by": "D", "Budget": "$2 million",
        "Box office": "$9 million", "Running time": "95 minutes", "Release date": "May 12, 1990", "Genres": "x", "release_date": "y", "Overview": "z",
    }
    raw = spark.createDataFrame([(1, json.dumps(record))], "record_ord long, record_json string")
    film = dict.fromkeys(CATALOG_COLUMNS) | {
        "adult": "False", "video": "False", "id": "5", "imdb_id": "tt0000001", "budget": "0", "revenue": "7.0", "runtime": "0.0",
        "release_date": "1990-05-11", "title": "A film", "genres": "[]", "popularity": "1.5",
    }
    catalog = clean(spark.createDataFrame([tuple(film[c] for c in CATALOG_COLUMNS)], ", ".join(f"{c} string" for c in CATALOG_COLUMNS)))
    row = movies.build(infobox.clean_records(raw), catalog).first()
    assert (row.title, row.runtime, row.budget, row.revenue, row.genres) == ("A film", 95.0, 2e6, 7.0, "[]")
    assert row.release_date == datetime.date(1990, 5, 11) and len(row) == 31
    assert movies.build(infobox.clean_records(raw), catalog, drop_date_conflicts=True).where(F.col("title") == "A film").count() == 1
