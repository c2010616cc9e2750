"""The film-data jobs: rules for infobox records, catalog and ratings, and the checks around them.

Functions named like a report or table take ``(spark, tables_dir)``, read the
parquet tables ``wiki_infobox``, ``film_catalog`` and ``film_ratings`` from
that folder and return a DataFrame.
"""
