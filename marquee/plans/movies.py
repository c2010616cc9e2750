"""Reconciling infobox records with the catalog, the rating pivot, and the whole job.

The infobox side is reduced to one row per film-database id and projected to
the few facts needed before it is joined, so the join shuffles narrow rows;
ratings are pivoted to one row per film before they meet the movies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.variants import value_json
from marquee.names import col as qcol
from marquee.operators import profile
from marquee.operators.aggregates import distinct_values, pivot_counts
from marquee.operators.joins import join_with_suffixes, left_join
from marquee.operators.tables import (
    dedup_first,
    drop_rows,
    fill_nulls,
    fill_zero_from,
    filter_bounds,
    keep_flag,
    mismatched_rows,
    rename_columns,
    select_columns,
)
from marquee.plans import infobox
from marquee.plans.catalog import CLEAN_CATALOG_SQL as CLEAN_CATALOG_SQL_REF
from marquee.plans.catalog import clean, clean_catalog, next_catalog, raw_catalog, with_typed_lists
from marquee.plans.ratings import raw_ratings, typed
from marquee.session import materialize, table_path
from marquee.sources.records import ORD, read_record_table

# Columns of the movies table, in order, before renaming.
MOVIE_COLUMNS = (
    "imdb_id", "id", "title_kaggle", "original_title", "tagline", "belongs_to_collection", "url", "imdb_link",
    "runtime", "budget_kaggle", "revenue", "release_date_kaggle", "popularity", "vote_average", "vote_count",
    "genres", "original_language", "overview", "spoken_languages", "Country",
    "production_companies", "production_countries", "Distributor",
    "Producer(s)", "Director", "Starring", "Cinematography", "Editor(s)", "Writer(s)", "Composer(s)", "Based on",
)
MOVIE_RENAMES = {
    "id": "kaggle_id",
    "title_kaggle": "title",
    "url": "wikipedia_url",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
    "Country": "country",
    "Distributor": "distributor",
    "Producer(s)": "producers",
    "Director": "director",
    "Starring": "starring",
    "Cinematography": "cinematography",
    "Editor(s)": "editors",
    "Writer(s)": "writers",
    "Composer(s)": "composers",
    "Based on": "based_on",
}
# Matches whose dates are decades apart point at the wrong film.
CONFLICT_WIKI_AFTER = date(1996, 1, 1)
CONFLICT_CATALOG_BEFORE = date(1965, 1, 1)
RATING_PREFIX = "rating_"


# ---------------------------------------------------------------- matched films (check level)


def matched_frame(spark: SparkSession, tables_dir: str, *facts: str) -> DataFrame:
    """First film record per id joined to the cleaned catalog, with the infobox ``facts`` a check compares.

    ``facts`` are ``title_wiki``, ``language``, ``box_office``, ``budget``,
    ``release_date`` and ``running_time``; only those named are read and
    shuffled.  Records without an id are dropped before the dedup; they never match.
    """
    texts = {
        "title_wiki": infobox.field_text("title"),
        "language": value_json(infobox.field_value("Language")),
        "box_office": infobox.field_text("Box office"),
        "budget": infobox.field_text("Budget"),
        "release_date": infobox.merged_field_text("Release date"),
        "running_time": infobox.merged_field_text("Running time"),
    }
    films = infobox.with_imdb_id(infobox.film_filter(infobox.records(spark, tables_dir))).where(F.col("imdb_id").isNotNull())
    wanted = dedup_first(films.select("imdb_id", ORD, *[texts[f].alias(f) for f in facts]), ["imdb_id"], ORD)
    left = infobox.parse_facts(wanted)
    # These reports also show rows whose id or budget is missing; text that does not convert stops them.
    cat = clean(raw_catalog(spark, tables_dir), allow_missing=True).select(
        F.col("imdb_id").alias("_cat_imdb"),
        F.col("id").alias("kaggle_id"),
        F.col("title").alias("title_kaggle"),
        F.col("release_date").alias("release_date_kaggle"),
        F.col("runtime").alias("runtime_kaggle"),
        F.col("budget").cast("double").alias("budget_kaggle"),
        F.col("revenue").alias("revenue_kaggle"),
        "original_language",
    )
    return left.join(cat, left["imdb_id"] == cat["_cat_imdb"]).drop("_cat_imdb")


def matched_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First film records joined to kept catalog rows on imdb_id, with both titles."""
    return matched_frame(spark, tables_dir, "title_wiki").select("imdb_id", ORD, "kaggle_id", "title_wiki", "title_kaggle")


def title_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose infobox and catalog titles differ (a missing title counts as different)."""
    m = mismatched_rows(matched_frame(spark, tables_dir, "title_wiki"), "title_wiki", "title_kaggle")
    return m.select(ORD, "kaggle_id", "title_wiki", "title_kaggle")


def _zero(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def runtime_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infobox running time against catalog runtime of the matches, as a 10 x 10 grid of counts."""
    return profile.pair_density(matched_frame(spark, tables_dir, "running_time"), _zero("running_time"), _zero("runtime_kaggle"))


def budget_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infobox budget against catalog budget of the matches, as a 10 x 10 grid of counts."""
    return profile.pair_density(matched_frame(spark, tables_dir, "budget"), _zero("budget"), _zero("budget_kaggle"))


def revenue_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infobox box office against catalog revenue of the matches, as a 10 x 10 grid of counts."""
    return profile.pair_density(matched_frame(spark, tables_dir, "box_office"), _zero("box_office"), _zero("revenue_kaggle"))


def release_date_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infobox against catalog release dates of the matches (both known), as a 10 x 10 grid."""
    m = matched_frame(spark, tables_dir, "release_date")
    return profile.pair_density(m, F.unix_date(F.col("release_date")), F.unix_date(F.col("release_date_kaggle")))


def date_conflict(wiki: str, catalog: str):
    """Infobox date after 1996-01-01 while the catalog date is before 1965-01-01: a wrong match."""
    return (F.col(wiki) > F.lit(CONFLICT_WIKI_AFTER)) & (F.col(catalog) < F.lit(CONFLICT_CATALOG_BEFORE))


def date_conflict_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose release dates conflict, pointing at the wrong film."""
    m = matched_frame(spark, tables_dir, "title_wiki", "release_date").withColumnRenamed("release_date", "release_date_wiki")
    bounds = {"above": {"release_date_wiki": CONFLICT_WIKI_AFTER}, "below": {"release_date_kaggle": CONFLICT_CATALOG_BEFORE}}
    return filter_bounds(m, **bounds).select(
        ORD, "kaggle_id", "title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle"
    )


def filled_runtime_budget_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog runtime, budget and revenue of the matches, zeros filled from the infobox."""
    m = matched_frame(spark, tables_dir, "running_time", "budget", "box_office")
    m = fill_zero_from(m, "runtime_kaggle", "running_time")
    m = fill_zero_from(m, "budget_kaggle", "budget")
    m = fill_zero_from(m, "revenue_kaggle", "box_office")
    return m.select(
        ORD,
        "kaggle_id",
        F.col("runtime_kaggle").alias("runtime"),
        F.col("budget_kaggle").alias("budget"),
        F.col("revenue_kaggle").alias("revenue"),
    )


def language_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of the infobox 'Language' values of the matches, lists as whole values."""
    m = matched_frame(spark, tables_dir, "language")
    return m.groupBy("language").agg(F.count(F.lit(1)).alias("rows"))


def original_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of the catalog original_language of the matches, nulls included."""
    m = matched_frame(spark, tables_dir)
    return m.groupBy("original_language").agg(F.count(F.lit(1)).alias("rows"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts around the filters, the dedup and the join."""
    recs = infobox.records(spark, tables_dir)
    films = infobox.film_filter(recs)
    stages = [
        profile.row_count(read_record_table(spark, table_path(tables_dir, "wiki_infobox")), "raw_records"),
        profile.row_count(films.select(ORD), "film_records"),
        profile.row_count(infobox.first_per_imdb(films, carry=()).select(ORD), "deduplicated_records"),
        profile.row_count(raw_catalog(spark, tables_dir).select("id"), "catalog_rows"),
        profile.row_count(keep_flag(raw_catalog(spark, tables_dir), "adult", "False"), "catalog_kept"),
        profile.row_count(matched_films(spark, tables_dir).select(ORD), "matched"),
        profile.row_count(raw_ratings(spark, tables_dir).select("movieId"), "ratings_rows"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- the movies table


#: Infobox fields that identify a film or compete with a catalog column.
JOINED_FIELDS = ("imdb_id", "title", "release_date", "budget", "running_time", "box_office")


def build(
    infobox_clean: DataFrame, catalog_clean: DataFrame, drop_date_conflicts: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The 31-column movies table: catalog wins, except zero runtime, budget or revenue.

    ``keep`` names further infobox columns to carry along, after the 31.
    """
    # Scraped records can use any key, also one named like a catalog column; only the fields of the movies table join.
    catalog_names = {c.lower() for c in catalog_clean.columns}
    wanted = (*JOINED_FIELDS, *keep)
    fields = [c for c in infobox_clean.columns if c in wanted or (c in MOVIE_COLUMNS and c.lower() not in catalog_names)]
    wiki = infobox_clean.select(*[qcol(c) for c in fields])
    movies = join_with_suffixes(wiki, catalog_clean, ["imdb_id"], suffixes=("_wiki", "_kaggle"))
    if drop_date_conflicts:
        movies = drop_rows(movies, date_conflict("release_date_wiki", "release_date_kaggle"))
    movies = movies.withColumn("budget_kaggle", F.col("budget_kaggle").cast("double"))
    movies = fill_zero_from(movies, "runtime", "running_time")
    movies = fill_zero_from(movies, "budget_kaggle", "budget_wiki")
    movies = fill_zero_from(movies, "revenue", "box_office")
    return rename_columns(select_columns(movies, (*MOVIE_COLUMNS, *keep)), MOVIE_RENAMES)


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wiki_infobox table of ``tables_dir``: record_ord and record_json."""
    return read_record_table(spark, table_path(tables_dir, "wiki_infobox"))


def build_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column movies table from the scraped records and the catalog."""
    return build(infobox.film_facts(raw_records(spark, tables_dir)), clean_catalog(spark, tables_dir))


def build_movies_drop_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table without the matches whose release dates conflict."""
    facts = infobox.film_facts(raw_records(spark, tables_dir))
    return build(facts, clean_catalog(spark, tables_dir), drop_date_conflicts=True)


def counts_by_value(ratings: DataFrame) -> DataFrame:
    """Complete ratings per film and rating value: movieId, rating, users."""
    rated = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return rated.groupBy("movieId", "rating").agg(F.count("userId").alias("users"))


def rating_counts(ratings: DataFrame, values: list | None = None) -> DataFrame:
    """One row per film, one ``rating_<value>`` count column per rating value (null when none).

    Without ``values`` the ratings are counted once per film and value, and
    both the columns and their cells come from those few counts.
    """
    if values is not None:
        return pivot_counts(ratings, "movieId", "rating", "userId", prefix=RATING_PREFIX, values=values)
    counts = materialize(counts_by_value(ratings), "rating-counts")
    cells = [
        F.sum(F.when((F.col("rating") == v) & (F.col("users") > 0), F.col("users"))).alias(f"{RATING_PREFIX}{v}")
        for v in distinct_values(counts, "rating")
    ]
    return counts.groupBy("movieId").agg(*cells) if cells else counts.select("movieId").distinct()


def attach_rating_counts(movies: DataFrame, ratings: DataFrame, values: list | None = None) -> DataFrame:
    """Movies with zero-filled per-value rating counts; unrated films get zeros."""
    counts = rating_counts(ratings, values)
    labels = [c for c in counts.columns if c != "movieId"]
    return fill_nulls(left_join(movies, counts, "kaggle_id", "movieId"), labels)


def movies_with_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table with zero-filled per-value rating counts."""
    return attach_rating_counts(build_movies(spark, tables_dir), raw_ratings(spark, tables_dir))


def typed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings with their epoch time as a TIMESTAMP_NTZ."""
    return typed(raw_ratings(spark, tables_dir))


# Infobox fields that the movies table replaces by catalog columns or parsed facts, or does not hold at all.
REPLACED_FIELDS = (
    "imdb_id", "title", "Release date", "Running time", "Budget", "Box office", "Language", "Production company(s)",
)
# Catalog columns whose names an infobox fact also has.
CATALOG_LABELS = {"title": "title_kaggle", "budget": "budget_kaggle", "release_date": "release_date_kaggle"}


def movies_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the joined records and catalog that hold a single value (null counts as one), before any is dropped.

    The infobox side has every key that survives the sparse-key rule or feeds
    the movies table; values compare whole, as JSON.
    """
    deduped = materialize(infobox.deduplicated_films(spark, tables_dir), "deduplicated-records")
    survivors = {r["key"] for r in infobox.sparse_report(deduped).where("kept").collect()}
    keys = sorted((survivors | {"url", infobox.LINK_KEY, *infobox.MOVIE_LISTS}) - set(REPLACED_FIELDS))
    facts = deduped.select(
        F.col("imdb_id").alias("_imdb_id"),
        infobox.field_text("Running time").alias("running_time"),
        infobox.field_text("Budget").alias("budget"),
        infobox.field_text("Box office").alias("box_office"),
        *[value_json(infobox.field_value(k)).alias(f"_w{i}") for i, k in enumerate(keys)],
    )
    facts = infobox.parse_facts(facts).withColumnRenamed("budget", "budget_wiki")
    films = clean(raw_catalog(spark, tables_dir), allow_missing=True)
    joined = facts.join(films.withColumn("budget", F.col("budget").cast("double")), F.col("_imdb_id") == F.col("imdb_id"))
    for column, fallback in (("runtime", "running_time"), ("budget", "budget_wiki"), ("revenue", "box_office")):
        joined = fill_zero_from(joined, column, fallback)
    # Keys may be alike up to case, so their columns are numbered and named again in the report.
    names = {f"_w{i}": k for i, k in enumerate(keys)} | {c: CATALOG_LABELS.get(c, c) for c in films.columns}
    labels = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    constant = profile.constant_columns(joined.drop("_imdb_id"))
    return constant.select(F.element_at(labels, F.col("column_name")).alias("column_name"))


def movies_collection_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films and money per collection of the films matched in the newest catalog.

    ``catalog_revenue`` and ``catalog_budget`` sum the catalog's own figures,
    ``revenue`` and ``budget`` those with zeros filled from the infobox.
    Repeated catalog rows count once; collections are told apart by id.
    """
    films = infobox.film_facts(raw_records(spark, tables_dir)).select("imdb_id", F.col("budget").alias("budget_wiki"), "box_office")
    collected = clean(next_catalog(spark, tables_dir)).where(F.col("belongs_to_collection").isNotNull()).distinct()
    collected = with_typed_lists(collected, ["belongs_to_collection"]).where(F.col("belongs_to_collection.id").isNotNull())
    money = collected.select(
        "imdb_id",
        "id",
        "belongs_to_collection",
        F.col("revenue").alias("catalog_revenue"),
        F.col("budget").alias("catalog_budget"),
        "revenue",
        F.col("budget").cast("double").alias("budget"),
    )
    matched = fill_zero_from(fill_zero_from(money.join(films, "imdb_id"), "budget", "budget_wiki"), "revenue", "box_office")
    sums = ("catalog_revenue", "catalog_budget", "revenue", "budget")
    return matched.groupBy(F.col("belongs_to_collection.id").alias("collection_id")).agg(
        F.min("belongs_to_collection.name").alias("name"),
        F.count_distinct("id").alias("films"),
        *[F.sum(c).alias(c) for c in sums],
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL
# DuckDB statements of the same results over views named like the tables;
# the tests compare the Spark jobs with them.

_MATCHED_SQL = f"""
WITH firsts AS ({infobox.FIRST_RECORD_PER_IMDB_SQL}),
recs AS (SELECT f.imdb_id, w.record_ord, w.record_json FROM firsts f JOIN wiki_infobox w USING (record_ord)
         WHERE f.imdb_id IS NOT NULL),
facts AS (SELECT imdb_id, record_ord, record_json,
                 {infobox._sql_text("(record_json->'title')")} AS title_wiki,
                 CASE WHEN json_type(record_json->'Language') IS NULL OR json_type(record_json->'Language') = 'NULL'
                      THEN NULL ELSE CAST(record_json->'Language' AS VARCHAR) END AS language,
                 {infobox._sql_text("(record_json->'Box office')")} AS bo_text,
                 {infobox._sql_text("(record_json->'Budget')")} AS bu_text,
                 {infobox._sql_merged_text('Release date')} AS rd_text,
                 {infobox._sql_merged_text('Running time')} AS rt_text
          FROM recs),
parsed AS (SELECT *, {infobox._sql_dollars('bo_text', False)} AS box_office,
                  {infobox._sql_dollars('bu_text', True)} AS budget_wiki,
                  {infobox._sql_date('rd_text')} AS release_date_wiki,
                  {infobox._sql_minutes('rt_text')} AS running_time
           FROM facts),
cat AS ({CLEAN_CATALOG_SQL_REF})
SELECT p.imdb_id, p.record_ord, c.id AS kaggle_id, p.title_wiki, c.title AS title_kaggle, p.language,
       p.box_office, p.budget_wiki, p.release_date_wiki, p.running_time,
       c.runtime AS runtime_kaggle, CAST(c.budget AS DOUBLE) AS budget_kaggle, c.revenue AS revenue_kaggle,
       c.release_date AS release_date_kaggle, c.original_language
FROM parsed p JOIN cat c ON p.imdb_id = c.imdb_id
"""

MATCHED_FILMS_SQL = f"SELECT imdb_id, record_ord, kaggle_id, title_wiki, title_kaggle FROM ({_MATCHED_SQL})"

TITLE_MISMATCHES_SQL = f"""
SELECT record_ord, kaggle_id, title_wiki, title_kaggle FROM ({_MATCHED_SQL})
WHERE title_wiki IS NULL OR title_kaggle IS NULL OR title_wiki <> title_kaggle
"""

DATE_CONFLICT_MATCHES_SQL = f"""
SELECT record_ord, kaggle_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle FROM ({_MATCHED_SQL})
WHERE release_date_wiki > DATE '{CONFLICT_WIKI_AFTER}' AND release_date_kaggle < DATE '{CONFLICT_CATALOG_BEFORE}'
"""

FILLED_RUNTIME_BUDGET_REVENUE_SQL = f"""
SELECT record_ord, kaggle_id,
       CASE WHEN runtime_kaggle = 0 THEN running_time ELSE runtime_kaggle END AS runtime,
       CASE WHEN budget_kaggle = 0 THEN budget_wiki ELSE budget_kaggle END AS budget,
       CASE WHEN revenue_kaggle = 0 THEN box_office ELSE revenue_kaggle END AS revenue
FROM ({_MATCHED_SQL})
"""

LANGUAGE_VALUE_COUNTS_SQL = f"SELECT language, count(*)::BIGINT AS rows FROM ({_MATCHED_SQL}) GROUP BY language"

ORIGINAL_LANGUAGE_COUNTS_SQL = (
    f"SELECT original_language, count(*)::BIGINT AS rows FROM ({_MATCHED_SQL}) GROUP BY original_language"
)

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw_records' AS stage, count(*)::BIGINT AS rows FROM wiki_infobox
UNION ALL SELECT 'film_records', count(*) FROM ({infobox.FILM_RECORDS_SQL})
UNION ALL SELECT 'deduplicated_records', count(*) FROM ({infobox.FIRST_RECORD_PER_IMDB_SQL})
UNION ALL SELECT 'catalog_rows', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_kept', count(*) FROM film_catalog WHERE adult = 'False'
UNION ALL SELECT 'matched', count(*) FROM ({_MATCHED_SQL})
UNION ALL SELECT 'ratings_rows', count(*) FROM film_ratings
"""


def movies_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-null counts of every column of the movies table, the check after the join."""
    return profile.column_profile(build_movies(spark, tables_dir))


def rating_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, the sum of its rating_<value> counts next to its complete ratings.

    A consistency check of the pivot: ``counted`` must equal ``complete``,
    the rating rows of the film with both a user and a rating.
    """
    ratings = raw_ratings(spark, tables_dir)
    with_counts = attach_rating_counts(build_movies(spark, tables_dir), ratings)
    labels = [c for c in with_counts.columns if c.startswith(RATING_PREFIX)]
    counted = with_counts.select(
        "kaggle_id", sum((qcol(c) for c in labels), F.lit(0)).alias("counted")
    )
    complete = (
        ratings.where(F.col("userId").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("complete"))
    )
    return (
        counted.join(complete, counted["kaggle_id"] == complete["movieId"], "left")
        .select("kaggle_id", "counted", F.coalesce(F.col("complete"), F.lit(0)).alias("complete"))
        .withColumn("agree", F.col("counted") == F.col("complete"))
    )


def _density_sql(x: str, y: str, where: str = "TRUE") -> str:
    """Equal-width 10 x 10 grid of (x, y) over the matched rows, in DuckDB SQL."""

    def axis(v: str) -> str:
        lo = f"CASE WHEN min({v}) OVER () = max({v}) OVER () THEN min({v}) OVER () - 0.5 ELSE min({v}) OVER () END"
        hi = f"CASE WHEN min({v}) OVER () = max({v}) OVER () THEN max({v}) OVER () + 0.5 ELSE max({v}) OVER () END"
        return f"{lo} AS {v}_lo, {hi} AS {v}_hi"

    def bin_of(v: str) -> str:
        w = f"(({v}_hi - {v}_lo) / 10)"
        b = f"(CAST(floor(({v} - {v}_lo) / {w}) AS INTEGER) + 1)"
        fixed = (
            f"CASE WHEN {v} < {v}_lo + ({b} - 1) * {w} THEN {b} - 1 "
            f"WHEN {v} >= {v}_lo + {b} * {w} THEN {b} + 1 ELSE {b} END"
        )
        return f"CAST(least(greatest({fixed}, 1), 10) AS INTEGER)"

    return f"""
WITH m AS ({_MATCHED_SQL}),
p AS (SELECT {x} AS x, {y} AS y FROM m WHERE {where}),
b AS (SELECT x, y, {axis('x')}, {axis('y')} FROM p)
SELECT {bin_of('x')} AS x_bin, {bin_of('y')} AS y_bin, count(*)::BIGINT AS rows FROM b GROUP BY 1, 2
"""


RUNTIME_PAIR_DENSITY_SQL = _density_sql("coalesce(running_time, 0)::DOUBLE", "coalesce(runtime_kaggle, 0)::DOUBLE")
BUDGET_PAIR_DENSITY_SQL = _density_sql("coalesce(budget_wiki, 0)::DOUBLE", "coalesce(budget_kaggle, 0)::DOUBLE")
REVENUE_PAIR_DENSITY_SQL = _density_sql("coalesce(box_office, 0)::DOUBLE", "coalesce(revenue_kaggle, 0)::DOUBLE")
RELEASE_DATE_PAIR_DENSITY_SQL = _density_sql(
    "(release_date_wiki - DATE '1970-01-01')::DOUBLE",
    "(release_date_kaggle - DATE '1970-01-01')::DOUBLE",
    "release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL",
)


def _sql_present(key: str) -> str:
    """The raw JSON value of a key when it is present and not JSON null, in DuckDB."""
    v = f"(record_json->{infobox._sql_quote(key)})"
    return f"CASE WHEN json_type({v}) IS NOT NULL AND json_type({v}) <> 'NULL' THEN {v} END"


def _sql_merged(target: str) -> str:
    whens = " ".join(
        f"WHEN list_contains(json_keys(record_json), {infobox._sql_quote(k)}) THEN {_sql_present(k)}"
        for k in dict(infobox.ALIAS_RULES)[target]
    )
    return f"CASE {whens} END"


_RT_TEXT = infobox._sql_merged_text("Running time")
_BU_TEXT = infobox._sql_text("(record_json->'Budget')")
_BO_TEXT = infobox._sql_text("(record_json->'Box office')")

_MOVIE_SOURCES = {
    "imdb_id": ("j.imdb_id", "STRING"),
    "kaggle_id": ("j.id", "BIGINT"),
    "title": ("j.title", "STRING"),
    "original_title": ("j.original_title", "STRING"),
    "tagline": ("j.tagline", "STRING"),
    "belongs_to_collection": ("j.belongs_to_collection", "STRING"),
    "wikipedia_url": (_sql_present("url"), "STRING"),
    "imdb_link": (_sql_present("imdb_link"), "STRING"),
    "runtime": (f"CASE WHEN j.runtime = 0 THEN {infobox._sql_minutes(_RT_TEXT)} ELSE j.runtime END", "DOUBLE"),
    "budget": (f"CASE WHEN j.budget = 0 THEN {infobox._sql_dollars(_BU_TEXT, True)} ELSE j.budget END", "DOUBLE"),
    "revenue": (f"CASE WHEN j.revenue = 0 THEN {infobox._sql_dollars(_BO_TEXT, False)} ELSE j.revenue END", "DOUBLE"),
    "release_date": ("j.release_date", "DATE"),
    "popularity": ("j.popularity", "DOUBLE"),
    "vote_average": ("j.vote_average", "DOUBLE"),
    "vote_count": ("j.vote_count", "DOUBLE"),
    "genres": ("j.genres", "STRING"),
    "original_language": ("j.original_language", "STRING"),
    "overview": ("j.overview", "STRING"),
    "spoken_languages": ("j.spoken_languages", "STRING"),
    "country": (_sql_merged("Country"), "ARRAY<STRING>"),
    "production_companies": ("j.production_companies", "STRING"),
    "production_countries": ("j.production_countries", "STRING"),
    "distributor": (_sql_merged("Distributor"), "ARRAY<STRING>"),
    "producers": (_sql_merged("Producer(s)"), "ARRAY<STRING>"),
    "director": (_sql_merged("Director"), "ARRAY<STRING>"),
    "starring": (_sql_present("Starring"), "ARRAY<STRING>"),
    "cinematography": (_sql_present("Cinematography"), "ARRAY<STRING>"),
    "editors": (_sql_merged("Editor(s)"), "ARRAY<STRING>"),
    "writers": (_sql_merged("Writer(s)"), "ARRAY<STRING>"),
    "composers": (_sql_merged("Composer(s)"), "ARRAY<STRING>"),
    "based_on": (_sql_present("Based on"), "ARRAY<STRING>"),
}

def _sql_column(source: str, kind: str) -> str:
    """A column of the movies table in DuckDB; lists stay lists, one text becomes a list of one."""
    if kind == "ARRAY<STRING>":
        return f"CASE WHEN json_type({source}) = 'ARRAY' THEN CAST({source} AS VARCHAR[]) ELSE [({source})->>'$'] END"
    return f"({source})->>'$'" if "record_json" in source and kind == "STRING" else source


_MOVIE_ROWS_SQL = f"""
WITH firsts AS ({infobox.FIRST_RECORD_PER_IMDB_SQL}),
recs AS (SELECT f.imdb_id, w.record_ord, w.record_json FROM firsts f JOIN wiki_infobox w USING (record_ord)
         WHERE f.imdb_id IS NOT NULL),
c AS ({CLEAN_CATALOG_SQL_REF}),
j AS (SELECT r.record_json, c.* FROM recs r JOIN c ON r.imdb_id = c.imdb_id)
"""

BUILD_MOVIES_SQL = _MOVIE_ROWS_SQL + "SELECT " + ", ".join(
    f"CASE WHEN ({source}) IS NOT NULL THEN {_sql_column(source, kind)} END AS {name}" for name, (source, kind) in _MOVIE_SOURCES.items()
) + " FROM j"

MOVIES_COLUMN_PROFILE_SQL = _MOVIE_ROWS_SQL + f"""
, mv AS (SELECT {", ".join(f"{src} AS {name}" for name, (src, _) in _MOVIE_SOURCES.items())} FROM j)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{typ}' AS data_type, (count(*) - count({name}))::BIGINT AS nulls, "
    f"count({name})::BIGINT AS non_nulls FROM mv"
    for name, (_, typ) in _MOVIE_SOURCES.items()
)

# The pivot's law stated directly: every movie's counts add up to its complete ratings.
RATING_COUNT_TOTALS_SQL = f"""
WITH firsts AS ({infobox.FIRST_RECORD_PER_IMDB_SQL}),
c AS ({CLEAN_CATALOG_SQL_REF}),
mv AS (SELECT c.id AS kaggle_id FROM firsts f JOIN c ON f.imdb_id = c.imdb_id WHERE f.imdb_id IS NOT NULL),
done AS (SELECT movieId, count(*)::BIGINT AS complete FROM film_ratings
         WHERE userId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId)
SELECT kaggle_id, coalesce(complete, 0)::BIGINT AS counted, coalesce(complete, 0)::BIGINT AS complete, TRUE AS agree
FROM mv LEFT JOIN done ON mv.kaggle_id = done.movieId
"""
