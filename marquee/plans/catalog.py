"""The film catalog: drop adult and corrupt rows, type the columns, and the checks around it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import casts
from marquee.functions.literals import read_literal
from marquee.operators import approx, profile
from marquee.operators.tables import blank_rows, keep_flag, out_of_domain, require_columns
from marquee.sources.tables import CATALOG_COLUMNS, read_table

WHOLE_COLUMNS = ("budget", "id")
DECIMAL_COLUMNS = ("popularity", "revenue", "runtime", "vote_average", "vote_count")
DATE_COLUMNS = ("release_date",)
FLAG_COLUMNS = ("video",)
# Nested columns, kept as literal text by the cleaning job, and their types.
_NAMED = "ARRAY<STRUCT<id:BIGINT,name:STRING>>"
NESTED_COLUMNS = {
    "belongs_to_collection": "STRUCT<id:BIGINT,name:STRING,poster_path:STRING,backdrop_path:STRING>",
    "genres": _NAMED,
    "production_companies": _NAMED,
    "production_countries": "ARRAY<STRUCT<iso_3166_1:STRING,name:STRING>>",
    "spoken_languages": "ARRAY<STRUCT<iso_639_1:STRING,name:STRING>>",
}
NUMERIC_SUMMARY = ("budget", "popularity", "revenue", "runtime", "vote_average", "vote_count")


def raw_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film_catalog table of ``tables_dir``, every column text."""
    return read_table(spark, tables_dir, "film_catalog")


def next_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film_catalog_next table of ``tables_dir``, a later export of the catalog, every column text."""
    return read_table(spark, tables_dir, "film_catalog_next")


def conversion_checks(allow_missing: bool = False) -> list[tuple[str, Column]]:
    """Every typed column with the condition that its text would not convert."""
    checks = [(c, ~casts.is_whole_number(F.col(c)) & (F.col(c).isNotNull() | F.lit(not allow_missing))) for c in WHOLE_COLUMNS]
    checks += [(c, F.col(c).isNotNull() & ~casts.is_decimal_number(F.col(c))) for c in DECIMAL_COLUMNS]
    checks += [(c, F.col(c).isNotNull() & ~casts.is_iso_date(F.col(c))) for c in DATE_COLUMNS]
    return checks


def conversion_problem(allow_missing: bool = False) -> Column:
    """Name of the first typed column whose text would not convert, or null."""
    return F.coalesce(*[F.when(bad, F.lit(c)) for c, bad in conversion_checks(allow_missing)])


def clean(catalog: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Keep rows whose adult flag is exactly 'False' and type the numeric, flag and date columns.

    Corrupt rows (fields shifted left) have text in ``adult`` and go with the
    adult films.  A kept row whose typed text does not convert stops the job,
    and so does a null id or budget unless ``allow_missing``; the check is a
    filter over every kept row, so it runs whichever columns a caller reads.
    A missing column stops it too.
    """
    require_columns(catalog, CATALOG_COLUMNS)
    problem = conversion_problem(allow_missing)
    kept = keep_flag(catalog, "adult", "False").where(
        F.when(problem.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("cannot convert catalog "), problem, F.lit(" of id "), F.coalesce(F.col("id"), F.lit("null"))))
        )
    )
    out = []
    for c in CATALOG_COLUMNS:
        if c == "adult":
            continue
        x = F.col(c)
        if c in WHOLE_COLUMNS:
            number = casts.strict_bigint(x, c)
            out.append((F.when(x.isNotNull(), number) if allow_missing else number).alias(c))
        elif c in DECIMAL_COLUMNS:
            out.append(casts.strict_double(x, c).alias(c))
        elif c in DATE_COLUMNS:
            out.append(casts.strict_date(x, c).alias(c))
        elif c in FLAG_COLUMNS:
            out.append(casts.to_flag(x).alias(c))
        else:
            out.append(x)
    return kept.select(*out)


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, typed catalog; stops on a kept row that does not convert."""
    return clean(raw_catalog(spark, tables_dir))


def with_typed_lists(catalog_clean: DataFrame, columns: Iterable[str] = tuple(NESTED_COLUMNS)) -> DataFrame:
    """Replace the literal text of nested columns by structs and arrays of structs."""
    return catalog_clean.withColumns({c: read_literal(F.col(c), NESTED_COLUMNS[c]) for c in columns})


def typed_catalog_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection, genres, companies, countries and languages of the newest catalog's films, ready to query."""
    return with_typed_lists(clean(next_catalog(spark, tables_dir)).select("id", *NESTED_COLUMNS))


def catalog_out_of_domain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose adult flag is neither 'True' nor 'False': the corrupt, shifted rows."""
    bad = out_of_domain(raw_catalog(spark, tables_dir), "adult", ["True", "False"])
    return bad.select("adult", "id", "imdb_id", "title", "budget", "release_date")


def catalog_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency tables of the flags adult and video, nulls included."""
    return profile.value_counts_many(raw_catalog(spark, tables_dir), ["adult", "video"])


def catalog_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null and non-null count of every cleaned catalog column."""
    return profile.column_profile(clean_catalog(spark, tables_dir))


def catalog_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog columns holding exactly one value (null counts as a value)."""
    return profile.constant_columns(clean_catalog(spark, tables_dir))


def catalog_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric catalog columns."""
    return profile.describe_numeric(clean_catalog(spark, tables_dir), NUMERIC_SUMMARY)


def catalog_runtime_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of the cleaned catalog runtimes, empty bins included."""
    return profile.histogram(clean_catalog(spark, tables_dir), "runtime", bins=10)


def catalog_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows whose text would fail the strict conversions: column_name, id, value."""
    kept = raw_catalog(spark, tables_dir).where(F.col("adult") == "False")
    checks = conversion_checks()
    entries = F.array(
        *[
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col("id").alias("id"), F.col(c).alias("value")))
            for c, bad in checks
        ]
    )
    return kept.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("e.*")


def catalog_blank_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog rows whose title is missing or empty."""
    return blank_rows(clean_catalog(spark, tables_dir), "title").select("id", "imdb_id", "title")


def approx_catalog_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct texts per raw catalog column; small counts exact."""
    return approx.approx_distinct_per_column(raw_catalog(spark, tables_dir), list(CATALOG_COLUMNS))


# ---------------------------------------------------------------- the same results in DuckDB SQL
# DuckDB statements of the same results over views named like the tables;
# the tests compare the Spark jobs with them.

CLEAN_CATALOG_SQL = """
SELECT belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage, CAST(id AS BIGINT) AS id,
       imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity,
       poster_path, production_companies, production_countries, CAST(release_date AS DATE) AS release_date,
       CAST(revenue AS DOUBLE) AS revenue, CAST(runtime AS DOUBLE) AS runtime, spoken_languages, status,
       tagline, title, coalesce(video = 'True', false) AS video,
       CAST(vote_average AS DOUBLE) AS vote_average, CAST(vote_count AS DOUBLE) AS vote_count
FROM film_catalog WHERE adult = 'False'
"""

CATALOG_OUT_OF_DOMAIN_ROWS_SQL = """
SELECT adult, id, imdb_id, title, budget, release_date FROM film_catalog
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CATALOG_VALUE_COUNTS_SQL = """
SELECT 'adult' AS column_name, adult AS value, count(*)::BIGINT AS rows FROM film_catalog GROUP BY adult
UNION ALL
SELECT 'video', video, count(*)::BIGINT FROM film_catalog GROUP BY video
"""

_CLEAN_TYPES = {
    "budget": "BIGINT", "id": "BIGINT", "popularity": "DOUBLE", "release_date": "DATE", "revenue": "DOUBLE",
    "runtime": "DOUBLE", "video": "BOOLEAN", "vote_average": "DOUBLE", "vote_count": "DOUBLE",
}
_CLEAN_COLUMNS = [c for c in CATALOG_COLUMNS if c != "adult"]

CATALOG_COLUMN_PROFILE_SQL = "WITH c AS (" + CLEAN_CATALOG_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_CLEAN_TYPES.get(c, 'STRING')}' AS data_type, "
    f"(count(*) - count({c}))::BIGINT AS nulls, count({c})::BIGINT AS non_nulls FROM c"
    for c in _CLEAN_COLUMNS
)

CATALOG_CONSTANT_COLUMNS_SQL = "WITH c AS (" + CLEAN_CATALOG_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN NULL ELSE CAST(min({c}) AS VARCHAR) END AS value "
    f"FROM c HAVING count(*) > 0 AND (count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c})))"
    for c in _CLEAN_COLUMNS
)

CATALOG_NUMERIC_SUMMARY_SQL = "WITH c AS (" + CLEAN_CATALOG_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM c"
    for c in NUMERIC_SUMMARY
)

CATALOG_RUNTIME_HISTOGRAM_SQL = """
WITH c AS (""" + CLEAN_CATALOG_SQL + """),
v AS (SELECT runtime AS x FROM c WHERE runtime IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)),
e AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 10) AS lower, lo + bin * ((hi - lo) / 10) AS upper FROM b, r),
binned AS (SELECT x, CASE WHEN x >= (SELECT max(upper) FROM e) THEN 10
                          ELSE (SELECT max(bin) FROM e WHERE e.lower <= v.x) END AS bin FROM v)
SELECT e.bin, e.lower, e.upper, (SELECT count(*) FROM binned WHERE binned.bin = e.bin)::BIGINT AS rows FROM e
"""

CATALOG_CAST_FAILURES_SQL = """
WITH k AS (SELECT * FROM film_catalog WHERE adult = 'False')
SELECT 'budget' AS column_name, id, budget AS value FROM k
 WHERE budget IS NULL OR NOT regexp_full_match(budget, '[+-]?[0-9]+') OR TRY_CAST(budget AS BIGINT) IS NULL
UNION ALL SELECT 'id', id, id FROM k
 WHERE id IS NULL OR NOT regexp_full_match(id, '[+-]?[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL
""" + "".join(
    f"UNION ALL SELECT '{c}', id, {c} FROM k WHERE {c} IS NOT NULL AND NOT "
    f"regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')\n"
    for c in DECIMAL_COLUMNS
) + """UNION ALL SELECT 'release_date', id, release_date FROM k WHERE release_date IS NOT NULL AND
 (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_STRPTIME(release_date, '%Y-%m-%d') IS NULL)
"""

CATALOG_BLANK_TITLES_SQL = """
WITH c AS (""" + CLEAN_CATALOG_SQL + """)
SELECT id, imdb_id, title FROM c WHERE title IS NULL OR title = ''
"""


# The catalog's genres column holds a Python list literal of dicts, e.g.
# [{'id': 18, 'name': 'Drama'}]; a name is quoted with ' unless it contains one.
GENRE_NAME = r"""'name': ('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""


def genre_names(genres):
    """The genre names of one genres literal, in order."""
    quoted = F.regexp_extract_all(genres, F.lit(GENRE_NAME), 1)
    return F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))


def catalog_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many kept catalog rows list each genre name (repeated rows count each time)."""
    kept = keep_flag(raw_catalog(spark, tables_dir), "adult", "False")
    names = kept.select(F.explode(F.array_distinct(genre_names(F.col("genres")))).alias("genre"))
    return names.groupBy("genre").agg(F.count(F.lit(1)).alias("films"))


CATALOG_GENRE_COUNTS_SQL = """
SELECT substring(q, 2, length(q) - 2) AS genre, count(*)::BIGINT AS films
FROM (SELECT unnest(list_distinct(regexp_extract_all(genres, '""" + GENRE_NAME.replace("'", "''") + """', 1))) AS q
      FROM film_catalog WHERE adult = 'False')
GROUP BY 1
"""


# belongs_to_collection holds a Python dict literal such as
# {'id': 10, 'name': 'Star Wars Collection', 'poster_path': ...}.
COLLECTION_NAME = r"""^\{'id': [0-9]+, 'name': ('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""


def catalog_collection_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalog rows per collection named in belongs_to_collection (repeated rows count each time)."""
    kept = keep_flag(raw_catalog(spark, tables_dir), "adult", "False")
    quoted = F.regexp_extract(F.col("belongs_to_collection"), COLLECTION_NAME, 1)
    names = kept.select(F.when(quoted != "", F.substring(quoted, F.lit(2), F.length(quoted) - 2)).alias("collection"))
    return names.where(F.col("collection").isNotNull()).groupBy("collection").agg(F.count(F.lit(1)).alias("films"))


CATALOG_COLLECTION_SIZES_SQL = """
SELECT substring(q, 2, length(q) - 2) AS collection, count(*)::BIGINT AS films
FROM (SELECT regexp_extract(belongs_to_collection, '""" + COLLECTION_NAME.replace("'", "''") + """', 1) AS q
      FROM film_catalog WHERE adult = 'False')
WHERE q <> '' GROUP BY 1
"""
