"""Scraped infobox records: film filter, key folding and renaming, id extraction, dedup, parsing.

The film rules (which keys mark a film, which keys are alternate titles,
which keys are aliases of one field) are stated here once and used by every
job and check on the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates, durations, money
from marquee.functions.ids import imdb_id as extract_imdb_id
from marquee.functions.variants import string_value, text_list, value_json, value_kind, value_text
from marquee.names import col as qcol
from marquee.operators import approx, profile
from marquee.operators.records import alias_winners, fold_keys, folded_entries, holds_keys, merge_aliases
from marquee.operators.tables import dedup_first, filter_null, require_columns, unmatched_rows
from marquee.session import materialize, table_path
from marquee.sources.records import (
    FIELDS,
    JSON,
    ORD,
    column_names_for,
    discover_json_keys,
    explode_fields,
    parse_records,
    read_record_table,
    records_to_table,
)

# A record describes a film when it names a director (either key), links to
# the film database and has no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
EPISODES_KEY = "No. of episodes"

# Alternate-title keys, folded into one "alt_titles" object (hyphenated McCune-Reischauer).
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune-Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)
ALT_TITLES = "alt_titles"

# Alias keys per canonical field, the winning key first; the field's own name ranks last.
ALIAS_RULES = (
    ("Writer(s)", ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)")),
    ("Release date", ("Released", "Release Date", "Original release", "Release date")),
    ("Composer(s)", ("Theme music composer", "Music by", "Composer(s)")),
    ("Producer(s)", ("Producer", "Produced by", "Producer(s)")),
    ("Production company(s)", ("Productioncompany ", "Productioncompanies ", "Production company(s)")),
    ("Country", ("Country of origin", "Country")),
    ("Director", ("Directed by", "Director")),
    ("Distributor", ("Distributed by", "Distributor")),
    ("Editor(s)", ("Edited by", "Editor(s)")),
    ("Running time", ("Length", "Running time")),
)

# Fields whose non-string values are worth a look before flattening.
CHECKED_FIELDS = (
    "Box office", "Budget", "Release date", "Running time", "Language",
    "Country", "Starring", "Directed by", "Director",
)

# Columns the cleaned table keeps whatever their null rate: later steps read them.
NEEDED_COLUMNS = (
    "url", "title", "imdb_link", "imdb_id", "Box office", "Budget", "Release date", "Running time",
    "Language", "Production company(s)", "Country", "Distributor", "Producer(s)", "Director",
    "Starring", "Cinematography", "Editor(s)", "Writer(s)", "Composer(s)", "Based on",
)
# Cleaned columns holding one text each; every other field becomes a list of texts.
TEXT_COLUMNS = ("url", "title", "imdb_link", "year")

# Free-text fields replaced by their parsed values in the cleaned table.
FACT_FIELDS = ("Box office", "Budget", "Release date", "Running time")

SPARSE_SHARE = 0.9


# ---------------------------------------------------------------- building blocks


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record, parsed: record_ord, record_json, fields."""
    return parse_records(read_record_table(spark, table_path(tables_dir, "wiki_infobox")))


def is_film() -> Column:
    """Whether a parsed record names a director, links to the film database and has no episode count."""
    return holds_keys(F.col(FIELDS), any_of=DIRECTOR_KEYS, all_of=(LINK_KEY,), none_of=(EPISODES_KEY,))


def film_filter(recs: DataFrame) -> DataFrame:
    """The parsed records that describe films."""
    return recs.where(is_film())


def link_id(fields: Column) -> Column:
    """The seven-digit film-database id of the record's link, when the link is a JSON string."""
    return extract_imdb_id(string_value(F.try_element_at(fields, F.lit(LINK_KEY))))


def with_imdb_id(recs: DataFrame) -> DataFrame:
    """Add imdb_id, the seven-digit film-database id of the record link."""
    return recs.withColumn("imdb_id", link_id(F.col(FIELDS)))


def first_per_imdb(film_recs: DataFrame, carry: tuple[str, ...] = (FIELDS,)) -> DataFrame:
    """The first record in file order per imdb_id; records without an id form one group.

    Only ``carry`` travels with record_ord through the shuffle, so a report
    that needs just the ids moves nothing but ids.
    """
    return dedup_first(with_imdb_id(film_recs).select("imdb_id", ORD, *carry), ["imdb_id"], ORD)


def normalize(recs: DataFrame) -> DataFrame:
    """Fold alternate titles into ``alt_titles`` and resolve alias keys to canonical fields."""
    return merge_aliases(fold_keys(recs, ALT_TITLE_KEYS, ALT_TITLES), ALIAS_RULES)


def field_value(key: str) -> Column:
    """The raw JSON value of one key of the parsed record (null when absent)."""
    return F.try_element_at(F.col(FIELDS), F.lit(key))


def field_text(key: str) -> Column:
    """The field's flattened text: lists joined by spaces; null if absent or JSON null."""
    return value_text(field_value(key))


def merged_field_value(target: str) -> Column:
    """Value of a canonical field after alias resolution, without rebuilding the record.

    The first present key of the field's list wins, even when it holds JSON
    null; a plain CASE, so it compiles with the rest of the projection.
    """
    fields = F.col(FIELDS)
    winner = None
    for key in reversed(dict(ALIAS_RULES)[target]):
        value = F.try_element_at(fields, F.lit(key))
        present = F.map_contains_key(fields, F.lit(key))
        winner = F.when(present, value) if winner is None else F.when(present, value).otherwise(winner)
    return winner


def merged_field_text(target: str) -> Column:
    """Text of a canonical field after alias resolution."""
    return value_text(merged_field_value(target))


def parsed_fields(recs: DataFrame) -> DataFrame:
    """record_ord with the four parsed facts of each record (null when the field is absent)."""
    texts = recs.select(
        ORD,
        field_text("Box office").alias("box_office"),
        field_text("Budget").alias("budget"),
        merged_field_text("Release date").alias("release_date"),
        merged_field_text("Running time").alias("running_time"),
    )
    return parse_facts(texts)


def parse_facts(texts: DataFrame) -> DataFrame:
    """Replace those texts of box_office, budget, release_date and running_time that are there by their parsed values."""
    out = texts
    if "box_office" in texts.columns:
        out = money.add_dollars(out, "box_office", "box_office")
    if "budget" in texts.columns:
        out = money.add_dollars(out, "budget", "budget", citations=True)
    if "release_date" in texts.columns:
        out = dates.add_release_date(out, "release_date", "release_date")
    if "running_time" in texts.columns:
        out = durations.add_running_time(out, "running_time", "running_time")
    return out


# ---------------------------------------------------------------- the cleaning job


# Marker keys counting all records and records with an id; they cannot clash
# with scraped keys, which never start with a NUL character.
_ALL_RECORDS = "\u0000records"
_WITH_ID = "\u0000imdb_id"


def sparse_report(deduped: DataFrame) -> DataFrame:
    """Per key of the normalised, deduplicated records: nulls and whether it survives the 90% rule.

    One pass: every record contributes one entry per present key (flagged
    non-null or not) plus marker entries for the record count and the
    records with an id, all counted in one grouped aggregation.  The final
    window runs over one row per distinct key.
    """
    from pyspark.sql import Window

    entries = F.concat(
        F.array(F.struct(F.lit(_ALL_RECORDS).alias("key"), F.lit(True).alias("filled"))),
        F.array(F.struct(F.lit(_WITH_ID).alias("key"), F.col("imdb_id").isNotNull().alias("filled"))),
        F.transform(
            F.map_entries(F.col(FIELDS)),
            lambda e: F.struct(e["key"].alias("key"), (~F.is_variant_null(e["value"])).alias("filled")),
        ),
    )
    per_key = (
        deduped.select(F.explode(entries).alias("e"))
        .groupBy(F.col("e.key").alias("key"))
        .agg(F.count_if(F.col("e.filled")).alias("filled"))
    )
    n = F.max(F.when(F.col("key") == _ALL_RECORDS, F.col("filled"))).over(Window.partitionBy())
    report = per_key.withColumn("n", n).where(F.col("key") != _ALL_RECORDS)
    return report.select(
        F.when(F.col("key") == _WITH_ID, F.lit("imdb_id")).otherwise(F.col("key")).alias("key"),
        (F.col("n") - F.col("filled")).alias("nulls"),
        ((F.col("n") - F.col("filled")) < F.col("n") * SPARSE_SHARE).alias("kept"),
    )


def deduplicated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film records, normalised, first per imdb_id: imdb_id, record_ord, fields."""
    return deduplicate(read_record_table(spark, table_path(tables_dir, "wiki_infobox")))


def deduplicate(raw: DataFrame) -> DataFrame:
    """Raw records (record_ord, record_json) to normalised film records, first per imdb_id."""
    return normalize(first_per_imdb(film_filter(parse_records(raw))))


def wide_films(deduped: DataFrame, keep_needed: bool = True) -> DataFrame:
    """The deduplicated records as a wide table of the keys that survive the 90% null rule."""
    report = sparse_report(deduped).collect()
    # The id comes from the link column; without it no record can be matched.
    require_columns([r["key"] for r in report], [LINK_KEY])
    kept = sorted(r["key"] for r in report if r["kept"] and r["key"] != "imdb_id")
    if keep_needed:
        kept = sorted(set(kept) | (set(NEEDED_COLUMNS) - {"imdb_id"}))
    return records_to_table(deduped, kept, keep=(ORD, "imdb_id"))


def clean_infobox_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned infobox table from the wiki_infobox table of ``tables_dir``."""
    return clean_records(read_record_table(spark, table_path(tables_dir, "wiki_infobox")))


def clean_records(raw: DataFrame) -> DataFrame:
    """One typed row per imdb_id: texts, lists of texts, and the parsed money, date and duration.

    The deduplicated records are read twice (null counts, then the table),
    so they are written once to the shared checkpoint folder.
    """
    deduped = materialize(deduplicate(raw), "deduplicated-records")
    wide = wide_films(deduped)
    out = [F.col(ORD), F.col("imdb_id")]
    others = [c for c in wide.columns if c not in (ORD, "imdb_id") and c not in FACT_FIELDS]
    # A record key may be named like one of the parsed columns.
    parsed = ("box_office", "budget", "release_date", "running_time")
    for name, column in column_names_for(others, taken=parsed).items():
        v = qcol(name)
        if name in TEXT_COLUMNS:
            out.append(value_text(v).alias(column))
        elif name == ALT_TITLES:
            out.append(value_json(v).alias(column))
        else:
            out.append(text_list(v).alias(column))
    out += [
        value_text(qcol("Box office")).alias("box_office"),
        value_text(qcol("Budget")).alias("budget"),
        value_text(qcol("Release date")).alias("release_date"),
        value_text(qcol("Running time")).alias("running_time"),
    ]
    return parse_facts(wide.select(*out))


# Fields of the movies table that hold lists; those with aliases are resolved.
MOVIE_LISTS = (
    "Country", "Distributor", "Producer(s)", "Director", "Starring",
    "Cinematography", "Editor(s)", "Writer(s)", "Composer(s)", "Based on",
)


def movie_fields(recs: DataFrame, *keep: str) -> DataFrame:
    """Parsed records reduced to what the movies table reads, and ``keep``; free-text facts are still text."""
    merged = dict(ALIAS_RULES)
    lists = {f: merged_field_value(f) if f in merged else field_value(f) for f in MOVIE_LISTS}
    return with_imdb_id(recs).select(
        ORD,
        "imdb_id",
        *keep,
        *[field_text(c).alias(c) for c in ("url", "title", LINK_KEY)],
        *[text_list(v).alias(f) for f, v in lists.items()],
        field_text("Box office").alias("box_office"),
        field_text("Budget").alias("budget"),
        merged_field_text("Release date").alias("release_date"),
        merged_field_text("Running time").alias("running_time"),
    )


def film_facts(raw: DataFrame) -> DataFrame:
    """One row per film-database id with the fields of the movies table, from its first film record.

    The same values as ``clean_records`` gives, but only these fields are read
    and shuffled, and no pass over the records is needed to find their keys.
    """
    films = filter_null(movie_fields(film_filter(parse_records(raw))), "imdb_id")
    return parse_facts(dedup_first(films, ["imdb_id"], ORD))


# ---------------------------------------------------------------- registered reports


def infobox_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and present key: kind of JSON value and its flattened text."""
    kv = explode_fields(records(spark, tables_dir))
    return kv.select(
        ORD, "key", value_kind(F.col("value")).alias("value_kind"), value_text(F.col("value")).alias("value_text")
    )


def infobox_key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key over all records: how often present, and present with a non-null value."""
    kv = explode_fields(records(spark, tables_dir))
    return kv.groupBy("key").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(~F.is_variant_null(F.col("value"))).alias("non_null"),
    )


def film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_ord of every record describing a film."""
    return film_filter(records(spark, tables_dir)).select(ORD)


def alt_titles_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and alternate-title key folded into alt_titles."""
    recs = records(spark, tables_dir)
    folded = recs.select(ORD, F.explode(folded_entries(F.col(FIELDS), ALT_TITLE_KEYS)).alias("key", "value"))
    return folded.select(ORD, "key", value_text(F.col("value")).alias("value_text"))


def merged_alias_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record and canonical field: the alias key that supplies it and its text."""
    recs = records(spark, tables_dir)
    won = recs.select(ORD, F.explode(alias_winners(F.col(FIELDS), ALIAS_RULES)).alias("w"))
    return won.select(
        ORD,
        F.col("w.target").alias("target"),
        F.col("w.source_key").alias("source_key"),
        value_text(F.col("w.value")).alias("value_text"),
    )


def imdb_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_ord and the film-database id of every record's link."""
    return records(spark, tables_dir).select(ORD, link_id(F.col(FIELDS)).alias("imdb_id"))


def first_record_per_imdb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first film record in file order per imdb_id (null ids as one group)."""
    return first_per_imdb(film_filter(records(spark, tables_dir)), carry=()).select("imdb_id", ORD)


def duplicate_imdb_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imdb_ids claimed by several film records, with the number of distinct record texts."""
    films = with_imdb_id(film_filter(records(spark, tables_dir))).where(F.col("imdb_id").isNotNull())
    return (
        films.groupBy("imdb_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(JSON).alias("distinct_texts"),
            F.min(ORD).alias("first_ord"),
        )
        .where(F.col("records") >= 2)
    )


def sparse_infobox_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keys of the deduplicated film records survive the 90% null rule."""
    return sparse_report(deduplicated_films(spark, tables_dir))


def non_string_infobox_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the checked fields holding a list, number, boolean or object."""
    kv = explode_fields(records(spark, tables_dir)).where(F.col("key").isin(*CHECKED_FIELDS))
    kinds = kv.select(ORD, "key", value_kind(F.col("value")).alias("value_kind"), value_json(F.col("value")).alias("value_json"))
    return kinds.where(~F.col("value_kind").isin("string", "null"))


def box_office_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar amount of every record's 'Box office' text (ranges and million/billion forms read)."""
    recs = records(spark, tables_dir)
    text = field_text("Box office")
    texts = recs.select(ORD, text.alias("box_office")).where(F.col("box_office").isNotNull())
    return money.add_dollars(texts, "box_office", "box_office")


def budget_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar amount of every record's 'Budget' text, citation marks removed first."""
    recs = records(spark, tables_dir)
    text = field_text("Budget")
    texts = recs.select(ORD, text.alias("budget")).where(F.col("budget").isNotNull())
    return money.add_dollars(texts, "budget", "budget", citations=True)


def release_dates_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First recognisable date in every release text (alias keys resolved)."""
    recs = records(spark, tables_dir).select(ORD, merged_field_text("Release date").alias("text"))
    texts = recs.where(F.col("text").isNotNull())
    return dates.add_release_date(texts, "text", "release_date").select(ORD, "release_date")


def running_times_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of every running-time text (alias keys resolved)."""
    recs = records(spark, tables_dir).select(ORD, merged_field_text("Running time").alias("text"))
    texts = recs.where(F.col("text").isNotNull())
    return durations.add_running_time(texts, "text", "running_time").select(ORD, "running_time")


def _money_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir)
    stacked = recs.select(
        ORD,
        F.explode(
            F.array(
                F.struct(F.lit("box_office").alias("field"), field_text("Box office").alias("text")),
                F.struct(F.lit("budget").alias("field"), field_text("Budget").alias("text")),
            )
        ).alias("e"),
    )
    return stacked.select(ORD, "e.field", "e.text").where(F.col("text").isNotNull())


def money_pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per money field, how many texts each of the two money forms recognises."""
    t = _money_texts(spark, tables_dir)
    one, two = money.has_form_one(F.col("text")), money.has_form_two(F.col("text"))
    return t.groupBy("field").agg(
        F.count(F.lit(1)).alias("texts"),
        F.count_if(one).alias("form_one"),
        F.count_if(two).alias("form_two"),
        F.count_if(one & two).alias("both"),
        F.count_if(~one & ~two).alias("neither"),
    )


def money_unmatched_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money texts neither form recognises, to widen the parser."""
    t = _money_texts(spark, tables_dir)
    forms = [money.FLAGS + money.MONEY_FORM_ONE, money.FLAGS + money.MONEY_FORM_TWO]
    return unmatched_rows(t, "text", forms, ignore_case=True).select("field", ORD, "text")


def _running_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir).select(ORD, merged_field_text("Running time").alias("text"))
    return recs.where(F.col("text").isNotNull())


def running_time_pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many running-time texts are exactly 'N minutes', start with 'N m', or neither."""
    t = _running_texts(spark, tables_dir)
    strict = durations.matches_strict_minutes(F.col("text"))
    relaxed = durations.matches_relaxed_minutes(F.col("text"))
    return profile.pattern_coverage(t, F.col("text"), {"strict": strict, "relaxed": relaxed, "neither": ~relaxed & ~strict})


def running_time_unmatched_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time texts that do not start with 'N m'."""
    t = _running_texts(spark, tables_dir)
    relaxed = durations.FLAGS + durations.RELAXED_MINUTES
    return unmatched_rows(t, "text", [relaxed], ignore_case=True).select(ORD, "text")


def _release_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir).select(ORD, merged_field_text("Release date").alias("text"))
    return recs.where(F.col("text").isNotNull())


def release_date_pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many release texts each date form matches, and how many none."""
    t = _release_texts(spark, tables_dir)
    forms = [dates.has_date_form(F.col("text"), i) for i in (1, 2, 3, 4)]
    none = ~forms[0] & ~forms[1] & ~forms[2] & ~forms[3]
    a = t.agg(
        F.count(F.lit(1)).alias("texts"),
        *[F.count_if(f).alias(f"m{i + 1}") for i, f in enumerate(forms)],
        F.count_if(none).alias("m0"),
    )
    rows = F.array(*[F.struct(F.lit(i).alias("form"), F.col(f"m{i}").alias("matched")) for i in (1, 2, 3, 4, 0)])
    return a.select("texts", F.explode(rows).alias("e")).select(
        F.col("e.form").cast("int").alias("form"), "texts", F.col("e.matched").alias("matched")
    )


def release_date_unmatched_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release texts that no date form matches."""
    t = _release_texts(spark, tables_dir)
    forms = [dates.FLAGS + f for f in dates.DATE_FORMS]
    return unmatched_rows(t, "text", forms, ignore_case=False).select(ORD, "text")


def record_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five, last five and positions 3600-3604 of the raw records in file order."""
    raw = read_record_table(spark, table_path(tables_dir, "wiki_infobox"))
    total = raw.count()
    head = profile.slice_rows(raw, ORD, 5).withColumn("slice", F.lit("head"))
    tail = profile.slice_rows(raw, ORD, 5, from_end=True, total=total).withColumn("slice", F.lit("tail"))
    middle = profile.slice_rows(raw, ORD, 5, offset=3600).withColumn("slice", F.lit("middle"))
    return head.unionByName(tail).unionByName(middle).select("slice", "position", ORD, JSON)


def record_sample(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A uniform sample of n raw records without replacement, repeatable by seed."""
    raw = read_record_table(spark, table_path(tables_dir, "wiki_infobox"))
    return profile.sample_rows(raw, ORD, n, seed).select(ORD, JSON)


def approx_infobox_key_frequencies(spark: SparkSession, tables_dir: str, support: float = 0.0075) -> DataFrame:
    """Keys present in about ``support`` of the records or more, with estimated presence counts.

    One bounded-memory pass: a frequent-items sketch over the keys of every
    record.  Its error is at most 3.5 / 1,000,000 of all key occurrences (a
    few dozen keys per record), well inside 0.1% of the record count, so
    with ``support`` between 0.5% and 1% every key present in 1% of the
    records is reported and none present in under 0.5%.
    """
    keys = explode_fields(records(spark, tables_dir)).select("key")
    n = read_record_table(spark, table_path(tables_dir, "wiki_infobox")).count()
    return approx.frequent_items(keys, "key", support, n, out="present_estimate")


def infobox_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record as one row, one column per key seen anywhere (values as compact JSON)."""
    recs = records(spark, tables_dir)
    wide = records_to_table(recs, discover_json_keys(recs))
    return wide.select(ORD, *[value_json(qcol(c)).alias(c) for c in wide.columns if c != ORD])


def drop_sparse_infobox_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated film table without columns of 90% or more nulls, needed columns kept."""
    wide = wide_films(materialize(deduplicated_films(spark, tables_dir), "deduplicated-records"))
    return wide.select(ORD, "imdb_id", *[value_json(qcol(c)).alias(c) for c in wide.columns if c not in (ORD, "imdb_id")])


def clean_infobox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records to one typed row per film-database id."""
    return clean_infobox_frame(spark, tables_dir)



# ---------------------------------------------------------------- the same results in DuckDB SQL
# DuckDB statements of the same results over views named like the tables;
# the tests compare the Spark jobs with them.  DuckDB's regular expressions
# have no look-ahead and an ASCII-only \s, so white space is spelled out and
# the look-ahead of the range rule becomes a captured next character.

_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MONTHS_SQL = "(January|February|March|April|May|June|July|August|September|October|November|December)"


def _sql_text(v: str) -> str:
    """value_text of a JSON value in DuckDB."""
    return (
        f"CASE json_type({v}) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN {v}->>'$' "
        f"WHEN 'ARRAY' THEN array_to_string(json_extract_string({v}, '$[*]'), ' ') ELSE CAST({v} AS VARCHAR) END"
    )


def _sql_quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_merged_text(target: str) -> str:
    sources = dict(ALIAS_RULES)[target]
    whens = " ".join(
        f"WHEN list_contains(json_keys(record_json), {_sql_quote(k)}) THEN {_sql_text('(record_json->' + _sql_quote(k) + ')')}"
        for k in sources
    )
    return f"CASE {whens} END"


_SQL_FILMS = (
    "(list_contains(json_keys(record_json), 'Director') OR list_contains(json_keys(record_json), 'Directed by')) "
    "AND list_contains(json_keys(record_json), 'imdb_link') AND NOT list_contains(json_keys(record_json), 'No. of episodes')"
)
_SQL_IMDB = (
    "CASE WHEN json_type(record_json->'imdb_link') = 'VARCHAR' "
    "THEN nullif(regexp_extract(record_json->>'imdb_link', 'tt[0-9]{7}'), '') END"
)
_MONEY_ONE = r"\$" + _WS + r"*\d+\.?\d*" + _WS + r"*[mb]illi?on"
_MONEY_TWO = r"\$" + _WS + r"*\d{1,3}(?:[,.]\d{3})+"


def _sql_dollars(text: str, citations: bool) -> str:
    ranged = f"regexp_replace({text}, '^((?s:.*?))\\$[^\\n]*[-—–]([^a-z]|$)', '\\1$\\2')"
    if citations:
        ranged = f"regexp_replace({ranged}, '\\[\\d+\\]{_WS}*', '', 'g')"
    tok = f"regexp_extract({ranged}, '(?i)({_MONEY_ONE}|{_MONEY_TWO})', 1)"
    return (
        f"(SELECT TRY_CAST(replace(regexp_extract(tok, '\\d[\\d.,]*'), ',', '') AS DOUBLE) "
        f"* CASE WHEN tok ILIKE '%m%on' THEN 1e6 WHEN tok ILIKE '%b%on' THEN 1e9 ELSE 1 END FROM (SELECT {tok} AS tok))"
    )


_DATE_ONE = _MONTHS_SQL + _WS + r"([123]\d)," + _WS + r"(\d{4})"
_DATE_TWO = r"(\d{4})[^\n]([01]\d)[^\n]([123]\d)"
_DATE_THREE = _MONTHS_SQL + _WS + r"(\d{4})"
_DATE_FOUR = r"(\d{4})"
_MONTH_LIST = "['January','February','March','April','May','June','July','August','September','October','November','December']"


def _sql_date(text: str) -> str:
    months = _MONTHS_SQL[1:-1]
    forms = [
        f"(?:{months}){_WS}[123]\\d,{_WS}\\d{{4}}",
        "\\d{4}[^\\n][01]\\d[^\\n][123]\\d",
        f"(?:{months}){_WS}\\d{{4}}",
        "\\d{4}",
    ]
    tok = f"regexp_extract({text}, '{'|'.join(forms)}', 0)"

    def ymd(y, m, d):
        return f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({y} AS INTEGER), TRY_CAST({m} AS INTEGER), TRY_CAST({d} AS INTEGER)) AS DATE)"

    return (
        "(SELECT CASE "
        f"WHEN regexp_full_match(tok, '{_DATE_ONE}') THEN "
        + ymd(f"regexp_extract(tok, '{_DATE_ONE}', 3)", f"list_position({_MONTH_LIST}, regexp_extract(tok, '{_DATE_ONE}', 1))", f"regexp_extract(tok, '{_DATE_ONE}', 2)")
        + f" WHEN regexp_full_match(tok, '{_DATE_TWO}') THEN "
        + ymd(f"regexp_extract(tok, '{_DATE_TWO}', 1)", f"regexp_extract(tok, '{_DATE_TWO}', 2)", f"regexp_extract(tok, '{_DATE_TWO}', 3)")
        + f" WHEN regexp_full_match(tok, '{_DATE_THREE}') THEN "
        + ymd(f"regexp_extract(tok, '{_DATE_THREE}', 2)", f"list_position({_MONTH_LIST}, regexp_extract(tok, '{_DATE_THREE}', 1))", "1")
        + f" WHEN regexp_full_match(tok, '{_DATE_FOUR}') THEN "
        + ymd("tok", "1", "1")
        + f" END FROM (SELECT {tok} AS tok))"
    )


_RUNNING = r"(\d+)" + _WS + r"*ho?u?r?s?" + _WS + r"*(\d*)|(\d+)" + _WS + r"*m"


def _sql_minutes(text: str) -> str:
    def part(g):
        return f"coalesce(TRY_CAST(regexp_extract({text}, '{_RUNNING}', {g}) AS DOUBLE), 0)"

    return f"CASE WHEN {text} IS NULL THEN NULL WHEN {part(3)} <> 0 THEN {part(3)} ELSE {part(1)} * 60 + {part(2)} END"


FILM_RECORDS_SQL = f"SELECT record_ord FROM wiki_infobox WHERE {_SQL_FILMS}"

IMDB_IDS_SQL = f"SELECT record_ord, {_SQL_IMDB} AS imdb_id FROM wiki_infobox"

FIRST_RECORD_PER_IMDB_SQL = f"""
SELECT imdb_id, min(record_ord) AS record_ord FROM (SELECT record_ord, {_SQL_IMDB} AS imdb_id FROM wiki_infobox WHERE {_SQL_FILMS})
GROUP BY imdb_id
"""

DUPLICATE_IMDB_LINKS_SQL = f"""
SELECT imdb_id, count(*)::BIGINT AS records, count(DISTINCT record_json)::BIGINT AS distinct_texts,
       min(record_ord) AS first_ord
FROM (SELECT record_ord, record_json, {_SQL_IMDB} AS imdb_id FROM wiki_infobox WHERE {_SQL_FILMS})
WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) >= 2
"""

INFOBOX_KEY_PRESENCE_SQL = """
SELECT key, count(*)::BIGINT AS present,
       count(*) FILTER (WHERE json_type(json_extract(record_json, key)) <> 'NULL')::BIGINT AS non_null
FROM (SELECT record_json, unnest(list_distinct(json_keys(record_json))) AS key FROM wiki_infobox)
GROUP BY key
"""

INFOBOX_KEY_VALUES_SQL = f"""
SELECT record_ord, key,
       CASE json_type(v) WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS value_kind,
       {_sql_text('v')} AS value_text
FROM (SELECT record_ord, key, json_extract(record_json, key) AS v
      FROM (SELECT record_ord, record_json, unnest(list_distinct(json_keys(record_json))) AS key FROM wiki_infobox))
"""

ALT_TITLES_FOLD_SQL = f"""
SELECT record_ord, key, {_sql_text('v')} AS value_text
FROM (SELECT record_ord, key, json_extract(record_json, key) AS v
      FROM (SELECT record_ord, record_json, unnest(list_distinct(json_keys(record_json))) AS key FROM wiki_infobox))
WHERE key IN ({", ".join(_sql_quote(k) for k in ALT_TITLE_KEYS)})
"""

MERGED_ALIAS_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT record_ord, {_sql_quote(target)} AS target, source_key, "
    f"{_sql_text('json_extract(record_json, source_key)')} AS value_text FROM ("
    f"SELECT record_ord, record_json, CASE "
    + " ".join(f"WHEN list_contains(json_keys(record_json), {_sql_quote(k)}) THEN {_sql_quote(k)}" for k in sources)
    + " END AS source_key FROM wiki_infobox) WHERE source_key IS NOT NULL"
    for target, sources in ALIAS_RULES
)

BOX_OFFICE_AMOUNTS_SQL = f"""
SELECT record_ord, {_sql_dollars('text', False)} AS box_office
FROM (SELECT record_ord, {_sql_text("(record_json->'Box office')")} AS text FROM wiki_infobox) WHERE text IS NOT NULL
"""

BUDGET_AMOUNTS_SQL = f"""
SELECT record_ord, {_sql_dollars('text', True)} AS budget
FROM (SELECT record_ord, {_sql_text("(record_json->'Budget')")} AS text FROM wiki_infobox) WHERE text IS NOT NULL
"""

RELEASE_DATES_WIKI_SQL = f"""
SELECT record_ord, {_sql_date('text')} AS release_date
FROM (SELECT record_ord, {_sql_merged_text('Release date')} AS text FROM wiki_infobox) WHERE text IS NOT NULL
"""

RUNNING_TIMES_WIKI_SQL = f"""
SELECT record_ord, {_sql_minutes('text')} AS running_time
FROM (SELECT record_ord, {_sql_merged_text('Running time')} AS text FROM wiki_infobox) WHERE text IS NOT NULL
"""

_MONEY_TEXTS = f"""(SELECT record_ord, 'box_office' AS field, {_sql_text("(record_json->'Box office')")} AS text FROM wiki_infobox
 UNION ALL SELECT record_ord, 'budget', {_sql_text("(record_json->'Budget')")} FROM wiki_infobox)"""

MONEY_PATTERN_COVERAGE_SQL = f"""
SELECT field, count(*)::BIGINT AS texts, count(*) FILTER (WHERE f1)::BIGINT AS form_one,
       count(*) FILTER (WHERE f2)::BIGINT AS form_two, count(*) FILTER (WHERE f1 AND f2)::BIGINT AS both,
       count(*) FILTER (WHERE NOT f1 AND NOT f2)::BIGINT AS neither
FROM (SELECT field, regexp_matches(text, '(?i){_MONEY_ONE}') AS f1, regexp_matches(text, '(?i){_MONEY_TWO}') AS f2
      FROM {_MONEY_TEXTS} WHERE text IS NOT NULL)
GROUP BY field
"""

MONEY_UNMATCHED_VALUES_SQL = f"""
SELECT field, record_ord, text FROM {_MONEY_TEXTS}
WHERE text IS NOT NULL AND NOT regexp_matches(text, '(?i){_MONEY_ONE}') AND NOT regexp_matches(text, '(?i){_MONEY_TWO}')
"""

_RUNNING_TEXTS = f"(SELECT record_ord, {_sql_merged_text('Running time')} AS text FROM wiki_infobox)"

RUNNING_TIME_PATTERN_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS texts,
       count(*) FILTER (WHERE regexp_full_match(text, '(?i)\\d*{_WS}*minutes'))::BIGINT AS strict,
       count(*) FILTER (WHERE regexp_matches(text, '(?i)^\\d*{_WS}*m'))::BIGINT AS relaxed,
       count(*) FILTER (WHERE NOT regexp_matches(text, '(?i)^\\d*{_WS}*m')
                          AND NOT regexp_full_match(text, '(?i)\\d*{_WS}*minutes'))::BIGINT AS neither
FROM {_RUNNING_TEXTS} WHERE text IS NOT NULL
"""

RUNNING_TIME_UNMATCHED_VALUES_SQL = f"""
SELECT record_ord, text FROM {_RUNNING_TEXTS}
WHERE text IS NOT NULL AND NOT regexp_matches(text, '(?i)^\\d*{_WS}*m')
"""

_RELEASE_TEXTS = f"(SELECT record_ord, {_sql_merged_text('Release date')} AS text FROM wiki_infobox)"
_DATE_MATCH = [
    f"regexp_matches(text, '{_DATE_ONE}')",
    f"regexp_matches(text, '{_DATE_TWO}')",
    f"regexp_matches(text, '{_DATE_THREE}')",
    f"regexp_matches(text, '{_DATE_FOUR}')",
]

RELEASE_DATE_PATTERN_COVERAGE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT {i + 1} AS form, count(*)::BIGINT AS texts, count(*) FILTER (WHERE {m})::BIGINT AS matched "
        f"FROM {_RELEASE_TEXTS} WHERE text IS NOT NULL"
        for i, m in enumerate(_DATE_MATCH)
    ]
    + [
        f"SELECT 0, count(*)::BIGINT, count(*) FILTER (WHERE NOT ({' OR '.join(_DATE_MATCH)}))::BIGINT "
        f"FROM {_RELEASE_TEXTS} WHERE text IS NOT NULL"
    ]
)

RELEASE_DATE_UNMATCHED_VALUES_SQL = f"""
SELECT record_ord, text FROM {_RELEASE_TEXTS} WHERE text IS NOT NULL AND NOT ({' OR '.join(_DATE_MATCH)})
"""

NON_STRING_INFOBOX_VALUES_SQL = f"""
SELECT record_ord, key,
       CASE json_type(v) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE 'number' END AS value_kind, CAST(v AS VARCHAR) AS value_json
FROM (SELECT record_ord, key, json_extract(record_json, key) AS v
      FROM (SELECT record_ord, record_json, unnest(list_distinct(json_keys(record_json))) AS key FROM wiki_infobox))
WHERE key IN ({", ".join(_sql_quote(k) for k in CHECKED_FIELDS)}) AND json_type(v) NOT IN ('VARCHAR', 'NULL')
"""

RECORD_SLICES_SQL = """
WITH o AS (SELECT record_ord, record_json, (row_number() OVER (ORDER BY record_ord) - 1)::BIGINT AS position,
                  count(*) OVER () AS n FROM wiki_infobox)
SELECT 'head' AS slice, position, record_ord, record_json FROM o WHERE position < 5
UNION ALL SELECT 'tail', position, record_ord, record_json FROM o WHERE position >= n - 5
UNION ALL SELECT 'middle', position, record_ord, record_json FROM o WHERE position BETWEEN 3600 AND 3604
"""

_ALIAS_KEYS = sorted({k for t, srcs in ALIAS_RULES for k in (*srcs, t)})

SPARSE_INFOBOX_KEYS_SQL = f"""
WITH firsts AS ({FIRST_RECORD_PER_IMDB_SQL}),
recs AS (SELECT f.imdb_id, w.record_json FROM firsts f JOIN wiki_infobox w USING (record_ord)),
n AS (SELECT count(*) AS n FROM recs),
keyed AS (SELECT record_json, unnest(list_distinct(json_keys(record_json))) AS key FROM recs),
plain AS (SELECT key, json_type(json_extract(record_json, key)) <> 'NULL' AS filled FROM keyed
          WHERE key NOT IN ({", ".join(_sql_quote(k) for k in ALT_TITLE_KEYS)})
            AND key NOT IN ({", ".join(_sql_quote(k) for k in _ALIAS_KEYS)})),
merged AS ({" UNION ALL ".join(
    f"SELECT {_sql_quote(target)} AS key, json_type(json_extract(record_json, src)) <> 'NULL' AS filled FROM "
    f"(SELECT record_json, CASE "
    + " ".join(f"WHEN list_contains(json_keys(record_json), {_sql_quote(k)}) THEN {_sql_quote(k)}" for k in sources)
    + " END AS src FROM recs) WHERE src IS NOT NULL"
    for target, sources in ALIAS_RULES
)}),
folded AS (SELECT 'alt_titles' AS key, TRUE AS filled FROM recs
           WHERE len(list_intersect(json_keys(record_json), [{", ".join(_sql_quote(k) for k in ALT_TITLE_KEYS)}])) > 0),
ids AS (SELECT 'imdb_id' AS key, imdb_id IS NOT NULL AS filled FROM recs),
everything AS (SELECT * FROM plain UNION ALL SELECT * FROM merged UNION ALL SELECT * FROM folded
               UNION ALL SELECT * FROM ids)
SELECT key, (n - count(*) FILTER (WHERE filled))::BIGINT AS nulls, (n - count(*) FILTER (WHERE filled)) < n * 0.9 AS kept
FROM everything, n GROUP BY key, n
"""


def infobox_list_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, how many records hold a list of each length, to find very long lists before flattening."""
    kv = explode_fields(records(spark, tables_dir))
    items = F.try_variant_get(F.col("value"), "$", "array<variant>")
    lists = kv.select("key", F.size(items).alias("length")).where(items.isNotNull())
    return lists.groupBy("key", "length").agg(F.count(F.lit(1)).alias("records"))


INFOBOX_LIST_LENGTHS_SQL = """
SELECT key, CAST(json_array_length(v) AS INTEGER) AS length, count(*)::BIGINT AS records
FROM (SELECT key, json_extract(record_json, key) AS v
      FROM (SELECT record_json, unnest(list_distinct(json_keys(record_json))) AS key FROM wiki_infobox))
WHERE json_type(v) = 'ARRAY' GROUP BY 1, 2
"""
