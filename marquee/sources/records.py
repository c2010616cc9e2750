"""Scraped infobox records: ragged JSON objects whose keys vary per record.

Key presence carries meaning (a key may hold JSON null), so records are kept
as ``MAP<STRING, VARIANT>`` while they are filtered and renamed, and only
turned into columns once the set of keys is known.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.variants import value_json
from marquee.names import quote
from marquee.session import allow_duplicate_json_keys, materialize

ORD = "record_ord"
JSON = "record_json"
FIELDS = "fields"

_ESCAPED = re.compile(r"\\.", re.DOTALL)


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """A parquet table of ``record_ord`` (file order) and ``record_json`` (one object)."""
    return spark.read.parquet(path).select(ORD, JSON)


def read_json_records(spark: SparkSession, path: str, lines: bool = True, keep_file_order: bool = True) -> DataFrame:
    """Read JSON records from files, keeping file order in ``record_ord``.

    With ``lines=True`` each line holds one object (the layout to use at
    scale: files split across tasks).  Otherwise each file holds one JSON
    array of any length; one task per file cuts it into its items, and all
    tasks parse them.  ``record_ord`` is unique
    and ascending in (file name, position) order, with gaps.  File order
    costs one sort of the records; with ``keep_file_order=False`` the ids
    are unique but only ascending within each input split, and no shuffle
    happens.
    """
    if lines and not keep_file_order:
        text = spark.read.text(path).where(F.trim(F.col("value")) != "")
        return text.select(F.monotonically_increasing_id().alias(ORD), F.col("value").alias(JSON))
    if lines:
        raw = (
            spark.read.text(path)
            .select(
                F.col("value").alias(JSON),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_pos"),
            )
            .where(F.trim(F.col(JSON)) != "")
        )
        # A range-partitioned sort makes the ids ascending across partitions.
        # The sort's boundaries are sampled per action, so the ids are fixed
        # once by writing them: every later action sees the same record_ord.
        ordered = raw.orderBy("_file", "_block", "_pos")
        return materialize(ordered.select(F.monotonically_increasing_id().alias(ORD), JSON), "json-records")
    return _read_json_arrays(spark, path)


def _array_cutter() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut JSON arrays behind each object among their items; every part is a JSON array again.

    Rows (``path``, ``value``) hold the text of each file in order, split at
    every ``}``.  All parts but a file's first start with a null that is no
    item.  ``at`` is where in its file a part starts.  Only one part is held
    at a time, however long the array.

    The function is made here so that it travels to the tasks whole: they need
    not have this package installed.
    """

    def cut_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, held, start, at, depth, quoted = None, [], 0, 0, 0, 0
        done: list[tuple[str, int, str]] = []

        def cut(end: str) -> None:
            nonlocal held, start
            text = "".join(held)
            done.append((file, start, (text if start == 0 else "[null" + text) + end))
            held, start = [], at

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [(), (), ()]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))], ["path", "at", "value"])

        for batch in batches:
            for path, text in zip(batch.column("path").to_pylist(), batch.column("value").to_pylist()):
                if path != file:
                    if file is not None:
                        cut("")
                    file, start, at, depth, quoted = path, 0, 0, 0, 0
                else:
                    held.append("}")
                    at += 1
                    if not quoted:
                        depth -= 1
                        if depth == 1:
                            cut("]")
                held.append(text)
                at += len(text)
                between = (_ESCAPED.sub("", text) if "\\" in text else text).split('"')
                outside = "".join(between[quoted::2])
                depth += outside.count("{") + outside.count("[") - outside.count("]")
                quoted = (quoted + len(between) - 1) % 2
            yield flush()
        if file is not None:
            cut("")
            yield flush()

    return cut_arrays


def _read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """The items of files that hold one JSON array each; see ``read_json_records``."""
    allow_duplicate_json_keys(spark)
    texts = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    in_order = texts.repartition("path").sortWithinPartitions("path", "_block", "_pos").select("path", "value")
    # Dealt out again, so that parsing is not left to one task per file.
    parts = materialize(in_order.mapInArrow(_array_cutter(), "path string, at long, value string").repartition("path", "at"), "json-arrays")
    # Only the paths are ranked; the records stay where they are.
    numbers = parts.select("path").distinct().select("path", F.row_number().over(Window.orderBy("path")).alias("_file"))
    items = parts.join(F.broadcast(numbers), "path").select(
        "_file", "at", F.posexplode(F.variant_get(F.parse_json("value"), "$", "array<variant>")).alias("_pos", "_item")
    )
    return items.where((F.col("at") == 0) | (F.col("_pos") > 0)).select(
        (F.col("_file").cast("long") * (1 << 40) + F.col("at") + F.col("_pos")).alias(ORD),
        value_json(F.col("_item")).alias(JSON),
    )


def parse_records(records: DataFrame, json_col: str = JSON, out: str = FIELDS) -> DataFrame:
    """Add ``out``, the record as ``MAP<STRING, VARIANT>``.

    Text that is not a JSON object stops the job; a repeated key keeps its
    last value.
    """
    allow_duplicate_json_keys(records.sparkSession)
    as_map = F.try_variant_get(F.parse_json(F.col(json_col)), "$", "map<string,variant>")
    checked = F.coalesce(
        as_map,
        F.raise_error(F.concat(F.lit("record is not a JSON object: "), F.substring(F.col(json_col), 1, 200))),
    )
    # The parsed map comes out of a one-row generator: filters on values read
    # from it cannot be pushed below the parse, so each record is parsed once.
    others = [F.col(c) for c in records.columns if c != out]
    return records.select(*others, F.inline(F.array(F.struct(checked.alias(out)))))


def is_record(json: Column) -> Column:
    """Whether the text is one JSON object."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(json)).startswith("OBJECT"), F.lit(False))


def explode_fields(records: DataFrame, fields: str = FIELDS, keep: tuple[str, ...] = (ORD,)) -> DataFrame:
    """One row per record and present key: ``keep`` columns, ``key`` and ``value`` (VARIANT)."""
    return records.select(*keep, F.explode(F.col(fields)).alias("key", "value"))


def discover_keys(records: DataFrame, fields: str = FIELDS) -> list[str]:
    """Every key present in any record, sorted; a schema-sized result."""
    keys = records.select(F.explode(F.map_keys(F.col(fields))).alias("key")).distinct()
    return sorted(r.key for r in keys.collect())


def discover_json_keys(records: DataFrame, json_col: str = JSON) -> list[str]:
    """Every top-level key of any record's JSON text, sorted, without parsing the values.

    ``json_object_keys`` streams over the top level of each object only, so
    this discovery pass costs far less than building the records' maps.
    """
    keys = records.select(F.explode(F.json_object_keys(F.col(json_col))).alias("key")).distinct()
    return sorted(r.key for r in keys.collect())


def column_names_for(keys: list[str], taken: tuple[str, ...] = ()) -> dict[str, str]:
    """Column name per key; keys equal up to case get ``_2``, ``_3`` suffixes.

    Spark resolves column names ignoring case, so ``Budget`` and ``budget``
    cannot both be columns of one table.
    """
    seen: dict[str, int] = {t.lower(): 1 for t in taken}
    names: dict[str, str] = {}
    for key in keys:
        low = key.lower()
        if low in seen:
            seen[low] += 1
            name = f"{key}_{seen[low]}"
            while name.lower() in seen:
                seen[low] += 1
                name = f"{key}_{seen[low]}"
            seen[name.lower()] = 1
        else:
            seen[low] = 1
            name = key
        names[key] = name
    return names


def records_to_table(
    records: DataFrame,
    keys: list[str] | None = None,
    fields: str = FIELDS,
    keep: tuple[str, ...] = (ORD,),
) -> DataFrame:
    """One column per key (VARIANT); an absent key or JSON null gives SQL null.

    ``keys`` defaults to every key present in any record.
    """
    if keys is None:
        keys = discover_keys(records, fields)
    names = column_names_for(keys, taken=keep)
    m = F.col(fields)
    cols = []
    for key, name in names.items():
        v = F.try_element_at(m, F.lit(key))
        cols.append(F.when(~F.is_variant_null(v), v).alias(name))
    return records.select(*[F.col(quote(k)) for k in keep], *cols)
