"""Removal of passages that an earlier document already holds.

A window of fifty words is repeated if the same words start a window in a
document with a smaller id.  Counting every window exactly would shuffle the
corpus several times over, so a count-min sketch first finds the windows that
can be repeated at all, and only those are grouped exactly.

The sketch does not count windows but their anchors.  A window's anchor is the
smallest hash among the runs of 25 words inside it.  Equal windows have equal
anchors, and neighbouring windows mostly share one, so a text has about one
anchor for every thirteen words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrow import Words, slices, window_hashes, words
from marquee.llm.sketch import may_repeat, repeated_hashes, text_bytes
from marquee.names import col
from marquee.session import materialize, table_path

WINDOW = 50


def _windows(part: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lie within one text: index of the first word, hash and anchor."""
    run = (length + 1) // 2
    hashes = part.hashes()
    window = window_hashes(hashes, length)
    least = window_hashes(hashes, run)  # becomes the minimum over the runs that start in a window
    span, reach = 1, length - run + 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    inside = np.flatnonzero(part.text_of[: len(window)] == part.text_of[length - 1 :]) if len(window) else np.zeros(0, np.int64)
    return inside, window[inside], least[inside]


def _distinct(text_of: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the first of equal values in each text."""
    order = np.lexsort((values, text_of))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (values[order][1:] != values[order][:-1]) | (text_of[order][1:] != text_of[order][:-1])
    return order[fresh]


def _anchors(rows: pa.RecordBatch, length: int) -> np.ndarray:
    """The anchors of each text's windows, once per text."""
    part = words(rows.column("text"))
    first, _, anchors = _windows(part, length)
    text_of = part.text_of[first]
    fresh = np.ones(len(anchors), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1])
    anchors = anchors[fresh]
    return anchors[_distinct(text_of[fresh], anchors)]


def repeated_windows(documents: DataFrame, length: int = WINDOW) -> DataFrame:
    """``(doc_id, window)`` for every window hash of a document that also starts in one with a smaller id."""
    # A word takes some six bytes, and there is an anchor for every thirteen words.
    bits, width = repeated_hashes(documents.select("text"), lambda rows: _anchors(rows, length), text_bytes(documents) // 64)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for rows in slices(batch):
                part = words(rows.column("text"))
                first, hashes, anchors = _windows(part, length)
                maybe = may_repeat(bits, width, anchors)
                first, hashes = first[maybe], hashes[maybe]
                text_of = part.text_of[first]
                own = _distinct(text_of, hashes)
                ids = rows.column("doc_id").take(pa.array(text_of[own]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[own].view(np.int64))], names=["doc_id", "window"])

    found = materialize(documents.mapInArrow(candidates, "doc_id long, window long"), "passage-windows")
    owners = (
        found.groupBy("window")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where(F.col("owner") < F.col("last"))
        .select("window", "owner")
    )
    return found.join(owners, "window").where(F.col("owner") < F.col("doc_id")).select("doc_id", "window")


def remove_repeated_passages(documents: DataFrame, length: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's words without those in windows that start in a document with a smaller id.

    Returns ``key``, ``n_words``, ``n_removed``, ``text`` (the kept words
    joined by single spaces) and ``kept_sha256``.  Windows are judged on the
    input.  Rows with a null id keep all their words and do not count as
    earlier; rows that share an id are one document in this respect.
    """
    rows = documents.select(col(key).cast("long").alias("doc_id"), F.coalesce(col(text), F.lit("")).alias("text"))
    removed = (
        repeated_windows(rows.where(F.col("doc_id").isNotNull()), length)
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("windows"))
    )
    joined = rows.join(removed.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").drop("_id")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                part = words(rows.column("text"))
                window = window_hashes(part.hashes(), length)
                drop = np.zeros(len(part.start) + 1, np.int64)
                for i, gone in enumerate(rows.column("windows")):
                    if gone.is_valid:
                        first = part.first[i]
                        end = max(first, part.first[i + 1] - length + 1)  # a row that shares its id may be shorter than a window
                        hit = first + np.flatnonzero(np.isin(window[first:end], gone.values.to_numpy().view(np.uint64)))
                        np.add.at(drop, hit, 1)
                        np.subtract.at(drop, hit + length, 1)
                kept = np.cumsum(drop[:-1]) == 0
                data, texts = part.data.tobytes(), []
                for a, b in zip(part.first[:-1], part.first[1:], strict=True):
                    texts.append(b" ".join([data[s:e] for s, e in zip(part.start[a:b][kept[a:b]], part.end[a:b][kept[a:b]], strict=True)]))
                before = np.concatenate([[0], np.cumsum(~kept)])[part.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(np.diff(part.first)),
                        pa.array(np.diff(before)),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                        pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"],
                )

    schema = "doc_id long, n_words long, n_removed long, text string, kept_sha256 string"
    return joined.mapInArrow(keep, schema).withColumnsRenamed({"doc_id": key, "text": text})


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document's passages, and a digest of the others."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeated_passages(documents).drop("text")
