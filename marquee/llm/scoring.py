"""Log-probabilities of whole texts: smoothed word counts and a self-attention model."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrow import slices, words
from marquee.llm.attention import BLOCK, LEAST_STEPS, STEP_BLOCKS, WIDTH, AttentionModel
from marquee.llm.language import held_out
from marquee.llm.subwords import SubwordEncoder
from marquee.names import col
from marquee.session import materialize, table_path

IDS = 50_257
END_ID = 50_256
#: Stands for the end of a text among the word hashes.
END_WORD = 1
#: Most frequent words whose counts are broadcast; those of all other words are joined.
FREQUENT_WORDS = 1 << 18
#: Ids that one task reads before its weights are averaged with those of the others.
TASK_IDS = 2_000_000


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` for every word hash in the texts, and the ends of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.empty(0, np.uint64)], 0

        def report() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["word", "n"])

        for batch in batches:
            for part in slices(batch):
                held += [words(part.column("text"), lower=True).hashes(), np.full(part.num_rows, END_WORD, np.uint64)]
                size += len(held[-2])
                if size > 4_000_000:
                    yield report()
                    held, size = [np.empty(0, np.uint64)], 0
        yield report()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_scores(texts: DataFrame, counts: DataFrame, total: int, distinct: int) -> DataFrame:
    """``(doc_id, n, known, score)``: parts of each text's tokens, of those with a training count, and of its log10 probability."""
    smooth = total + 0.1 * (distinct + 1)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    shared = texts.sparkSession.sparkContext.broadcast((top["word"].to_numpy(), np.log10((top["n"].to_numpy() + 0.1) / smooth)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, score = shared.value
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), lower=True)
                hashes = np.concatenate([found.hashes(), np.full(part.num_rows, END_WORD, np.uint64)]).view(np.int64)
                text_of = np.concatenate([found.text_of, np.arange(part.num_rows)])
                at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
                hit = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
                # One row sums up a text's frequent words; each of the others is a row with its hash, for the join.
                n = np.bincount(text_of[hit], minlength=part.num_rows)
                sums = np.bincount(text_of[hit], score[at[hit]], part.num_rows)
                rest = np.flatnonzero(~hit)
                ids = part.column("doc_id").take(pa.array(np.concatenate([np.arange(part.num_rows), text_of[rest]])))
                summed = np.arange(len(ids)) < part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(np.concatenate([np.zeros(part.num_rows, np.int64), hashes[rest]]), mask=summed),
                        pa.array(np.concatenate([n, np.ones(len(rest), np.int64)])),
                        pa.array(np.concatenate([sums, np.zeros(len(rest))]), mask=~summed),
                    ],
                    names=["doc_id", "word", "n", "score"],
                )

    tokens = texts.select("doc_id", "text").mapInArrow(look_up, "doc_id long, word long, n long, score double")
    tokens = materialize(tokens, "word-scores")
    rest = tokens.where("word is not null").select("doc_id", "word", "n").join(counts.select("word", F.col("n").alias("c")), "word", "left")
    known = F.when(F.col("c") > 0, F.col("n")).otherwise(0)
    rare = rest.select("doc_id", "n", known.alias("known"), (F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.1) / smooth)).alias("score"))
    return tokens.where("word is null").select("doc_id", "n", F.col("n").alias("known"), "score").union(rare)


def _subword_ids(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, learn, ids)``: each text's ids as 16-bit numbers, with an end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum(counts)
                data = np.insert(ids, ends, END_ID).astype("<u2").tobytes()
                stops = [0, *(2 * (ends + np.arange(1, len(ends) + 1))).tolist()]
                rows = [data[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("learn"), pa.array(rows, pa.binary())], names=names)

    names = ["doc_id", "learn", "ids"]
    return texts.select("doc_id", "learn", "text").mapInArrow(encode, "doc_id long, learn boolean, ids binary")


def _id_counts(coded: DataFrame) -> np.ndarray:
    """How often each subword id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(IDS, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                total += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u2"), minlength=IDS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["id", "n"])

    out = np.zeros(IDS, np.int64)
    for row in coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row["id"]] = row["n"]
    return out


def _trained(texts: DataFrame, model: AttentionModel, passes: int) -> DataFrame:
    """``(row, n, w0, w1, ...)``: the model's weights after each task has fitted them to all its texts, averaged by the ``n`` steps that concerned them."""
    names = [f"w{i}" for i in range(WIDTH)]
    shared = texts.sparkSession.sparkContext.broadcast(vars(model))  # plain arrays

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = object.__new__(AttentionModel)
        vars(own).update({**shared.value, "rows": shared.value["rows"].copy()})
        used, held, size = np.zeros(len(own.rows), np.int64), [], 0

        def learn() -> None:
            nonlocal used
            used += own.train(np.frombuffer(b"".join(held), "<u2"), np.array([len(x) // 2 for x in held], np.int64), passes)

        for batch in batches:
            for part in slices(batch, "ids"):
                held += part.column("ids").to_pylist()
                size += part.column("ids").nbytes
                if size > 2 * TASK_IDS:
                    learn()
                    held, size = [], 0
        if held:
            learn()
        some = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(used[some]), *map(pa.array, own.rows[some].T.astype(float))], names=["row", "n", *names])

    fitted = texts.select("ids").mapInArrow(train, "row long, n long, " + ", ".join(f"{name} double" for name in names))
    return fitted.groupBy("row").agg(F.sum("n").alias("n"), *[(F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name) for name in names])


def fit_attention(coded: DataFrame, task_ids: int = TASK_IDS) -> AttentionModel:
    """A model fitted to every id of all texts.

    One task begins with about ``task_ids`` ids.  Four tasks go on from its
    weights with four times as many, and so on; each text has its turn once,
    and the weights of tasks that run side by side are averaged.
    """
    counts = _id_counts(coded)
    model = AttentionModel(counts)
    total = int(counts.sum())
    turn = F.pmod(F.xxhash64("doc_id", "ids"), F.lit(1_000_000))
    passes = -(-LEAST_STEPS // (1 + total // (BLOCK * STEP_BLOCKS)))
    done, tasks = 0, 1
    while done < 1_000_000 and total:
        share = max(1, 1_000_000 * tasks * task_ids // total)
        to = done + share if done + 2 * share < 1_000_000 else 1_000_000
        texts = coded.where((turn >= done) & (turn < to))
        if to < 1_000_000 or tasks == 1:  # the last and largest turn stays where it is read
            texts = texts.repartition(tasks)
        fitted = _trained(texts, model, passes).toArrow()
        model.rows[fitted["row"].to_numpy()] = np.stack([fitted[f"w{i}"].to_numpy() for i in range(WIDTH)], axis=1)
        done, tasks = to, 4 * tasks
    return model


def score_texts(documents: DataFrame, learn: Column, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every text by models learned from the rows where ``learn`` holds.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts, A-Z as a-z) and ``score`` (log10 probability by the
    attention model).  A null text counts as an empty one.  Rows that share a
    key give one row with their sums, and so do all rows without a key.
    """
    rows = documents.select(col(key).cast("long").alias("doc_id"), col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = materialize(_word_counts(rows.where("learn")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    base = (
        _word_scores(rows, counts, total, distinct)
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum("score").alias("base_score"),
        )
    )
    coded = materialize(_subword_ids(rows, tokenizer_file), "subword-ids")
    shared = documents.sparkSession.sparkContext.broadcast(vars(fit_attention(coded.where("learn"))))  # plain arrays

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = object.__new__(AttentionModel)
        vars(model).update(shared.value)
        for batch in batches:
            for part in slices(batch, "ids"):
                data = part.column("ids").to_pylist()
                ids = np.frombuffer(b"".join(data), "<u2")
                found = model.log10_probabilities(ids, np.array([len(x) // 2 for x in data]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    scored = coded.select("doc_id", "ids").mapInArrow(score, "doc_id long, score double")
    scored = scored.groupBy(F.col("doc_id").alias("_id")).agg(F.sum("score").alias("score"))
    return base.join(scored, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id").withColumnRenamed("doc_id", key)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probabilities; a tenth of the documents is held out of training."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    out = held_out(F.col("doc_id"), 10, 0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    scores = score_texts(documents, ~out, path)
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
