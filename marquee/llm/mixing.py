"""Mixing of documents to target shares of domains that overlap.

A classifier learned from labelled documents gives each document a probability
for every domain.  Each document then gets a rate, how often it is to be used,
such that the expected tokens of each domain come as close as possible to
their targets.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrow import mix, slices, words
from marquee.names import col
from marquee.session import materialize, table_path

log = logging.getLogger(__name__)

#: Shares of the tokens by domain, as the corpus job mixes them.
TARGETS = {"good": 0.98, "poor": 0.02, "toxic": 0.0}
#: Expected share of all tokens up to which a domain with target zero counts as gone.  The classifier is never
#: quite sure, so to reach zero itself nearly every document would have to go.
ZERO_SHARE = 0.01


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from marks of quality and toxicity."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def _present(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ascending word hashes each text holds, as a matrix of 0 and 1, and the number of its words."""
    part = words(texts, lower=True)
    found, hashes = np.zeros((len(texts), len(features)), np.float32), part.hashes()
    if len(features):
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        hit = features[at] == hashes
        found[part.text_of[hit], at[hit]] = 1
    return found, np.diff(part.first)


class DomainClassifier:
    """Softmax regression on the presence of the words that tell the domains apart best."""

    def __init__(self, texts: list[str], domains: list[str], names: list[str], most_words: int = 400, steps: int = 300):
        self.names = names
        truth = np.array([names.index(d) for d in domains])
        held, owners, at = [], [], 0
        parts = [p.column("text") for p in slices(pa.record_batch({"text": pa.array(texts)}))]  # bounds the driver's memory
        for part in parts:
            found = words(part, lower=True)
            hashes = found.hashes()
            once = np.unique(hashes ^ mix(found.text_of + 1), return_index=True)[1]  # each word of a text once
            held.append(hashes[once])
            owners.append(found.text_of[once] + at)
            at += len(part)
        text_of = np.concatenate(owners)
        every, at = np.unique(np.concatenate(held), return_inverse=True)
        one_hot = np.eye(len(names), dtype=np.float32)[truth]
        count = np.bincount(at, minlength=len(every)).astype(float)
        score = np.zeros(len(every))
        for k in range(len(names)):  # how far a word's count in a domain is from the expected one
            share = one_hot[:, k].mean()
            inside = np.bincount(at, one_hot[text_of, k], len(every))
            score = np.maximum(score, (inside - share * count) ** 2 / (share * count + 1))
        self.features = np.sort(every[np.argsort(-score, kind="stable")[:most_words]])
        x = np.concatenate([_present(part, self.features)[0] for part in parts])
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        self.weights = np.zeros((x.shape[1], len(names)), np.float32)
        speed = np.zeros_like(self.weights)
        for _ in range(steps):  # gradient descent with momentum
            slope = x.T @ (self._softmax(x @ self.weights) - one_hot) / len(x) + 1e-4 * self.weights
            speed = 0.9 * speed - 1.0 * slope
            self.weights += speed

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's domain probabilities and its number of words."""
        x, n = _present(texts, self.features)
        return self._softmax(x @ self.weights[:-1] + self.weights[-1]), n


def fit_domains(
    documents: DataFrame, domains: DataFrame, key: str, text: str, most_texts: int = 5_000, most_bytes: int = 32 << 20
) -> DomainClassifier | None:
    """A classifier learned from about ``most_texts`` labelled texts with ``most_bytes`` in all, at most.

    The texts are chosen by a hash of their key, whatever their length; the
    bounds are what the driver holds.  ``None`` without labelled texts.
    """
    texts = documents.select(col(key).alias("doc_id"), col(text).alias("text")).where("text is not null")
    # Only lengths meet all labels; a join of the texts would shuffle the whole corpus.
    known = texts.select("doc_id", F.octet_length("text").alias("bytes")).join(domains, "doc_id")
    size = known.agg(F.count(F.lit(1)).alias("texts"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    share = min(most_texts / max(size["texts"], most_texts), most_bytes / max(size["bytes"], most_bytes))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = chosen.join(domains, "doc_id").orderBy("doc_id", "domain", "text").collect()
    if not rows:
        return None
    names = sorted({r["domain"] for r in rows})
    return DomainClassifier([r["text"] for r in rows], [r["domain"] for r in rows], names)


def domain_posteriors(documents: DataFrame, classifier: DomainClassifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` (words) and ``posterior`` (an array in the order of ``classifier.names``) per row."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(classifier))  # plain arrays

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = object.__new__(DomainClassifier)
        vars(model).update(shared.value)
        for batch in batches:
            for part in slices(batch):
                p, n = model.posteriors(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(list(p.astype(float)))], names=names)

    names = ["doc_id", "n_tokens", "posterior"]
    rows = documents.select(col(key).cast("long").alias("doc_id"), col(text).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, n_tokens long, posterior array<double>").withColumnRenamed("doc_id", key)


def _rate(moves: list[np.ndarray], tokens: list[Column]) -> Column:
    """How often a document is used after the moves fitted so far; ``tokens`` are its expected ones per domain."""
    r = F.lit(1.0)
    if moves:
        past = F.array(*[F.array(*[F.lit(float(v)) for v in m]) for m in moves])
        r = F.aggregate(past, r, lambda a, m: F.greatest(a - sum(m[i] * t for i, t in enumerate(tokens)), F.lit(0.0)))
    return r


def fit_moves(
    rows: DataFrame, names: list[str], targets: Mapping[str, float], limits: Collection[str] = (), steps: int = 25, near: float = 1e-3
) -> list[np.ndarray]:
    """Steps towards the nonnegative least-squares rates nearest to using each document once.

    Projected gradient descent: every step sums the expected tokens per domain
    over all documents, and each document moves against the error of its own
    domains and is cut off at zero.  Steps are scaled by the domains' second
    moments over the documents still in use, so few are needed.  Only these
    sums reach the driver.  The domain with the largest target keeps its
    present tokens, which sets the total.  A domain with target zero is no
    longer reduced once it has at most ``ZERO_SHARE`` of that total, and one in
    ``limits`` may have less than its target.
    """
    size = len(names)
    weight = np.array([targets.get(n, 0.0) for n in names])
    at_most = np.array([n in limits for n in names])
    tokens = [F.col("n_tokens") * F.col("posterior")[i] for i in range(size)]
    moves: list[np.ndarray] = []
    goal = None
    for _ in range(steps):
        used = rows.withColumn("_rate", _rate(moves, tokens))
        sums = [F.sum(F.col("_rate") * t) for t in tokens]
        moments = [F.sum(F.when(F.col("_rate") > 0, a * b)) for a in tokens for b in tokens]
        found = np.array([v or 0.0 for v in used.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums + moments)]).first()])
        now, moment = found[:size], found[size:].reshape(size, size)
        if goal is None:
            main = int(weight.argmax())
            goal = weight * now[main] / max(weight[main], 1e-9)
        total = max(goal.sum(), 1.0)
        error = np.where((weight == 0) & (now <= ZERO_SHARE * total), 0.0, now - goal)
        error = np.where(at_most, np.maximum(error, 0.0), error)
        if np.abs(error).max() <= near * total:
            return moves
        moves.append(np.linalg.pinv(moment) @ error)
    log.warning("mixing: after %d steps the domains are off their targets by %s of all tokens", steps, dict(zip(names, error / total)))
    return moves


def fit_rates(rows: DataFrame, names: list[str], targets: Mapping[str, float], limits: Collection[str] = ()) -> DataFrame:
    """Add ``rate``, how often each document is to be used; see ``fit_moves``."""
    moves = fit_moves(rows, names, targets, limits)
    return rows.withColumn("rate", _rate(moves, [F.col("n_tokens") * F.col("posterior")[i] for i in range(len(names))]))


def _draw(key: Column) -> Column:
    """A number from 0 to 1 by a hash of the key; added before rounding down, it makes copies equal the rate on average."""
    steps = 1 << 40  # rates below one step are zero but for rounding errors
    return F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(steps)) / steps


def _copies(key: Column, rate: Column) -> Column:
    return F.floor(rate + _draw(key)).cast("long")


def mix_documents(
    documents: DataFrame,
    domains: DataFrame,
    targets: Mapping[str, float] = TARGETS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` of every document.

    ``domains`` holds ``doc_id`` and ``domain`` of labelled documents.
    ``copies`` is the rate rounded up or down by a hash of the key, so that it
    equals the rate on average.  Without labelled texts every rate is 1.  A
    null or empty text has no tokens, and its rate stays 1.
    """
    classifier = fit_domains(documents, domains, key, text)
    if classifier is None:
        one = documents.select(col(key), F.lit(None).cast("long").alias("n_tokens"), F.lit(None).cast("array<double>").alias("posterior"))
        return one.withColumns({"rate": F.lit(1.0), "copies": F.lit(1).cast("long")})
    rows = materialize(domain_posteriors(documents, classifier, key, text), "domain-posteriors")
    return fit_rates(rows, classifier.names, targets).withColumn("copies", _copies(col(key), F.col("rate")))


def take_mixture(
    documents: DataFrame,
    domains: DataFrame,
    targets: Mapping[str, float] = TARGETS,
    limits: Collection[str] = ("poor", "toxic"),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents, each as often as its copies say, with their columns unchanged.

    Domains in ``limits`` are thinned down to their targets, but no document is
    repeated to reach them.  The texts are classified again in the pass that
    reads them, so they are neither joined nor shuffled.  Repeated rows are
    taken equally often.
    """
    classifier = fit_domains(documents, domains, key, text)
    if classifier is None:
        return documents
    rows = materialize(domain_posteriors(documents, classifier, key, text), "domain-posteriors")
    fitted = documents.sparkSession.sparkContext.broadcast((vars(classifier), fit_moves(rows, classifier.names, targets, limits)))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = object.__new__(DomainClassifier)
        known, moves = fitted.value
        vars(model).update(known)
        for batch in batches:
            for part in slices(batch):
                p, n = model.posteriors(part.column("text"))
                tokens, rate = p.astype(float) * n[:, None], np.ones(len(n))
                for move in moves:
                    rate = np.maximum(rate - tokens @ move, 0)
                copies = np.floor(rate + part.column("draw").to_numpy()).astype(int)
                row = part.column("row").take(pa.array(np.repeat(np.arange(len(n)), copies)))
                yield pa.RecordBatch.from_arrays([row], names=["row"])

    # The caller's columns travel inside one, so none of their names can clash.
    packed = documents.select(F.struct(*[col(c) for c in documents.columns]).alias("row"), col(text).alias("text"), _draw(col(key)).alias("draw"))
    return packed.mapInArrow(take, packed.select("row").schema).select("row.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use every document so that good, poor and toxic text reach their target shares."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return mix_documents(documents, label_domains(labels))
