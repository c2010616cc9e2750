"""Language identification with one character model per language.

Each language gets an interpolated Kneser-Ney model of four-character
sequences.  All models share sorted arrays of packed sequences, so one lookup
gives a character's probability in every language.  A text's language is the
one with the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrow import slices
from marquee.names import col
from marquee.session import table_path

ORDER = 4
UNKNOWN = "und"
_DISCOUNT = 0.75
_PAD = " " * (ORDER - 1)


def _letters_table() -> np.ndarray:
    """Each character's lower-case letter, or a space if it is no letter, for the first 65,536 characters."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(1 << 16)], np.uint64)


class _Texts:
    """Texts as packed sequences: each character with the three before it, 16 bits each."""

    def __init__(self, texts: list[str], letters: np.ndarray):
        points = np.frombuffer((_PAD + "".join(t + _PAD for t in texts)).encode("utf-32-le", "replace"), np.uint32)
        chars = letters[np.minimum(points, len(letters) - 1)]
        for point in np.unique(points[points >= len(letters)]).tolist():
            chars[points == point] = (1 + point % 0xFFFF) if chr(point).isalpha() else 32
        packed = chars.copy()
        for i in range(1, ORDER):
            packed[i:] |= chars[:-i] << np.uint64(16 * i)
        letter = chars != 32
        scored = letter.copy()  # letters and the space after a word
        scored[1:] |= letter[:-1]
        self.packed = packed[scored]
        bounds = np.cumsum([len(_PAD)] + [len(t) + len(_PAD) for t in texts])
        self.first = np.concatenate([[0], np.cumsum(scored)])[bounds]
        self.letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[bounds])


def _suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * (order - 1)) - 1)


class LanguageModels:
    """Kneser-Ney models of several languages over common sorted arrays."""

    def __init__(self, texts: dict[str, list[str]]):
        self.letters = _letters_table()
        self.languages = sorted(texts)
        grams = []  # by language: distinct sequences and their counts
        for language in self.languages:
            grams.append(np.unique(_Texts(texts[language], self.letters).packed, return_counts=True))
        by_order = {ORDER: grams}
        for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before a sequence
            by_order[order] = [np.unique(_suffix(g, order + 1), return_counts=True) for g, _ in by_order[order + 1]]
        self.alphabet = max(1, len(np.unique(np.concatenate([g for g, _ in by_order[1]]))))
        self.grams: dict[int, np.ndarray] = {}
        self.logp: dict[int, np.ndarray] = {}
        self.contexts: dict[int, np.ndarray] = {}
        self.backoff: dict[int, np.ndarray] = {}
        for order in range(1, ORDER + 1):
            self._add_order(order, by_order[order])

    def _add_order(self, order: int, grams: list[tuple[np.ndarray, np.ndarray]]) -> None:
        every = np.unique(np.concatenate([g for g, _ in grams]))
        contexts = np.unique(every >> np.uint64(16))
        share = np.zeros((len(every), len(grams)))
        backoff = np.ones((len(contexts), len(grams)))
        at = np.searchsorted(contexts, every >> np.uint64(16))
        for i, (own, counts) in enumerate(grams):
            where = np.searchsorted(every, own)
            total = np.bincount(at[where], counts, len(contexts))
            kinds = np.bincount(at[where], minlength=len(contexts))
            seen = total > 0
            backoff[seen, i] = _DISCOUNT * kinds[seen] / total[seen]
            share[where, i] = (counts - _DISCOUNT) / total[at[where]]
        lower = np.exp(self._score(order - 1, _suffix(every, order)))
        self.grams[order], self.contexts[order] = every, contexts
        self.logp[order] = np.log(share + backoff[at] * lower).astype(np.float32)
        self.backoff[order] = np.log(backoff).astype(np.float32)

    def _score(self, order: int, grams: np.ndarray) -> np.ndarray:
        """Log probability of each sequence's last character after the others, per language."""
        if not order:
            return np.full((len(grams), len(self.languages)), -np.log(self.alphabet + 1), np.float32)
        known = self.grams[order]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = self.logp[order][at]
        missing = np.flatnonzero(known[at] != grams)
        if len(missing):
            context = grams[missing] >> np.uint64(16)
            contexts = self.contexts[order]
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where((contexts[at] == context)[:, None], self.backoff[order][at], np.float32(0))
            out[missing] = weight + self._score(order - 1, _suffix(grams[missing], order))
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and each text's number of letters."""
        coded = _Texts(texts, self.letters)
        total = np.zeros((len(coded.packed) + 1, len(self.languages)))
        np.cumsum(self._score(ORDER, coded.packed), axis=0, out=total[1:])
        n = np.maximum(np.diff(coded.first), 1)
        return -(total[coded.first[1:]] - total[coded.first[:-1]]) / n[:, None], coded.letters

    def calibrate(self, texts: dict[str, list[str]], keep: float = 0.99) -> None:
        """Set the scores' sharpness and each language's highest accepted entropy from texts not learned from."""
        own, all_entropies, truth = [], [], []
        for i, language in enumerate(self.languages):
            found, letters = self.entropies(texts.get(language, []))
            found = found[letters > 0]
            own.append(np.quantile(found[:, i], keep) if len(found) else np.inf)
            all_entropies.append(found)
            truth += [i] * len(found)
        self.highest = np.array(own)
        entropies = np.concatenate(all_entropies)
        self.sharpness = 1.0
        if len(entropies):
            losses = {s: -np.log(self.posteriors(entropies, s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)}
            self.sharpness = min(losses, key=losses.get)

    def posteriors(self, entropies: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        weight = np.exp((entropies.min(axis=1, keepdims=True) - entropies) * (sharpness or self.sharpness))
        return weight / weight.sum(axis=1, keepdims=True)


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", most_texts: int = 600, most_chars: int = 20_000
) -> LanguageModels | None:
    """Models learned from about ``most_texts`` texts per language, none longer than ``most_chars``.

    The texts are chosen by a hash of their key, and a fifth of them only
    calibrates.  This sample bounds what the driver holds.  ``None`` without
    labelled texts.
    """
    usable = labelled.where(
        col(language).isNotNull() & F.char_length(col(text)).between(1, most_chars) & col(text).rlike("\\p{L}")
    ).select(col(language).cast("string").alias("lang"), col(text).alias("text"), F.pmod(F.xxhash64(col(key)), F.lit(1_000_000)).alias("at"))
    sizes = usable.groupBy("lang").count().collect()
    if not sizes:
        return None
    share = F.create_map(*[x for r in sizes for x in (F.lit(r["lang"]), F.lit(1_000_000 * most_texts // max(r["count"], most_texts)))])
    learn: dict[str, list[str]] = {}
    check: dict[str, list[str]] = {}
    for row in usable.where(F.col("at") < share[F.col("lang")]).orderBy("at", "text").collect():
        own = learn.setdefault(row["lang"], [])
        part = check.setdefault(row["lang"], []) if row["at"] % 5 == 0 and own else own
        part.append(row["text"])
    models = LanguageModels({k: v for k, v in learn.items() if v})
    models.calibrate(check)
    return models


def with_language(documents: DataFrame, models: LanguageModels | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``accepted`` of every document, read from its whole text alone.

    ``score`` is the calibrated probability of the language.  ``accepted`` is
    false where even the best language fits worse than 99 % of its own texts
    do.  A null text or one without a letter is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(models) if models else None)  # plain arrays

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value and object.__new__(LanguageModels)
        if models:
            vars(models).update(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                names, scores, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
                if models:
                    entropies, letters = models.entropies(texts)
                    best = entropies.argmin(axis=1)
                    names = [models.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
                    scores = np.where(letters > 0, models.posteriors(entropies).max(axis=1), 0.0)
                    accepted = (letters > 0) & (entropies.min(axis=1) <= models.highest[best])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names), pa.array(scores), pa.array(accepted)], names=["key", "lang_pred", "score", "accepted"]
                )

    rows = documents.select(col(key).cast("long").alias("key"), col(text).alias("text"))
    return rows.mapInArrow(predict, "key long, lang_pred string, score double, accepted boolean").withColumnRenamed("key", key)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part, of ``parts``, that no model learns from."""
    return F.crc32(key.cast("string")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of training."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    out = held_out(F.col("doc_id"), 4, 2)
    found = with_language(documents, fit_languages(documents.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "accepted")
