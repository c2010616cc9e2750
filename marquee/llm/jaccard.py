"""Exact similarity join of documents on their five-word shingles.

Two documents link when their shingle sets overlap by at least 75 % of their
union.  Every step before the last only discards pairs that cannot link:

1. Equal sets become one node.
2. Linked sets share a shingle among the first quarter of each, in any order
   common to all.  Shingles that only one document has come first in that
   order, and very frequent ones last.  So a set with enough shingles of its own
   meets no other.
3. Sets that share such a shingle meet in tiles of similar set sizes.  There a
   bitmap signature per set bounds the overlap from above.  Sets that may link,
   directly or through others, form a class.
4. The sorted shingle arrays of each class are intersected.

Steps 3 and 4 skip pairs that are connected already and report each connected
set once.  So a large group of near copies costs about as much as
its size, not its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrow import mix, slices, window_hashes, words
from marquee.llm.components import connected_components
from marquee.llm.sketch import MOST_CELLS, may_repeat, repeated_hashes
from marquee.names import col
from marquee.session import discard, materialize, table_path

SHINGLE = 5
PERCENT = 75
#: Shingles in this share of the documents come last in the common order.
FREQUENT = 0.001
#: Most frequent shingles that are moved; the order affects the work, not the result.
MOST_FREQUENT = 1 << 18
#: Sets of a tile that are compared in one task.
TILE_SETS = 4096
#: Rows of tiles that a task compares, about.
TASK_ROWS = 8 * TILE_SETS
#: Shingles that a task intersects, about.
TASK_SHINGLES = 1 << 21
#: Most ids sent to every executor to pick their texts; beyond that, texts are shuffled.
MOST_SENT = 10_000_000


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    part = words(texts, lower=True)
    hashes = part.hashes()
    shingles = window_hashes(hashes, SHINGLE)
    for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a : b - SHINGLE + 1])
        else:  # too short for a shingle: all words as one
            yield mix(window_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.empty(0, np.uint64)


def _signature(shingles: np.ndarray) -> bytes:
    """A bitmap with at least two bits per shingle; its length is a power of two."""
    bits = np.zeros(max(64, 2 << int(len(shingles) - 1).bit_length()), np.uint8)
    bits[(shingles >> np.uint64(20)) & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _map_sets(documents: DataFrame, columns: dict[str, pa.DataType], row) -> DataFrame:
    """A row ``row(doc_id, set)`` per document, for the given columns."""
    schema = pa.schema(list(columns.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [row(i, s) for i, s in zip(part.column("doc_id").to_pylist(), _sets(part.column("text")), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    names = {pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>"}
    return documents.mapInArrow(run, ", ".join(f"{n} {names[t]}" for n, t in columns.items()))


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


_SIGNED = pa.schema(
    {"doc_id": pa.int64(), "n": pa.int64(), "set_id": pa.int64(), "bits": pa.binary(), "shingle": pa.int64(), "often": pa.int64()}
)


def _signatures(documents: DataFrame) -> DataFrame:
    """A row ``(doc_id, n, set_id, bits)`` per document, and rows ``(shingle, often)`` for frequent shingles.

    A shingle in ``FREQUENT`` of all documents is as frequent in at least one
    block of documents, so each block reports only those.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows(size: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * size), f.type) for f in _SIGNED], schema=_SIGNED)

        def report() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(4, FREQUENT * len(held))
            return rows(int(often.sum()), shingle=shingles[often].view(np.int64), often=counts[often])

        for batch in batches:
            for part in slices(batch):
                sets = list(_sets(part.column("text")))
                yield rows(
                    len(sets),
                    doc_id=part.column("doc_id"),
                    n=[len(s) for s in sets],
                    set_id=[_set_id(s) if len(s) else None for s in sets],
                    bits=[_signature(s) if len(s) else None for s in sets],
                )
                held += sets
                if sum(map(len, held)) > 4_000_000:
                    yield report()
                    held = []
        if held:
            yield report()

    return documents.mapInArrow(sign, "doc_id long, n long, set_id long, bits binary, shingle long, often long")


def _frequent_shingles(signed: DataFrame, n_documents: int) -> np.ndarray:
    """The reported shingles that are frequent in all documents, ascending."""
    found = (
        signed.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("often").alias("often"))
        .where(F.col("often") >= max(16, FREQUENT * n_documents))
        .orderBy(F.desc("often"), "shingle")
        .limit(MOST_FREQUENT)
    )
    return np.sort(np.array([r["shingle"] for r in found.collect()], np.int64).view(np.uint64))


def _prefixes(documents: DataFrame, frequent: np.ndarray, n_shingles: int) -> DataFrame:
    """``(shingle, set_id)``: shingles of which linked sets share at least one."""
    context = documents.sparkSession.sparkContext
    last = context.broadcast(frequent)
    # Half of all shingles are enough to find those of one document only; a sketch that overflows tells fewer apart.
    limit = np.uint64(min(0.5, MOST_CELLS / max(n_shingles, 1)) * (1 << 24))

    def counted(shingles: np.ndarray) -> np.ndarray:
        return shingles >> np.uint64(40) < limit

    def hashes(part: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *(s[counted(s)] for s in _sets(part.column("text")))])

    bits, width = repeated_hashes(documents.select("text"), hashes, int(n_shingles * int(limit) / (1 << 24)), depth=1)
    sketch = context.broadcast(bits)

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                first, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                sets = list(_sets(part.column("text")))
                every = np.concatenate(sets)
                shared = ~counted(every) | may_repeat(sketch.value, width, every)
                often = last.value[np.minimum(np.searchsorted(last.value, every), len(last.value) - 1)] == every if len(last.value) else every < 0
                stop = 0
                for shingles in sets:
                    at = slice(stop, stop := stop + len(shingles))
                    n = int(shared[at].sum()) + 1 - -(-PERCENT * len(shingles) // 100)  # what is left after those of this document only
                    if n > 0 and len(shingles):
                        rest, late = shingles[shared[at]], often[at][shared[at]]
                        first.append(np.concatenate([rest[~late], rest[late]])[:n])
                        owners.append(np.full(len(first[-1]), _set_id(shingles)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate(owners))], names=["shingle", "set_id"]
                )

    return documents.select("text").mapInArrow(prefix, "shingle long, set_id long")


def _may_link(n_a: np.ndarray, n_b: np.ndarray, bits_a: list[bytes], bits_b: list[bytes]) -> np.ndarray:
    """Whether the signatures of two sets allow a link; bits that differ between them are shingles that differ."""
    out = np.zeros(len(n_a), bool)
    wide_a, wide_b = (np.array([len(x) for x in bits], np.int64) for bits in (bits_a, bits_b))
    for a, b in {*zip(wide_a.tolist(), wide_b.tolist(), strict=True)}:
        at = np.flatnonzero((wide_a == a) & (wide_b == b))
        one, other = (
            np.frombuffer(b"".join([bits[i] for i in at.tolist()]), np.uint8).reshape(len(at), -1, min(a, b)) for bits in (bits_a, bits_b)
        )
        # The longer signature is folded, as if it had been made with fewer bits.
        differ = np.bitwise_count(np.bitwise_or.reduce(one, axis=1) ^ np.bitwise_or.reduce(other, axis=1)).sum(axis=1, dtype=np.int64)
        total = n_a[at] + n_b[at]
        # The overlap is at most (total - differ) / 2, and the union is the total less the overlap.
        out[at] = 100 * (total - differ) >= PERCENT * (total + differ)
    return out


def _connecting_pairs(
    tile: np.ndarray, at: np.ndarray, n: np.ndarray, known: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join the first of all sets which links within the tiles connect to each of the others.

    ``tile``, ascending, and ``at``, a set's place in ``n`` and ``known``, form
    the rows.  Sets of one value in ``known`` are connected already.  ``linked``
    tests pairs of places.
    """
    group = np.unique(known, return_inverse=True)[1]
    parent = np.arange(len(group))
    root = group.copy()

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    near = np.arange(len(tile))
    for step in range(1, len(tile)):  # compare each set with the one ``step`` places on, while that is in its tile
        near = near[near + step < len(tile)]
        near = near[tile[near] == tile[near + step]]
        if not len(near):
            break
        i, j = at[near], at[near + step]
        fits = (root[i] != root[j]) & (100 * np.minimum(n[i], n[j]) >= PERCENT * np.maximum(n[i], n[j]))
        pairs = np.unique(np.minimum(i, j)[fits] * len(n) + np.maximum(i, j)[fits])  # some meet in several tiles
        i, j = pairs // len(n), pairs % len(n)
        hit = linked(i, j) if len(pairs) else np.zeros(0, bool)
        fresh = False
        for a, b in zip(i[hit].tolist(), j[hit].tolist(), strict=True):
            x, y = top(group[a]), top(group[b])
            if x != y:
                parent[max(x, y)] = min(x, y)
                fresh = True
        if fresh:
            while (parent[parent] != parent).any():
                parent = parent[parent]
            root = parent[group]
    first, part = np.unique(root, return_index=True, return_inverse=True)[1:]
    others = np.flatnonzero(first[part] != np.arange(len(part)))
    return first[part][others], others


def _pairs_that_may_link(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect all sets which share a shingle and whose sizes and signatures allow a link.

    ``members`` holds ``shingle, id, n``.  A tile holds the sets of one shingle
    in two neighbouring size bands.  Large tiles are dealt into blocks, and every
    two blocks meet.  A task compares the sets of many small tiles or of one pair
    of blocks; tiles with the same smallest id go together, so that a task gets
    the signature of a set once for many of its tiles.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / PERCENT)))
    banded = members.withColumn("band", F.explode(F.array(band, band + 1)))
    blocks = F.ceil(F.count(F.lit(1)) / TILE_SETS)
    tiles = materialize(
        banded.groupBy("shingle", "band")
        .agg(blocks.alias("blocks"), (F.count(F.lit(1)) * blocks).alias("rows"), F.min("id").alias("lead"), F.max("id").alias("high"))
        .where("lead < high")
        .drop("high"),
        "jaccard-tiles",
    )
    tasks = (tiles.agg(F.sum("rows")).first()[0] or 0) // TASK_ROWS + 1
    # The tiles of one large group are more than a task should hold.
    shares = tiles.groupBy("lead").agg(F.ceil(F.sum("rows") / TASK_ROWS).alias("shares"))
    tile = F.struct("shingle", "band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    task = F.struct("lead", F.pmod(F.xxhash64("shingle", "band"), F.col("shares")), "tile.x", "tile.y")
    dealt = materialize(
        banded.join(tiles.join(shares, "lead"), ["shingle", "band"])
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("tile", tile)
        .select(F.pmod(F.xxhash64(task), F.lit(tasks)).alias("task"), F.xxhash64("tile").alias("tile"), "id"),
        "jaccard-dealt",
    )
    wanted = dealt.select(F.col("task").alias("at"), F.col("id").alias("of")).distinct()
    signatures = wanted.join(sets, F.col("of") == F.col("id")).select("at", "of", "n", "bits")

    def compare(rows: pa.Table, signed: pa.Table) -> pa.Table:
        rows, signed = rows.sort_by([("tile", "ascending"), ("id", "ascending")]), signed.sort_by("of")
        ids, n, bits = signed.column("of").to_numpy(), signed.column("n").to_numpy(), signed.column("bits").to_pylist()
        at = np.searchsorted(ids, rows.column("id").to_numpy())
        may_link = lambda i, j: _may_link(n[i], n[j], [bits[x] for x in i.tolist()], [bits[x] for x in j.tolist()])
        a, b = _connecting_pairs(rows.column("tile").to_numpy(), at, n, ids, may_link)
        return pa.table({"a": ids[a], "b": ids[b]})

    met = dealt.groupBy("task").cogroup(signatures.groupBy("at")).applyInArrow(lambda rows, signed: compare(rows, signed), "a long, b long")
    pairs = materialize(met.distinct(), "jaccard-pairs")
    discard(tiles, dealt)
    return pairs


def _intersect(rows: pa.Table) -> pa.Table:
    """Pairs ``(a, b)`` that connect all linked sets of each tile, by exact intersection."""
    rows = rows.sort_by([("tile", "ascending"), ("id", "ascending")])
    tile, ids, known, n = (rows.column(c).to_numpy() for c in ("tile", "id", "known", "n"))
    lists = rows.column("shingles").combine_chunks()
    stops = np.cumsum(n)
    sets = np.split(lists.flatten().to_numpy().view(np.uint64), stops[:-1])
    bits = [_signature(s) for s in sets]

    def linked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out = _may_link(n[i], n[j], [bits[x] for x in i.tolist()], [bits[x] for x in j.tolist()])
        for k in np.flatnonzero(out).tolist():
            a, b = sets[i[k]], sets[j[k]]
            both = len(np.intersect1d(a, b, assume_unique=True))
            out[k] = 100 * both >= PERCENT * (len(a) + len(b) - both)
        return out

    a, b = _connecting_pairs(tile, np.arange(len(ids)), n, known, linked)
    return pa.table({"a": ids[a], "b": ids[b]})


def _links(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect all linked sets of each class; ``classes`` holds ``id, component``.

    A class of more shingles than a task should hold is dealt into blocks in a
    ring.  Neighbouring blocks meet first.  If that leaves parts of the class
    unconnected, all its blocks meet.
    """
    ids = classes.select(F.col("id").alias("doc_id"))
    if classes.count() <= MOST_SENT:
        ids = F.broadcast(ids)
    arrays = materialize(
        _map_sets(
            documents.join(ids, "doc_id", "left_semi"),
            {"id": pa.int64(), "n": pa.int64(), "shingles": pa.list_(pa.int64())},
            lambda i, s: (i, len(s), s.view(np.int64)),
        ),
        "jaccard-sets",
    )
    sized = arrays.select("id", "n").join(classes, "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("blocks"))
    placed = materialize(classes.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")), "jaccard-classes")
    tasks = (arrays.agg(F.sum("n")).first()[0] or 0) // TASK_SHINGLES + 1

    def meet(rows: DataFrame, known: str, others: Column) -> DataFrame:
        tile = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
        dealt = rows.withColumn("other", F.explode(others)).select("id", F.col(known).alias("known"), tile.alias("tile"))
        dealt = dealt.withColumn("task", F.pmod("tile", F.lit(tasks))).join(arrays, "id")
        return materialize(dealt.groupBy("task").applyInArrow(lambda rows: _intersect(rows), "a long, b long"), "jaccard-links")

    beside = [F.pmod(F.col("own") + step, F.col("blocks")) for step in (1, -1)]
    links = meet(placed, "id", F.array_distinct(F.array(*beside)))
    large = placed.where("blocks > 3")  # in a smaller ring all blocks are neighbours
    if not large.isEmpty():
        found = large.join(connected_components(links).withColumnRenamed("component", "found"), "id", "left")
        found = found.withColumn("found", F.coalesce("found", "id"))
        apart = found.groupBy("component").agg(F.min("found").alias("low"), F.max("found").alias("high")).where("low < high")
        every = F.expr("filter(sequence(0L, blocks - 1), x -> x <> own)")
        links = links.union(meet(found.join(apart.select("component"), "component"), "found", every))
    discard(arrays, placed)
    return links

def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of at least 75 % reach.
    Letters A-Z count as a-z.  A text of fewer than five words is one shingle;
    one without words, or a null text, has none and links with nothing.  Keys
    are distinct integers; a row with a null key forms no links.
    """
    rows = documents.select(col(key).cast("long").alias("doc_id"), col(text).cast("string").alias("text"))
    made = materialize(_signatures(rows), "jaccard-signatures")
    signed = made.where("n is not null")
    usable = signed.where("n > 0 and doc_id is not null")
    sets = materialize(
        usable.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "jaccard-nodes"
    )
    rows = rows.where("doc_id is not null")
    n_documents, n_shingles = signed.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    prefixes = materialize(_prefixes(rows, _frequent_shingles(made, n_documents), n_shingles).distinct(), "jaccard-prefixes")
    # Shingles of one shared passage have the same sets; one of them stands for all.
    member = F.xxhash64("set_id")
    groups = (
        prefixes.groupBy("shingle")
        .agg(
            F.min("set_id").alias("low"),
            F.max("set_id").alias("high"),
            F.sum(member.bitwiseAND(0xFFFFFFFF)).alias("x"),
            F.sum(F.shiftrightunsigned(member, 32)).alias("y"),
        )
        .where("low < high")
        .groupBy("low", "high", "x", "y")
        .agg(F.min("shingle").alias("shingle"))
        .select("shingle")
    )
    nodes = sets.select("set_id", "id")
    members = materialize(
        prefixes.join(groups, "shingle").join(sets.select("set_id", "id", "n"), "set_id").select("shingle", "id", "n"), "jaccard-shared"
    )
    discard(prefixes)
    pairs = _pairs_that_may_link(members, sets)
    links = _links(connected_components(pairs), rows)
    discard(members, pairs)
    groups = connected_components(links)
    named = nodes.join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id")).join(named, "set_id", "left").select(
        F.col("doc_id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id; columns are unchanged."""
    found = near_duplicate_groups(documents, key, text)
    extra = found.where(F.col("component_id") < col(key)).select(col(key))
    return documents.join(extra, key, "left_anti")
