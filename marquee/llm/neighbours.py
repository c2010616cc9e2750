"""Approximate nearest neighbours by cosine with a robust-pruned directed graph per shard.

Vectors are dealt into shards of bounded size.  Each shard builds a graph:
new points search the graph so far for neighbours, and an edge is left out
where a kept neighbour is clearly closer to its target, so the remaining edges
point in different directions.  Queries visit every shard and walk its graph
with a beam of the best points seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.names import col
from marquee.session import materialize, table_path

SHARD_ROWS = 8192
DEGREE = 32
BEAM = 64
#: Extra edges a point may get so that every point can be reached.
SPARE = 16
#: An edge goes if a kept neighbour is this many times closer to its target, in squared distance.
RELAX = 1.44


class NeighbourGraph:
    """A directed graph over unit vectors, built and searched in batches."""

    def __init__(self, unit: np.ndarray, batch: int = 1024):
        self.unit = unit.astype(np.float32)
        n = len(unit)
        self.edges = np.full((n, DEGREE), -1, np.int32)
        self.entry = int(np.argmax(self.unit @ self.unit.mean(axis=0)))
        first = np.unique(np.append(np.arange(min(n, 256)), self.entry))
        self._connect(first, np.tile(first, (len(first), 1)))
        done = len(first)
        rest = np.setdiff1d(np.arange(n), first)
        while len(rest):  # no batch is larger than the graph it searches
            new, rest = rest[: min(done, batch)], rest[min(done, batch) :]
            self._connect(new, self.search(self.unit[new], BEAM)[0])
            done += len(new)
        self._reach_all()

    def _reach_all(self) -> None:
        """Give points that no path from the entry reaches an extra edge from a neighbour that one does."""
        spare = np.full((len(self.unit), SPARE), -1, np.int32)
        used = np.zeros(len(self.unit), int)
        while True:
            every = np.hstack([self.edges, spare])
            reached, front = np.zeros(len(self.unit), bool), np.array([self.entry])
            while len(front):
                reached[front] = True
                front = np.unique(every[front])
                front = front[(front >= 0) & ~reached[front]]
            before = used.sum()
            for point in np.flatnonzero(~reached).tolist():
                near = self.edges[point][self.edges[point] >= 0]
                near = near[reached[near] & (used[near] < SPARE)]
                if len(near):
                    spare[near[0], used[near[0]]] = point
                    used[near[0]] += 1
            if used.sum() == before:
                self.edges = every
                return

    def _connect(self, points: np.ndarray, candidates: np.ndarray) -> None:
        """Choose edges of ``points`` and lead edges back to them."""
        self.edges[points] = self._prune(points, candidates)
        source = np.repeat(points, DEGREE)
        target = self.edges[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        heads, begin, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(heads), int(count.max(initial=0))), -1, np.int64)
        row = np.repeat(np.arange(len(heads)), count)
        back[row, np.arange(len(target)) - np.repeat(begin, count)] = source
        for at in range(0, len(heads), 1024):  # bounds the memory of very popular points
            part = slice(at, at + 1024)
            self.edges[heads[part]] = self._prune(heads[part], np.hstack([self.edges[heads[part]], back[part]]))

    def _prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """At most ``DEGREE`` candidates per point: first the nearest that are not much closer to one already chosen."""
        candidates = np.sort(candidates, axis=1)
        twice = np.zeros(candidates.shape, bool)
        twice[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
        gone = twice | (candidates < 0) | (candidates == points[:, None])
        left = ~gone
        vectors = self.unit[candidates]
        distance = 2 - 2 * np.einsum("bcd,bd->bc", vectors, self.unit[points])
        rows, kept = np.arange(len(points)), np.full((len(points), DEGREE), -1, np.int32)
        for i in range(DEGREE):
            best = np.where(gone, np.inf, distance).argmin(axis=1)
            some = ~gone[rows, best]
            if not some.any():
                break
            kept[some, i] = candidates[rows, best][some]
            between = 2 - 2 * np.einsum("bcd,bd->bc", vectors, vectors[rows, best])
            gone |= RELAX * between <= distance
            gone[rows, best] = True
            left[rows, best] = False
        # Places still free go to the nearest of the others; without them, groups of close points come apart.
        others = np.argsort(np.where(left, distance, np.inf), axis=1, kind="stable")
        place = np.arange(DEGREE) - (kept >= 0).sum(axis=1, keepdims=True)
        free = (place >= 0) & (place < left.sum(axis=1, keepdims=True))
        at = np.take_along_axis(others, np.clip(place, 0, candidates.shape[1] - 1), axis=1)
        kept[free] = np.take_along_axis(candidates, at, axis=1)[free]
        return kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points found for each query and their similarity, best first; -1 where there are fewer."""
        size = len(queries)
        ids = np.full((size, beam), -1, np.int64)
        near = np.full((size, beam), -np.inf, np.float32)
        seen = np.ones((size, beam), bool)  # expanded, or no point
        ids[:, 0], near[:, 0], seen[:, 0] = self.entry, queries @ self.unit[self.entry], False
        active = np.arange(size)
        while len(active):
            at = np.argmin(seen[active], axis=1)  # the beam is sorted, so this is the best point not yet expanded
            seen[active, at] = True
            found = self.edges[ids[active, at]].astype(np.int64)
            held = (found[:, :, None] == ids[active][:, None, :]).any(axis=2) | (found < 0)
            close = np.einsum("bcd,bd->bc", self.unit[found], queries[active]).astype(np.float32)
            close[held] = -np.inf
            every_near = np.hstack([near[active], close])
            order = np.argsort(-every_near, axis=1, kind="stable")[:, :beam]
            near[active] = np.take_along_axis(every_near, order, axis=1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(held, -1, found)]), order, axis=1)
            seen[active] = np.take_along_axis(np.hstack([seen[active], held]), order, axis=1)
            active = active[~seen[active].all(axis=1)]
        return ids, near


class _Shard:
    """The vectors of one shard; equal vectors are one point with several ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.vectors, point = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, point.ravel()))
        self.ids = ids[order]
        self.begin = np.searchsorted(point.ravel()[order], np.arange(len(self.vectors) + 1))
        mixed = np.random.default_rng(0).permutation(len(self.vectors))  # early points then lie far apart
        self.point = mixed
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.graph = NeighbourGraph((self.vectors / self.norms[:, None])[mixed])

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """The best ``k`` rows per query but itself, with the cosine of the original vectors."""
        norms = np.linalg.norm(vectors, axis=1)
        found = self.graph.search((vectors / norms[:, None]).astype(np.float32), 2 * BEAM)[0]
        out = []
        for i, query in enumerate(ids.tolist()):
            points = self.point[found[i][found[i] >= 0]]
            scores = (self.vectors[points] * vectors[i]).sum(axis=1) / (self.norms[points] * norms[i])
            rows = [(-s, r) for s, p in zip(scores.tolist(), points.tolist(), strict=True) for r in self.ids[self.begin[p] : self.begin[p + 1]].tolist() if r != query]
            out += [(query, r, -s) for s, r in sorted(rows)[:k]]
        return out


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``(id, v)`` whose vector has only finite components and a length."""
    v = F.col("v")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(col(key).cast("long").alias("id"), col(vector).cast("array<double>").alias("v"))
    return rows.where(F.col("id").isNotNull() & v.isNotNull() & fine)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of the ``k`` nearest rows found for each query.

    A query never finds its own id.  Ties go to the smaller id.  Null, zero and
    non-finite vectors take no part, and a query only meets vectors of its own
    length.  Ids are distinct integers.
    """
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's k nearest.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    base = materialize(_usable(vectors, key, vector).withColumn("place", place).where(F.col("place") <= k + 1).drop("place"), "vectors")
    shards = base.count() // shard_rows + 1
    dealt = base.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards))).withColumn("asks", F.lit(False))
    asked = (
        _usable(queries, key, vector)
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        .withColumn("asks", F.lit(True))
    )
    streams = dealt.unionByName(asked).withColumn("size", F.size("v"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, shard = None, [], None
        for batch in batches:  # sorted: a shard's vectors come first, then its queries
            ids, shards, sizes, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "shard", "size", "asks"))
            change = (np.diff(shards) != 0) | (np.diff(sizes) != 0) | (np.diff(asks) != 0)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if now != (shards[a], sizes[a]):
                    now, held, shard = (shards[a], sizes[a]), [], None
                values = batch.column("v").slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids[a:b], values))
                    continue
                if held and shard is None:
                    shard = _Shard(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                    held = []
                for at in range(a, b if shard else a, 512):
                    to = min(at + 512, b)
                    found = shard.nearest(ids[at:to], values[at - a : to - a], k)
                    columns = list(zip(*found, strict=True)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "id", "score"],
                    )

    found = (
        streams.repartition(shards, "shard")
        .sortWithinPartitions("shard", "size", "asks", "id")
        .mapInArrow(answer, "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every row whose id is divisible by 50."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
