"""Near copies among embeddings, found with one robust-pruned graph over overlapping shards.

Vectors go to every cluster they lie close to, so neighbouring shards overlap.
Each shard builds a graph whose edges point in different directions, and a
vector's edges from all its shards are then united.  Searches enter at a
shard's medoids, walk towards their target and, once there, expand every
vector in range.  A sample is compared with a search through all vectors; if it
shows that too many links were missed, the search is repeated with more overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.names import col
from marquee.session import materialize, table_path

log = logging.getLogger(__name__)

#: Vectors per shard, about; a shard never holds over twice as many.
SHARD_ROWS = 4096
#: Vectors read to choose the centres of clusters, and centres at most.
SAMPLE_ROWS = 20_000
MOST_CENTRES = 1024
#: Centres lie further apart than this cosine, so a group of near copies has one centre.
CENTRES_APART = 0.8
#: A vector joins each cluster whose centre is at most this much less similar than its nearest.
OVERLAP = 0.1
DEGREE = 24
NEAREST = 4
BEAM = 24
#: An edge goes if a kept neighbour is this many times closer to its target, in squared distance.
RELAX = 1.44
#: Vectors this much below the threshold are expanded too, since links may lead through them.
MARGIN = 0.02
AUDIT_ROWS = 256
LEAST_RECALL = 0.95


class FlatGraph:
    """A directed graph of one layer over unit vectors."""

    def __init__(self, unit: np.ndarray, edges: np.ndarray | None = None):
        self.unit = unit
        if edges is None:
            self._build()
        else:
            self.edges = edges
            self._enter()
            # Few edges may lead to a vector, so its own nearest neighbours also lead back to it.
            near = edges[:, :NEAREST]
            source, target = np.nonzero(near >= 0)[0], near[near >= 0]
            self.back = source[np.argsort(target, kind="stable")]
            self.back_count = np.bincount(target, minlength=len(unit))
            self.back_begin = np.cumsum(self.back_count) - self.back_count

    def _build(self) -> None:
        """Insert vectors in batches, each no larger than the graph it searches."""
        n = len(self.unit)
        self.edges = np.full((n, DEGREE), -1)
        order = np.random.default_rng(0).permutation(n)
        self.entries = order[:1]
        done = 1
        while done < n:
            new = order[done : done + min(done, 1024)]
            near, _ = self.approach(self.unit[new])
            mates = np.broadcast_to(new[:DEGREE], (len(new), min(len(new), DEGREE)))  # others of the batch
            self.edges[new] = self.prune(new, np.hstack([near, mates]))
            self._lead_back(new)
            done += len(new)

    def _lead_back(self, new: np.ndarray) -> None:
        """Offer each new vector as a neighbour to those it points at."""
        target = self.edges[new].ravel()
        source = np.repeat(new, DEGREE)[target >= 0]
        target = target[target >= 0]
        order = np.argsort(target, kind="stable")
        heads, begin, count = np.unique(target[order], return_index=True, return_counts=True)
        offered = np.full((len(heads), int(count.max(initial=0))), -1)
        offered[np.repeat(np.arange(len(heads)), count), np.arange(len(target)) - np.repeat(begin, count)] = source[order]
        for at in range(0, len(heads), 256):
            part = slice(at, at + 256)
            self.edges[heads[part]] = self.prune(heads[part], np.hstack([self.edges[heads[part]], offered[part]]))

    def prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` candidates per point, nearest first, without those close to one already kept."""
        candidates = np.where(candidates == points[:, None], -1, np.sort(candidates, axis=1))
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        vectors = self.unit[candidates]
        far = 2 - 2 * np.matmul(vectors, self.unit[points][:, :, None])[:, :, 0]
        far[candidates < 0] = np.inf
        row, kept = np.arange(len(points)), np.full((len(points), DEGREE), -1)
        for place in range(DEGREE):
            best = far.argmin(axis=1)
            found = np.isfinite(far[row, best])
            if not found.any():
                break
            kept[found, place] = candidates[row, best][found]
            between = 2 - 2 * np.matmul(vectors, vectors[row, best][:, :, None])[:, :, 0]
            far[RELAX * between + 1e-9 <= far] = np.inf  # equal vectors do not hide each other
            far[row, best] = np.inf
        return kept

    def _enter(self) -> None:
        """Enter at the medoid, and at the medoid of whatever cannot be reached from the entries so far."""
        left = np.ones(len(self.unit), bool)
        entries = []
        while left.any():
            rest = np.flatnonzero(left)
            front = rest[[np.argmax(self.unit[rest] @ self.unit[rest].sum(axis=0))]]
            entries.append(front[0])
            while len(front):
                left[front] = False
                front = np.unique(self.edges[front])
                front = front[(front >= 0) & left[front]]
        self.entries = np.array(entries)

    def approach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``BEAM`` best vectors that a greedy walk from the entries meets, and their cosines."""
        q = len(queries)
        near = queries @ self.unit[self.entries].T
        ids = np.broadcast_to(self.entries, near.shape)
        ids, near, done = self._best(ids, near, np.zeros(near.shape, bool))
        going = np.arange(q)
        while len(going):
            at = np.argmin(done[going], axis=1)
            done[going, at] = True
            found = self.edges[ids[going, at]]
            known = (found < 0) | (found[:, :, None] == ids[going][:, None, :]).any(axis=2)
            close = np.matmul(self.unit[found], queries[going][:, :, None])[:, :, 0]
            close[known] = -np.inf
            ids[going], near[going], done[going] = self._best(
                np.hstack([ids[going], np.where(known, -1, found)]), np.hstack([near[going], close]), np.hstack([done[going], known])
            )
            going = going[~done[going].all(axis=1)]
        return ids, near

    @staticmethod
    def _best(ids: np.ndarray, near: np.ndarray, done: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``BEAM`` nearest of each row, best first; places without a vector hold -1 and count as done."""
        order = np.argsort(-near, axis=1)[:, :BEAM]
        ids, near, done = (np.take_along_axis(a, order, axis=1) for a in (ids, near, done))
        spare = BEAM - ids.shape[1]
        if spare > 0:
            ids = np.pad(ids, ((0, 0), (0, spare)), constant_values=-1)
            near = np.pad(near, ((0, 0), (0, spare)), constant_values=-np.inf)
            done = np.pad(done, ((0, 0), (0, spare)), constant_values=True)
        return ids, near, done

    def in_range(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs ``(query, vector)`` with a cosine of ``least`` or more, found by expanding all that lie in range."""
        ids, near = self.approach(queries)
        seen = np.zeros((len(queries), len(self.unit)), bool)
        row = np.repeat(np.arange(len(queries)), BEAM)[ids.ravel() >= 0]
        node, close = ids[ids >= 0], near[ids >= 0]
        seen[row, node] = True
        while len(row):
            hit = close >= least
            yield row[hit], node[hit]
            inside = close >= least - MARGIN
            row, node = row[inside], node[inside]
            count = self.back_count[node]
            back = self.back[np.repeat(self.back_begin[node] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            row = np.concatenate([np.repeat(row, self.edges.shape[1]), np.repeat(row, count)])
            node = np.concatenate([self.edges[node].ravel(), back])
            fresh = (node >= 0) & ~seen[row, node]
            pair = np.unique(row[fresh] * len(self.unit) + node[fresh])
            row, node = pair // len(self.unit), pair % len(self.unit)
            seen[row, node] = True
            close = np.einsum("ij,ij->i", queries[row], self.unit[node])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(points: DataFrame, wanted: int) -> np.ndarray:
    """Vectors of a bounded sample that lie apart from each other, at most ``wanted``."""
    size = points.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()["size"]
    rows = min(SAMPLE_ROWS, (1 << 23) // size + 1)
    sample = _unit(_matrix(points.where(F.size("v") == size).orderBy(F.xxhash64("point")).limit(rows).select("v").toArrow().column("v")))
    chosen = np.empty((min(wanted, MOST_CENTRES), size))
    n = 0
    for vector in sample:
        if n == len(chosen):
            break
        if not n or (chosen[:n] @ vector).max() < CENTRES_APART:
            chosen[n] = vector
            n += 1
    return chosen[:n]


def _place(points: DataFrame, centres: np.ndarray, overlap: float) -> DataFrame:
    """Each point once per cluster that it joins: ``cell``, and whether the cluster is its nearest (``home``)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
            known = sizes == centres.shape[1]
            near = np.zeros((batch.num_rows, len(centres)))  # vectors of another length all go to the first cluster
            near[:, 1:] = -np.inf
            if known.any():
                close = _unit(_matrix(batch.column("v").filter(pa.array(known)))) @ centres.T
                shards = batch.column("shards").to_numpy()[known]
                near[known] = np.where(np.arange(len(centres)) < shards[:, None], close, -np.inf)
            row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - overlap)
            columns = [batch.column(c).take(pa.array(row)) for c in ("point", "label", "copies", "v")]
            home = cell == near.argmax(axis=1)[row]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cell), pa.array(home)], names=["point", "label", "copies", "v", "cell", "home"])

    label, v = points.schema["label"].dataType.simpleString(), points.schema["v"].dataType.simpleString()
    return points.mapInArrow(place, f"point long, label {label}, copies long, v {v}, cell long, home boolean")


def _build(shard: pa.Table) -> pa.Table:
    """The edges of every vector of one shard, as points."""
    point = shard.column("point").to_numpy()
    edges = FlatGraph(_unit(_matrix(shard.column("v")))).edges
    ends = np.concatenate([[0], np.cumsum((edges >= 0).sum(axis=1))]).astype(np.int32)
    return pa.table({"point": point, "edges": pa.ListArray.from_arrays(ends, point[edges[edges >= 0]])})


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]`` in place; ``root`` names each item's group by its smallest item."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def _search(least: float):
    """Searches one shard for the links of the points that ask there."""

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("point")
        asks = shard.column("asks").to_numpy()
        held, asked = shard.filter(pa.array(~asks)), shard.filter(pa.array(asks))
        points = np.unique(shard.column("point").to_numpy())
        links, root = np.zeros(len(points), np.int64), np.arange(len(points))
        if held.num_rows and asked.num_rows:
            vectors, queries = _matrix(held.column("v")), _matrix(asked.column("v"))
            point, copies = held.column("point").to_numpy(), held.column("copies").to_numpy()
            lists = held.column("edges").combine_chunks()
            count = pa.compute.list_value_length(lists).fill_null(0).to_numpy()
            ends = lists.flatten().to_numpy()
            at = np.searchsorted(point, ends).clip(0, len(point) - 1)
            edges = np.full((len(point), max(1, int(count.max(initial=0)))), -1)
            edges[np.repeat(np.arange(len(point)), count), np.arange(len(ends)) - np.repeat(np.cumsum(count) - count, count)] = np.where(
                point[at] == ends, at, -1
            )
            graph = FlatGraph(_unit(vectors), edges)
            of_held = np.searchsorted(points, point)
            of_asked = np.searchsorted(points, asked.column("point").to_numpy())
            norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
            for start in range(0, len(queries), 256):
                part = queries[start : start + 256]
                for q, x in graph.in_range(_unit(part), least - 1e-9):
                    exact = np.einsum("ij,ij->i", part[q], vectors[x]) / (query_norms[start + q] * norms[x])
                    a, b = of_asked[start + q], of_held[x]
                    good = (exact >= least) & (a != b)
                    np.add.at(links, a[good], copies[x[good]])
                    _roots(root, a[good], b[good])
        told = (links > 0) | (root != np.arange(len(points)))
        return pa.table({"point": points[told], "links": links[told], "root": points[root[told]]})

    return search


def _find_links(points: DataFrame, centres: np.ndarray, overlap: float, least: float, shard_rows: int) -> DataFrame:
    """``(point, links, root)``: links found per point, and another point of its component, in any number of rows."""
    placed = materialize(_place(points, centres, overlap), "embedding-shards")
    shard = ["label", "size", "cell"]
    placed = placed.withColumn("size", F.size("v"))
    # A cluster that outgrows a task is dealt into blocks; its searches then visit every block.
    blocks = placed.groupBy(*shard).agg(F.ceil(F.count(F.lit(1)) / (2 * shard_rows)).alias("blocks"))
    placed = placed.join(blocks, shard).withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")))
    built = placed.select(*shard, "block", "point", "v").groupBy(*shard, "block").applyInArrow(_build, "point long, edges array<long>")
    united = built.groupBy("point").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    held = placed.join(united, "point").withColumn("by", every).withColumn("asks", F.lit(False))
    asked = (
        placed.where("home").withColumn("by", F.col("block")).drop("block").withColumn("block", every)
        .withColumn("asks", F.lit(True)).withColumn("edges", F.lit(None).cast("array<bigint>"))
    )
    carried = (*shard, "block", "by", "asks", "point", "copies", "v", "edges")
    both = held.select(*carried).unionByName(asked.select(*carried))
    return both.groupBy(*shard, "block", "by").applyInArrow(_search(least), "point long, links long, root long")


def _recall(points: DataFrame, found: DataFrame, least: float) -> float:
    """Share of the links of a bounded sample that was found, by comparing it with every point."""
    sample = points.orderBy(F.xxhash64("point", F.lit("audit"))).limit(AUDIT_ROWS).select("point", "label", "v").toArrow()
    labels, names = np.array(sample.column("label").to_pylist()), sample.column("point").to_numpy()
    vectors = [np.array(v, float) for v in sample.column("v").to_pylist()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            label, point, copies = (np.array(batch.column(c).to_pylist()) for c in ("label", "point", "copies"))
            sizes = pa.compute.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                same = sizes == size
                unit = _unit(_matrix(batch.column("v").filter(pa.array(same))))
                for i in [i for i, v in enumerate(vectors) if len(v) == size]:
                    near = (unit @ (vectors[i] / np.linalg.norm(vectors[i])) >= least) & (label[same] == labels[i]) & (point[same] != names[i])
                    total[i] += copies[same][near].sum()
        yield pa.RecordBatch.from_pydict({"point": names, "links": total})

    there = points.mapInArrow(count, "point long, links long").agg(F.sum("links")).first()[0]
    met = found.where(F.col("point").isin(names.tolist())).agg(F.sum("links")).first()[0]
    return (met or 0) / there if there else 1.0


def near_duplicates(
    vectors: DataFrame,
    least: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """One row per input row: how many others it is linked with, and its component.

    Two rows are linked if they have the same label and a cosine of ``least``
    or more.  Columns: ``key``, ``n_links``, ``component_id`` (the smallest key
    that links lead to, its own included), ``kept`` (whether that is its own)
    and ``recall``, the share of links that the graph found for a sample.  No
    link is reported below ``least``.  Rows without a label, and null, zero and
    non-finite vectors, have no links; nor have vectors of different lengths.
    Equal vectors are searched for once and link with each other.
    """
    spark = vectors.sparkSession
    v = F.col("v")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(col(key).alias("id"), col(label).alias("label"), col(vector).alias("v"))
    usable = v.isNotNull() & F.col("label").isNotNull() & fine
    same = rows.where(usable).groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    points = materialize(same.withColumn("point", F.monotonically_increasing_id()), "embedding-points")
    n = points.count()
    if n == 0:
        found, recall = spark.createDataFrame([], "point long, links long, root long"), 1.0
    else:
        shards = points.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
        sized = points.join(shards, "label")
        centres = _centres(points, -(-n // shard_rows))
        for overlap in (OVERLAP, 3 * OVERLAP, 2.0):
            found = materialize(_find_links(sized, centres, overlap, least, shard_rows), "embedding-links")
            recall = _recall(points, found, least)
            if recall >= LEAST_RECALL:
                break
            log.warning("near duplicates: recall %.3f with an overlap of %s", recall, overlap)
    parts = connected_components(found.select(F.col("point").alias("a"), F.col("root").alias("b")))
    named = points.join(parts.withColumnRenamed("id", "point"), "point", "left").withColumn("component", F.coalesce("component", "point"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    told = (
        named.join(names, "component").join(links, "point", "left")
        .select("label", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    component = F.coalesce("component_id", "id")
    return rows.withColumn("v", F.when(usable, v)).join(told, ["label", "v"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "embeddings")))
