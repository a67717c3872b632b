"""Nearest vectors by inner product, reading only as many dimensions as a candidate needs.

Vectors are dealt to lists around centroids, turned by a random rotation and kept in column
blocks of a few dimensions. After the rotation every dimension carries its share of a
distance, so the first blocks of a candidate estimate the whole. A candidate is given up as
soon as a hypothesis test says that it lies farther away than the neighbours already known;
most are given up after the first blocks. What remains is measured exactly.

The largest inner product becomes the smallest distance by one more dimension that lengthens
every stored vector to the longest length and is zero for queries.

The centroids, and the share of lists that a query must read for ``RECALL``, come from at most
``SAMPLE`` vectors, those with the smallest hashes. Every vector is indexed.

Odd rows: vectors that are null, all zero or hold null or non-finite components take no part,
nor do those without an id or with another length than most. An id that occurs repeatedly
counts once, with its nearest vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

SAMPLE = 20_000
RECALL = 0.96
MAX_LISTS = 2_048
#: Dimensions in a column block.
BLOCK = 16
#: Vectors in a stored part of a list, and queries that are compared with it together.
PART = 4_096
PACK = 256
#: How many standard deviations a candidate must seem too far away (the test's epsilon).
DOUBT = 2.1
INDEX = "list int, ids binary, vectors binary, blocks array<binary>"
PACKS = "list int, query_ids binary, queries binary, radii binary"
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Plan:
    """What every task needs to know: a few hundred kilobytes, whatever the number of vectors."""

    centroids: np.ndarray
    rotation: np.ndarray
    longest: float
    probes: int
    sizes: np.ndarray | None = None

    @property
    def width(self) -> int:
        return len(self.rotation) - 1

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.longest**2 - np.square(vectors, dtype=np.float64).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0.0))])


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns vec_id and vector of all rows that can be compared."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(v.isNotNull() & F.col(key).isNotNull() & finite & F.exists(v, lambda x: x != 0))
    rows = rows.select(F.col(key).cast("long").alias("vec_id"), v.cast("array<double>").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def _centroids(sample: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(10):
        nearest = _by_distance(sample, centroids)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        members = np.bincount(nearest, minlength=count)[:, None]
        centroids = np.where(members > 0, sums / np.maximum(members, 1), centroids)
    return centroids


def _by_distance(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of all centroids for each vector, nearest first."""
    return np.argsort(np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T, axis=1, kind="stable")


def _probes(sample: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """Lists to read so that ``RECALL`` of the nearest in the sample are found."""
    queries = sample[:500].copy()
    queries[:, -1] = 0.0
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    place = np.argsort(_by_distance(queries, centroids), axis=1)
    lists = _by_distance(sample, centroids)[:, 0]
    needed = np.take_along_axis(place, lists[nearest], axis=1) + 1
    return int(np.quantile(needed, RECALL, method="higher")) if needed.size else len(centroids)


def plan(vectors: DataFrame, k: int, seed: int = 0) -> Plan | None:
    """Centroids, rotation and number of probes; None without vectors."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = vectors.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not count:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sample = _matrix(rows["vector"].combine_chunks())
    rng = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    found = Plan(np.empty(0), rotation, longest, 0)
    sample = found.lengthened(sample)
    found.centroids = _centroids(sample, min(MAX_LISTS, int(np.ceil(np.sqrt(count))), len(sample)), rng)
    found.probes = _probes(sample, found.centroids, k)
    return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def index(vectors: DataFrame, by: Plan) -> DataFrame:
    """Every vector in a part of its list: ids, original values and rotated column blocks."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, PART):
            lists = _by_distance(by.lengthened(_matrix(batch["vector"])), by.centroids)[:, 0]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), batch["vec_id"], batch["vector"]], ["list", "vec_id", "vector"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, PART):
            lists = batch["list"].to_numpy()
            for one in np.unique(lists):
                own = batch.filter(pa.array(lists == one))
                values = _matrix(own["vector"])
                turned = (by.lengthened(values) @ by.rotation).astype(np.float32)
                blocks = [np.ascontiguousarray(turned[:, d : d + BLOCK]).tobytes() for d in range(0, turned.shape[1], BLOCK)]
                yield pa.RecordBatch.from_pylist(
                    [{"list": one, "ids": own["vec_id"].to_numpy().tobytes(), "vectors": values.tobytes(), "blocks": blocks}],
                    pa.schema([("list", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("blocks", pa.list_(pa.binary()))]),
                )

    assigned = vectors.mapInArrow(assign, "list int, vec_id long, vector array<double>")
    # Range partitioning cuts a list with very many vectors into several tasks.
    dealt = assigned.repartitionByRange("list", "vec_id").sortWithinPartitions("list")
    return dealt.mapInArrow(parts, INDEX)


def _packs(queries: DataFrame, by: Plan, k: int, first: bool) -> DataFrame:
    """Queries grouped by the lists that they read: the nearest list, or all others.

    A query reads further lists while those read hold fewer than ``k`` vectors besides itself.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, PACK * 16):
            values = _matrix(batch["vector"])
            order = _by_distance(np.column_stack([values, np.zeros(len(values))]), by.centroids)
            before = np.cumsum(by.sizes[order], axis=1) - by.sizes[order]
            place = np.arange(order.shape[1])
            read = (place == 0) if first else (place > 0) & ((place < by.probes) | (before <= k))
            row, column = np.nonzero(np.broadcast_to(read, order.shape))
            lists = order[row, column]
            for one in np.unique(lists):
                own = row[lists == one]
                for start in range(0, len(own), PACK):
                    rows = own[start : start + PACK]
                    pack = [batch["vec_id"].to_numpy()[rows], values[rows], batch["radius"].to_numpy()[rows]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([one], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in pack]],
                        ["list", "query_ids", "queries", "radii"],
                    )

    return queries.mapInArrow(probe, PACKS)


def _scan(pair: dict, by: Plan, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compares a pack of queries with a part of a list.

    Returns the places of both and the scores of what may be among the ``k`` nearest.
    """
    width = by.width + 1
    ids, query_ids = np.frombuffer(pair["ids"], "<i8"), np.frombuffer(pair["query_ids"], "<i8")
    vectors = np.frombuffer(pair["vectors"]).reshape(len(ids), -1)
    queries = np.frombuffer(pair["queries"]).reshape(len(query_ids), -1)
    turned = (queries @ by.rotation[:-1]).astype(np.float32)
    columns = [np.frombuffer(b, "<f4").reshape(len(ids), -1) for b in pair["blocks"]]
    # Squared distances over the first block, for all pairs.
    start = turned[:, : columns[0].shape[1]]
    partial = np.square(start).sum(axis=1)[:, None] + np.square(columns[0]).sum(axis=1) - 2 * start @ columns[0].T
    partial[query_ids[:, None] == ids] = np.inf
    radius = np.frombuffer(pair["radii"]).copy()
    if len(ids) > k:
        # The k that seem nearest so far bound the distance of the k-th neighbour.
        near = np.argpartition(partial, k - 1, axis=1)[:, :k]
        others = ids[near] != query_ids[:, None]
        distance = np.square(queries).sum(axis=1)[:, None] + by.longest**2 - 2 * np.einsum("qkd,qd->qk", vectors[near], queries)
        distinct = np.array([len(np.unique(row)) == k for row in ids[near]])
        bound = np.where(distinct & others.all(axis=1), distance.max(axis=1), np.inf)
        radius = np.minimum(radius, bound)
    limit = np.maximum(radius, 0.0) * (1 + 1e-6) + 1e-6
    allowed = lambda read: limit * (read / width) * (1 + DOUBT / np.sqrt(read)) ** 2 if read < width else limit
    read = columns[0].shape[1]
    query, vector = np.nonzero((partial <= allowed(read)[:, None]) & np.isfinite(partial))
    partial = partial[query, vector]
    for block in columns[1:]:
        gap = turned[query, read : read + block.shape[1]] - block[vector]
        read += block.shape[1]
        partial = partial + np.einsum("pd,pd->p", gap, gap)
        stay = partial <= allowed(read)[query]
        query, vector, partial = query[stay], vector[stay], partial[stay]
    return query, vector, (vectors[vector] * queries[query]).sum(axis=1)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each query; an id counts once, with its best score."""
    order = np.lexsort((-score, ids, query))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[new]
    order = order[np.lexsort((ids[order], -score[order], query[order]))]
    sorted_queries = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k]


def _found(packs: DataFrame, parts: DataFrame, by: Plan, k: int) -> DataFrame:
    """What may be among the ``k`` nearest, from every part of the lists that packs read."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            row = batch.to_pylist()[0]
            query, vector, score = _scan(row, by, k)
            ids = np.frombuffer(row["ids"], "<i8")[vector]
            best = _best(query, ids, score, k)
            query_ids = np.frombuffer(row["query_ids"], "<i8")[query[best]]
            columns = [pa.array(x) for x in (query_ids, ids[best], score[best])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return packs.join(parts, "list").mapInArrow(scan, FOUND)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query with their rank; an id counts once."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and vector, as ``usable`` returns them. A vector with the query's
    own id isn't compared with it. The score is the inner product of the original vectors.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "vectors")
    by = plan(vectors, k)
    if by is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = stored(index(vectors, by), "vector-index")
    by.sizes = np.zeros(len(by.centroids), dtype=np.int64)
    for row in parts.groupBy("list").agg(F.sum(F.octet_length("ids") / 8).alias("size")).collect():  # one row a list
        by.sizes[row["list"]] = row["size"]

    open_queries = queries.select("vec_id", "vector", F.lit(float("inf")).alias("radius"))
    near = stored(_nearest(_found(_packs(open_queries, by, k, True), parts, by, k), k), "nearest-lists")
    # The k-th neighbour in the nearest list bounds the distance of what other lists may add.
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    last = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    radius = F.coalesce(squares + F.lit(by.longest**2) - 2 * F.col("least"), F.lit(float("inf")))
    bounded = queries.join(last, "vec_id", "left").select("vec_id", "vector", radius.alias("radius"))
    far = _found(_packs(bounded, by, k, False), parts, by, k)
    return _nearest(near.select("query_id", "vec_id", "score").union(far), k).select("query_id", "rank", "vec_id", "score")
