"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-rotations (sign flips and fast Hadamard transforms) turn the unit
vectors, and each goes to the bucket of its largest coordinate's signed axis.
A query first looks into the buckets of its own largest coordinates.  The
scores found there tell how near the rest can still be, and with that how
far down its axes the query must look for a missed neighbour to be unlikely:
a query inside a cluster ends after a few buckets, one with no near vector
looks into most.  Candidates are ranked by exact inner products.

Vectors of unequal length get one more coordinate that makes all lengths
equal without changing any inner product with a query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

#: Vectors, and queries, that one task compares at once.
SHARD_ROWS = 16_384
#: Buckets of each table in a query's first look.
FIRST_PROBES = 6
TABLES = 2
#: Standard deviations by which a neighbour may lie below its expected coordinate.
MARGIN = 1.5

_RESULT = "query_id long, vec_id long, score double"


class Rotations:
    """Pseudo-rotations of ``width`` coordinates, one for each table."""

    def __init__(self, width: int, tables: int = TABLES, seed: int = 11):
        self.size = 1 << max(1, math.ceil(math.log2(width)))
        signs = np.random.default_rng(seed).integers(0, 2, (tables, 3, self.size))
        self.signs = 2.0 * signs - 1

    def turned(self, vectors: np.ndarray, table: int) -> np.ndarray:
        x = np.zeros((len(vectors), self.size))
        x[:, :vectors.shape[1]] = vectors
        for sign in self.signs[table]:
            x *= sign
            half = 1
            while half < self.size:
                pairs = x.reshape(len(x), -1, 2, half)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                             axis=2).reshape(len(x), -1)
                half *= 2
            x /= math.sqrt(self.size)
        return x

    def axes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Coordinate along every signed axis; the largest one is the bucket."""
        x = self.turned(vectors, table)
        return np.concatenate([x, -x], axis=1)

    def expected_top(self) -> float:
        """Usual largest coordinate of a unit vector."""
        draw = np.abs(np.random.default_rng(0).standard_normal((2000, self.size)))
        return float((draw.max(axis=1) / np.sqrt((draw ** 2).sum(axis=1))).mean())


def _matrix(column) -> np.ndarray:
    """A binary column of packed doubles as one matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray, longest: float, extended: bool) -> np.ndarray:
    """Vectors as hashed: all of length 1, in proportion to ``longest``."""
    if not extended:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    x = vectors / longest
    return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x ** 2).sum(axis=1, keepdims=True)))], axis=1)


def _nearest(k: int, axes: int):
    """Best ``k`` of one shard's vectors for its queries, within their probes."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        if left.num_rows and right.num_rows:
            ids, vectors = left["vec_id"].to_numpy(), _matrix(left["v"])
            bucket = left["bucket"].to_numpy()
            queries, wanted = _matrix(right["v"]), right["query_id"].to_numpy()
            probes = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=axes)
                               for p in right["probes"].to_pylist()]).astype(bool)
            groups = [(b, np.flatnonzero(bucket == b)) for b in np.unique(bucket)]
            for at in range(0, len(queries), 256):
                part = slice(at, at + 256)
                scores = np.full((len(wanted[part]), len(ids)), -np.inf)
                for b, own in groups:
                    asked = np.flatnonzero(probes[part, b])
                    if len(asked):
                        scores[np.ix_(asked, own)] = queries[part][asked] @ vectors[own].T
                scores[wanted[part][:, None] == ids] = -np.inf
                for i, row in enumerate(scores):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf)
                                          if np.isfinite(least) else row > -np.inf)
                    # Sums in one fixed order, so equal vectors have equal scores.
                    exact = (vectors[near] * queries[at + i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out[0].append(np.full(len(best), wanted[at + i]))
                    out[1].append(ids[near][best])
                    out[2].append(exact[best])
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([pa.array(np.concatenate([*x, np.empty(0, t)]).astype(t)) for x, t in zip(out, kinds)],
                        names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, margin: float = MARGIN) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) found for each query.

    Nearness is the largest inner product.  ``queries`` has the same columns;
    a vector with the query's own vec_id is no candidate.  Null, empty and
    zero vectors, those with a null or non-finite component, and rows without
    an id take no part.  Rows that repeat an id count once, with the smallest
    vector.  All vectors need the same number of components.  Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)

    def packed(batches):
        for batch in batches:
            rows = batch.column("embedding")
            data = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64)
            width = len(data) // max(len(rows), 1)
            matrix = data.reshape(len(rows), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in matrix], pa.binary()),
                 pa.array(np.linalg.norm(matrix, axis=1))], ["vec_id", "v", "length"])

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
        return (df.select("vec_id", x.alias("embedding")).filter("vec_id is not null")
                .filter(fine & F.exists("embedding", lambda e: e != 0))
                .mapInArrow(packed, "vec_id long, v binary, length double")
                .groupBy("vec_id").agg(F.min(F.struct("v", "length")).alias("x"))
                .select("vec_id", "x.v", "x.length"))

    base, asked = usable(vectors).checkpoint(), usable(queries).checkpoint()
    shape = base.agg(F.min("length"), F.max("length"), F.first(F.length("v")), F.count("*")).first()
    if not shape[3]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shortest, longest, width = shape[0], shape[1], shape[2] // 8
    extended = longest > 1.001 * shortest
    turns = Rotations(width + extended)
    axes = 2 * turns.size
    top, dims = turns.expected_top(), turns.size

    def hashed(batches):
        for batch in batches:
            x = _unit(_matrix(batch.column("v")), longest, extended)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"),
                 *(pa.array(turns.axes(x, t).argmax(axis=1).astype(np.int32)) for t in range(TABLES))],
                ["vec_id", "v", *(f"b{t}" for t in range(TABLES))])

    index = base.mapInArrow(hashed, "vec_id long, v binary, " +
                            ", ".join(f"b{t} int" for t in range(TABLES))).checkpoint()
    shards = math.ceil(shape[3] / SHARD_ROWS)

    def look(table: int, wanted: DataFrame, probes) -> DataFrame:
        """Candidates from one table; ``probes`` picks each query's buckets."""
        # A bucket is split over shards by its size, so a crowded one isn't a single task's.
        sizes = {r[0]: r[1] for r in index.groupBy(f"b{table}").count().collect()}
        splits = np.array([math.ceil(sizes.get(b, 0) * 2 / SHARD_ROWS) for b in range(axes)])
        blocks = max(1, math.ceil(wanted.count() / SHARD_ROWS))
        parts = F.element_at(F.array(*(F.lit(int(max(s, 1))) for s in splits)), F.col("bucket") + 1)
        held = (index.select("vec_id", "v", F.col(f"b{table}").alias("bucket"))
                .withColumn("shard", ((F.col("bucket") + F.pmod(F.hash("vec_id"), parts)) % shards).cast("int"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        where = np.zeros((axes, shards), bool)
        for b in range(axes):
            where[b, (b + np.arange(splits[b])) % shards] = True

        def send(batches):
            for batch in batches:
                v = _matrix(batch.column("v"))
                x = v / np.linalg.norm(v, axis=1, keepdims=True)
                level = batch.column("level").to_numpy(zero_copy_only=False) / np.linalg.norm(v, axis=1) / (
                    longest if extended else shortest)
                picked = probes(turns.axes(x, table), level)
                row, shard = np.nonzero(picked.astype(np.int32) @ where.astype(np.int32))
                bits = np.packbits(picked, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(row)), batch.column("v").take(pa.array(row)),
                     pa.array([bits[r].tobytes() for r in row], pa.binary()), pa.array(shard.astype(np.int32))],
                    ["query_id", "v", "probes", "shard"])

        sent = (wanted.select("vec_id", "v", "level")
                .mapInArrow(send, "query_id long, v binary, probes binary, shard int")
                .withColumn("block", F.pmod(F.hash("query_id"), F.lit(blocks))))
        return (held.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
                .applyInArrow(_nearest(k, axes), _RESULT))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return (found.distinct().withColumn("rank", F.row_number().over(best))
                .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    def own(at: np.ndarray, level: np.ndarray) -> np.ndarray:
        picked = np.zeros(at.shape, bool)
        np.put_along_axis(picked, np.argpartition(-at, FIRST_PROBES, axis=1)[:, :FIRST_PROBES], True, axis=1)
        return picked

    def missing(at: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Buckets in which a vector as near as ``level`` may still lie."""
        near = np.clip(np.nan_to_num(level, nan=-1.0), -1, 1)
        reach = near * top - margin * np.sqrt((1 - near ** 2) / dims)
        return (at >= reach[:, None]) | np.isnan(level)[:, None]

    start = asked.withColumn("level", F.lit(None).cast("double"))
    first = look(0, start, own)
    for table in range(1, TABLES):
        first = first.union(look(table, start, own))
    first = ranked(first).checkpoint()
    level = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("level"))
    again = asked.join(level, "vec_id", "left")
    return ranked(first.drop("rank").union(look(0, again, missing)))
