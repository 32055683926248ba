"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times over) turns
every unit vector; the signed axis it then lies closest to is its bucket. Each table has
its own rotation. A query looks into the buckets of its ``PROBES`` closest axes in every
table, and what it meets is ranked by the exact inner product of the original vectors.

Buckets with many rows are split into blocks, so no task holds more than a block of
rows and one of queries. Queries that met fewer than k vectors look into every bucket.

Vectors that are null, zero, or hold a null or non-finite component take no part. Rows
that repeat a vec_id count as one vector. A vector is never its own neighbour. Vectors of
one table must have the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.wordhash import column
from lakeledger.plans.store import stage

TABLES = 6
PROBES = 14
BLOCK = 8192
SEED = 20


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors under the pseudo-rotation of ``table``, padded with zeros to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    for turn in range(3):
        out *= signs[turn]
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def closest_axes(rotated: np.ndarray, count: int) -> np.ndarray:
    """For each row its ``count`` closest signed axes, closest first: 2 * axis, plus 1 on the negative side."""
    both = np.stack([rotated, -rotated], 2).reshape(len(rotated), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def into_buckets(tables: int, probes: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A batch function: each row with its bucket in every table, queries with ``probes`` buckets (None: all)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            vectors = _matrix(column(batch, "embedding"))
            asks = column(batch, "asks").to_numpy(zero_copy_only=False)
            for table in range(tables):
                axes = closest_axes(rotate(vectors, table), probes or 2 * vectors.shape[1] * 2)
                times = np.where(asks, axes.shape[1], 1)
                rows = pa.array(np.repeat(np.arange(len(asks)), times))
                buckets = axes[np.arange(axes.shape[1]) < times[:, None]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), table, np.int32)), pa.array(buckets.astype(np.int32)),
                    *(column(batch, c).take(rows) for c in ("asks", "vec_id", "embedding"))],
                    ["table", "bucket", "asks", "vec_id", "embedding"])

    return run


def rank_block(k: int) -> Callable[[pa.Table], pa.Table]:
    """A group function: each query's k best of the block's vectors.

    Products of whole blocks choose, and those near the k-th best are summed again one by
    one, always in the same order, so that equal vectors tie exactly.
    """

    def run(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        ids, vectors = block["vec_id"].to_numpy(), _matrix(block["embedding"].combine_chunks())
        queries, q_ids = vectors[asks], ids[asks]
        ids, vectors = ids[~asks], vectors[~asks]
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        for at in range(0, len(queries) if len(ids) else 0, 256):
            scores = queries[at:at + 256] @ vectors.T
            scores[q_ids[at:at + 256, None] == ids] = -np.inf
            place = max(0, len(ids) - k)
            least = np.partition(scores, place, axis=1)[:, place]
            q, v = np.nonzero((scores >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & (scores > -np.inf))
            exact = (queries[at + q] * vectors[v]).sum(1)
            order = np.lexsort((ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            for out, values in zip(found, (q_ids[at + q], ids[v], exact)):
                out.append(values[best])
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, found))))

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part, one for each vec_id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & some).dropDuplicates(["vec_id"])


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    rows = vectors.withColumn("asks", F.lit(False)).union(queries.withColumn("asks", F.lit(True)))
    placed = stage(rows.mapInArrow(into_buckets(tables, probes), "table int, bucket int, asks boolean, vec_id long, "
                                                                "embedding array<double>"), "vector-buckets")
    blocks = lambda asks: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == asks) / BLOCK)).cast("int")
    splits = placed.groupBy("table", "bucket").agg(blocks(True).alias("query_blocks"), blocks(False).alias("row_blocks"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = (placed.join(splits, ["table", "bucket"])
             .withColumn("query_block", F.explode(F.when(F.col("asks"), F.array(own("query_blocks")))
                                                  .otherwise(every("query_blocks"))))
             .withColumn("row_block", F.explode(F.when(F.col("asks"), every("row_blocks"))
                                                .otherwise(F.array(own("row_blocks"))))))
    found = dealt.groupBy("table", "bucket", "query_block", "row_block").applyInArrow(
        rank_block(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query, ties to the smaller vec_id."""
    vectors, queries = usable(vectors), usable(queries)
    found = stage(_search(vectors, queries, k, tables, probes), "nearest-vectors")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stage(queries.join(full, "vec_id", "left_anti"), "short-queries")
    if not short.isEmpty():
        asked = short.select(F.col("vec_id").alias("query_id"))
        found = found.join(asked, "query_id", "left_anti").unionByName(_search(vectors, short, k, 1, None))
    return found.select("query_id", "rank", "vec_id", "score")
