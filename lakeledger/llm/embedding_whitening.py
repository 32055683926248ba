"""Whiten embeddings: project them on the principal components and scale each to variance one.

Entries become whole numbers (``floor(256 * entry)``), so equal vectors are found exactly and
sums have no rounding.

1. Rows are grouped by their whole-number vector; each group is one row with its copies counted.
2. Mean and covariance are taken over the groups, each weighing one (``by_copies=False``: copies
   don't pull the components) or as much as it has copies. Each task multiplies its own centred
   vectors, and only these products, as large as the number of dimensions squared, are added up.
3. Every distinct vector is whitened once, and the rows join back to it.

Vectors that are null, empty, or hold a null or non-finite entry take no part, nor do those of
another length than most. Rows that repeat a vec_id, or have none, each get their own result. A component
without variance, as when all vectors are equal, has null in ``whitened``. A deviation
too large for 64 bits is null. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.wordhash import column
from lakeledger.plans.store import stage

SCALE = 256
COMPONENTS = 4
#: Vectors with more than this share of all rows are joined back by broadcast; there are at most 1 / COMMON of them.
COMMON = 0.001
#: Variances under this share of the whole are rounding, not spread.
LEAST_VARIANCE = 1e-12
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Fit(NamedTuple):
    """What whitening needs: weight and exact sums of the fitted vectors, components (rows) and their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors that take part, all finite, as whole numbers."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * SCALE))
    return vectors.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), x.alias("x"))


def _key() -> F.Column:
    """128 bits that stand for a vector in joins, so that vectors themselves are shuffled once."""
    return F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return column(batch, "x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def centred_products(mean: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition function: the weighted sum of outer products of centred vectors, one row for each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch) - mean
            products += (centred * column(batch, "weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(len(mean)), pa.int32()),
                                          "products": pa.array(list(products), pa.list_(pa.float64()))})

    return run


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Fit on (x, weight) rows. The driver gets one matrix of dimensions squared, whatever the number of rows."""
    exact = "decimal(38,0)"
    sums = (distinct.select("weight", F.posexplode("x"))
            .groupBy("pos").agg(F.sum(F.col("col").cast(exact) * F.col("weight")).cast(exact).alias("s"),
                                F.sum("weight").alias("n")).orderBy("pos").collect())
    if not sums:
        return None
    n, sums = sums[0]["n"], [int(row["s"]) for row in sums]
    mean = np.array([s / n for s in sums])
    parts = distinct.mapInArrow(centred_products(mean), "dimension int, products array<double>")
    rows = (parts.groupBy("dimension").agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("row"))
            .orderBy("dimension").collect())
    covariance = np.array([row["row"] for row in rows]) / n
    variances, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    vectors = vectors[:, order].T
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1)
    return Fit(n, sums, vectors * np.sign(largest), variances[order], float(np.trace(covariance)))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """For each row the exact sum over dimensions of (n * x - sum) squared; null where it needs over 63 bits."""
    reach = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    kind = np.int64 if reach * reach * len(sums) < 1 << 63 else object
    off = x.astype(kind) * n - np.array(sums, kind)
    return pa.array([d if d < 1 << 63 else None for d in (off * off).sum(1).tolist()], pa.int64())


def whitener(model: Fit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition function: each distinct vector's key, copies, deviation and whitened components."""
    spread = model.variances > LEAST_VARIANCE * model.total_variance
    scale = np.where(spread, np.sqrt(np.where(spread, model.variances, 1)), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                white = (x - model.mean) @ model.components.T / scale
                values = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
                offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(column(batch, c) for c in ("key", "copies", "weight")), deviations(x, model.n, model.sums),
                     pa.ListArray.from_arrays(offsets, values)],
                    ["key", "copies", "weight", "deviation", "white"])

    return run


def identity_error(white: DataFrame, components: int) -> float | None:
    """How far the covariance of the whitened vectors is from the identity at most, over components with variance."""
    parts = [F.col("white")[i] for i in range(components)]
    weight, n = F.col("weight"), F.sum("weight")
    means = white.agg(*[(F.sum(weight * p) / n).alias(str(i)) for i, p in enumerate(parts)]).first()
    centred = {i: p - means[i] for i, p in enumerate(parts) if means[i] is not None}
    errors = [F.abs(F.sum(weight * centred[i] * centred[j]) / n - int(i == j)) for i in centred for j in centred if i <= j]
    return max(white.agg(*errors).first()) if errors else None


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False) -> DataFrame:
    """One row for each row of ``vectors`` and component, from 1 by falling variance.

    n: weight of the fit; deviation: sum over dimensions of (n * x - sum of x) squared;
    whitened: the row on that component; explained: the component's share of all variance;
    identity_error: how far the fitted vectors' whitened covariance is from the identity.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors)
    grouped = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if by_copies else F.lit(1).cast("long")
    distinct = stage(grouped.select(_key().alias("key"), "x", "copies", weight.alias("weight")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), "length").first()
    if usual is None:
        return spark.createDataFrame([], OUTPUT)
    distinct = distinct.where(F.size("x") == usual["length"])
    model = fit(distinct, components)
    white = stage(distinct.mapInArrow(whitener(model), "key struct<a: long, b: long>, copies long, weight long, "
                                                       "deviation long, white array<double>"), "white-vectors")
    error = identity_error(white, len(model.variances))
    share = [float(v / model.total_variance) if model.total_variance else None for v in model.variances]
    return (join_back(rows.select("vec_id", _key().alias("key")), white, usual["rows"])
            .select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.get(F.lit(share).cast("array<double>"), F.col("place")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def join_back(rows: DataFrame, white: DataFrame, n_rows: int) -> DataFrame:
    """Each row with its vector's results. Rows of very common vectors stay where they are."""
    common = F.col("copies") > COMMON * n_rows
    often = white.where(common)
    here = rows.join(F.broadcast(often), "key")
    moved = rows.join(F.broadcast(often.select("key")), "key", "left_anti").join(white.where(~common), "key")
    return here.unionByName(moved)
