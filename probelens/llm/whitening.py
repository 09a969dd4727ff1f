"""Whiten vectors exactly, with a covariance that is recovered from variances alone.

The variance of a sum of two dimensions holds their covariance: it is half of what the variance of the sum
exceeds those of the two by. So one kind of aggregate is enough, the sum of squares of centred whole numbers,
for every dimension and every sum of two. Tasks add up their own rows, Spark adds up the tasks, and the table
has d * (d + 1) / 2 rows for d dimensions, however many vectors there are. All sums are exact; rounding begins
with the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.storage import send_package

#: Entries become whole multiples of a 64th, moved by a constant.
SCALE, SHIFT = 64.0, 1_000_000
COMPONENTS = 32
#: Components whose variance is below this share of the largest are rounding errors and are left out.
LEAST_SHARE = 1e-12

#: Sums that fit into this many bits are added up as 64-bit numbers, others as Python's unbounded ones.
SAFE_BITS = 62


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable vector, its entries as whole numbers in ``x``.

    Null and empty vectors and those with null or non-finite entries take no part, nor do vectors of another
    length than the most frequent one (the greatest on ties).
    """
    entry_fails = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(entry_fails, F.lit(True)))
    lengths = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(SHIFT))
    return usable.where(F.size(vector) == F.lit(usual["length"] if usual else 0)).withColumn("x", whole)


def _matrix(batch: pa.Array, width: int) -> np.ndarray:
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _exact(rows: np.ndarray, bits: float) -> np.ndarray:
    """The rows in a type whose sums of ``bits`` more bits than an entry has are exact."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))), 1)
    return rows if largest.bit_length() + bits < SAFE_BITS else rows.astype(object)


def _totals(df: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all rows of the whole numbers that ``measure`` gives for a block of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if len(batch):
                total = total + measure(_matrix(batch["x"], width)).astype(object)
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(range(len(total))), pa.array([str(v) for v in total])], ["place", "part"])
    parts = df.select("x").mapInArrow(partial, "place long, part string")
    sums = (parts.groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
            .orderBy("place").collect())
    return [int(row["total"]) for row in sums]


def sums(rows: np.ndarray) -> np.ndarray:
    rows = _exact(rows, len(rows).bit_length())
    return np.append(rows.sum(0), len(rows))


def squared_sums(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """For every dimension and sum of two, in order of their pairs: the sum of squares, then the plain sum.

    ``centre`` is the whole part of each mean, so squares stay small.
    """
    rows = rows - centre
    largest = int(np.abs(rows).max(initial=1)).bit_length()
    rows = _exact(rows, largest + 2 + len(rows).bit_length())
    squares = []
    for i in range(rows.shape[1]):
        both = rows[:, i:] + rows[:, i:i + 1]
        both[:, 0] = rows[:, i]
        squares.append((both * both).sum(0))
    return np.concatenate([*squares, rows.sum(0)])


@dataclass
class Whitening:
    """Mean and components of a set of vectors, numbered by falling variance."""

    count: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray  # one column per component, divided by the root of its variance
    trace: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean; the whole part is taken off exactly."""
        whole = np.array([s // self.count for s in self.sums])
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (rows - whole).astype(float) - rest

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance of each row to the mean, times ``count`` squared; null beyond 64 bits."""
        scaled = _exact(rows, self.count.bit_length()) * self.count - np.array(self.sums, object if max(
            map(abs, self.sums)) >> SAFE_BITS else np.int64)
        bits = int(np.abs(scaled).max(initial=1)).bit_length() + len(self.sums).bit_length()
        scaled = _exact(scaled, bits)
        return [int(v) if v < 1 << 63 else None for v in (scaled * scaled).sum(1)]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all ``vectors`` (column ``x``, whole numbers); null if there are none."""
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    width = first[0]
    *total, count = _totals(vectors, width, sums)
    centre = np.array([s // count for s in total])
    measured = _totals(vectors, width, lambda rows: squared_sums(rows, centre))
    squares, rest = measured[:-width], measured[-width:]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def spread(square: int, plain: int) -> int:
        """A variance times ``count`` squared."""
        return count * square - plain * plain
    single = {i: spread(s, rest[i]) for (i, j), s in zip(pairs, squares) if i == j}
    covariance = np.empty((width, width))
    for (i, j), square in zip(pairs, squares):
        exact = single[i] if i == j else (spread(square, rest[i] + rest[j]) - single[i] - single[j]) // 2
        covariance[i, j] = covariance[j, i] = exact / count ** 2
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    real = variances > max(variances[0], 0) * LEAST_SHARE
    return Whitening(count, total, variances[real], axes[:, real] / np.sqrt(variances[real]),
                     sum(single.values()) / count ** 2)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    width = len(whitening.sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            white = whitening.apply(_matrix(batch["x"], width))
            total = total + white.T @ white  # they are centred already
        if not isinstance(total, float):
            yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "part"])
    parts = vectors.select("x").mapInArrow(partial, "place long, part double")
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").toArrow()["total"].to_numpy()
    size = len(whitening.variances)
    return float(np.abs(found.reshape(size, size) / whitening.count - np.eye(size)).max(initial=0.0))


def whitened(df: DataFrame, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Returns the other columns of ``df`` with ``component`` (from 1, by falling variance), ``n`` (vectors learned
    from), ``deviation`` (sum over dimensions of (n * x - S)^2 for whole numbers x and their sums S; null beyond
    64 bits), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``, one value
    for all. Input columns of these names are replaced. See ``whole_vectors`` for vectors that take no part. Equal
    vectors count each. Directions without variance have no component, so equal vectors alone give no rows.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    send_package(df.sparkSession)
    vectors = whole_vectors(df.drop(*[c for c in added if c != vector]), vector)
    whitening = fit_whitening(vectors, components)
    kept = [c for c in vectors.columns if c not in ("x", vector, *added)]
    if whitening is None or not len(whitening.variances):
        empty = ["int", "long", "long", "double", "double", "double"]
        return vectors.limit(0).select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in zip(added, empty)))
    width = len(whitening.sums)

    @F.arrow_udf("struct<deviation:long,white:array<double>>")
    def project(batch: pa.Array) -> pa.Array:
        rows = _matrix(batch, width)
        white = whitening.apply(rows)
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(whitening.deviations(rows), pa.int64()), pa.ListArray.from_arrays(offsets, white.ravel())],
            ["deviation", "white"])
    shares: Column = F.array(*(F.lit(float(v / whitening.trace)) for v in whitening.variances))
    error = identity_error(vectors, whitening)
    return (vectors.withColumn("__found", project.asNondeterministic()(F.col("x")))
            .select(*kept, F.col("__found.deviation"), F.posexplode("__found.white").alias("__at", "whitened"))
            .select(*kept, (F.col("__at") + 1).alias("component"), F.lit(whitening.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, "__at").alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return whitened(embeddings, "embedding")
