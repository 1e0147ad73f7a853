"""Whiten embeddings: rotate and scale them so that their components are uncorrelated and have variance 1.

The covariance matrix comes from variances alone.  For two dimensions a and b,

    2 cov(a, b) = var(a + b) - var(a) - var(b),

so the tasks sum squares of single dimensions and of sums of two dimensions, and nothing else.
Entries are counted in steps of 1/64.  Each dimension is first centred on the whole number next
to its mean; sums of such small whole numbers are exact, and so is the correction for what is
left of the mean.  The matrix is therefore free of rounding until it is handed to ``eigh``.

Every step is a pass over the vectors that leaves one small table of sums per task, at most the
square of the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.tables import read_table

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Counted entries beyond this size, far outside any embedding, count as this size.
LARGEST = 2.0**40
#: A block of vectors has about so many entries.
BLOCK_ENTRIES = 1 << 19
_SAFE = 2.0**62


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: their sums, and components by falling variance.

    ``project`` maps centred vectors to whitened ones; a component without variance has NaN there.
    ``explained`` is each component's share of the whole variance.
    """

    n: int
    sums: np.ndarray
    project: np.ndarray
    explained: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.sums)

    @property
    def centre(self) -> np.ndarray:
        """The whole number next to each dimension's mean."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """n times what the mean exceeds the centre by, as Python integers."""
        return self.sums - self.n * self.centre.astype(object)


def _counted(batches: Iterator[pa.RecordBatch], vectors: str, dimensions: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of usable rows of one length, with their entries counted in steps (rows x dimensions)."""
    for batch in batches:
        column = batch.column(vectors).cast(pa.large_list(pa.float64()))
        length = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy()
        for size in [dimensions] if dimensions else np.unique(length[length > 0]).tolist():
            rows = np.flatnonzero(length == size)
            for part in np.array_split(rows, -(-len(rows) * size // BLOCK_ENTRIES)) if len(rows) else []:
                entries = pa.compute.list_flatten(column.take(pa.array(part))).to_numpy(zero_copy_only=False).reshape(-1, size)
                good = np.isfinite(entries).all(axis=1)  # NULL entries are NaN here
                steps = np.clip(np.floor(entries[good] * STEPS), -LARGEST, LARGEST).astype(np.int64) + SHIFT
                yield batch.take(pa.array(part[good])), steps


def _exactly(work: Callable[[np.ndarray], np.ndarray], x: np.ndarray, largest: Callable[[float], float]) -> np.ndarray:
    """Sums over x as Python integers, worked out in 64 bits where ``largest`` (of the largest entry) rules out an overflow."""
    return work(x if largest(float(np.abs(x).max(initial=0))) < _SAFE else x.astype(object)).astype(object)


def _decimals(values: np.ndarray) -> pa.Array:
    """Whole numbers as decimals; NULL for those of more than 38 digits."""
    return pa.array([Decimal(int(v)) if abs(v) < 10**38 else None for v in values], pa.decimal128(38, 0))


def _sums(vectors: str):
    """A row per length of vector and dimension: the number of vectors and the sum of their entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for _, steps in _counted(batches, vectors):
            n, total = totals.get(steps.shape[1], (0, 0))
            totals[steps.shape[1]] = n + len(steps), total + _exactly(lambda x: x.sum(axis=0), steps, lambda most: most * len(steps))
        for size, (n, total) in totals.items():
            columns = [pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()), _decimals(total)]
            yield pa.RecordBatch.from_arrays(columns, ["size", "dimension", "n", "total"])

    return add


def _squares(vectors: str, centre: np.ndarray):
    """Sums of squares of each dimension (one = two) and of each sum of two dimensions (one < two)."""
    size = len(centre)
    one, two = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(one), object)
        for _, steps in _counted(batches, vectors, size):
            y = np.ascontiguousarray((steps - centre).T)

            def squares(y: np.ndarray) -> np.ndarray:
                def row(i: int) -> np.ndarray:
                    sums = np.concatenate([y[i : i + 1], y[i] + y[i + 1 :]])
                    return (sums * sums).sum(axis=1)

                return np.concatenate([row(i) for i in range(size)])

            total = total + _exactly(squares, y, lambda most: (2 * most) ** 2 * len(steps))
        yield pa.RecordBatch.from_arrays([pa.array(one, pa.int32()), pa.array(two, pa.int32()), _decimals(total)], ["one", "two", "total"])

    return add


def fit_whitening(df: DataFrame, vectors: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all usable vectors of df, or None if there is none.

    A vector is left out if it is NULL or empty, holds a NULL or non-finite entry, or has another
    length than most vectors (of equally common lengths, the longest counts).
    """
    df = df.select(vectors)
    sums = df.mapInArrow(_sums(vectors), "size int, dimension int, n bigint, total decimal(38,0)")
    sums = sums.groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))
    common = sums.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("dimension", "total"))).alias("totals"))
    common = common.orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    if not common:
        return None
    n, size = common[0].n, common[0]["size"]
    found = Whitening(n, np.array([int(t.total) for t in common[0].totals], object), np.empty((size, 0)), np.empty(0))
    rest = found.rest
    squares = df.mapInArrow(_squares(vectors, found.centre), "one int, two int, total decimal(38,0)")
    squares = squares.groupBy("one", "two").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
    # n * n times the variance of each dimension and of each sum of two, in whole numbers.
    spread = np.zeros((size, size), object)
    for one, two, total in squares:
        spread[one, two] = spread[two, one] = n * int(total) - (rest[one] + (rest[two] if one != two else 0)) ** 2
    own = np.diagonal(spread).copy()
    double = spread - own[:, None] - own
    np.fill_diagonal(double, 2 * own)
    covariance = (double / (2 * n * n)).astype(np.float64)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    whole = float(np.trace(covariance))
    flat = variance <= size * np.finfo(float).eps * max(variance[0], 0.0)
    found.project = axes / np.sqrt(np.where(flat, np.nan, variance))
    found.explained = np.maximum(variance, 0) / whole if whole > 0 else np.full(len(variance), np.nan)
    return found


def _whitened(steps: np.ndarray, fit: Whitening, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return (steps - centre - rest) @ fit.project


def whiten(df: DataFrame, fit: Whitening, key: str = "vec_id", vectors: str = "embedding") -> DataFrame:
    """key, deviation and whitened of every vector of df that the fit can use; repeated rows each have theirs.

    deviation (decimal) is the exact sum over the dimensions of (n * x - sum of all x) squared, x being
    the counted entry.  whitened (array<double>) has NULL for components without variance.
    """
    centre, rest = fit.centre, fit.rest
    part = (rest / fit.n).astype(np.float64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, steps in _counted(batches, vectors, fit.dimensions):
            y = steps - centre
            wide = fit.n * float(np.abs(y).max(initial=0) + 1) >= 2.0**31 / fit.dimensions
            away = fit.n * (y.astype(object) if wide else y) - (rest if wide else rest.astype(np.int64))
            square = (away * away).sum(axis=1)
            exact = _decimals(square) if wide else pa.array(square, pa.int64()).cast(pa.decimal128(38, 0))
            flat = pa.array(_whitened(steps, fit, centre, part).ravel(), pa.float64(), from_pandas=True)
            width = fit.project.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(steps) + 1) * width, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([block.column(key), exact, lists], [key, "deviation", "whitened"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, vectors).mapInArrow(project, f"{key} {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(df: DataFrame, fit: Whitening, vectors: str = "embedding") -> float | None:
    """How far the covariance of the whitened vectors is from the identity matrix: the largest entry of the difference.

    Components without variance are left out; None if no other is left.
    """
    used = np.flatnonzero(~np.isnan(fit.project[0]))
    centre, rest = fit.centre, (fit.rest / fit.n).astype(np.float64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used), len(used)))
        for _, steps in _counted(batches, vectors, fit.dimensions):
            white = _whitened(steps, fit, centre, rest)[:, used]
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["entry", "total"])

    if not len(used):
        return None
    sums = df.select(vectors).mapInArrow(products, "entry int, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    distance = F.abs(F.col("total") / fit.n - F.when(F.col("entry") % (len(used) + 1) == 0, 1.0).otherwise(0.0))
    return sums.agg(F.max(distance)).first()[0]


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding's whitened components, one row each, with how well the whitening worked."""
    vectors = read_table(spark, sf_dir, "embeddings")
    fit = fit_whitening(vectors)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*(F.lit(None if np.isnan(e) else float(e)).cast("double") for e in fit.explained))
    long = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"),  # NULL if it is too large for a bigint
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, fit)).cast("double").alias("identity_error"),
    )
