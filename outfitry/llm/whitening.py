"""Whitening vectors: their main components, uncorrelated and of equal variance.

The components are the leading eigenvectors of the covariance. A block of directions
is turned towards them by Chebyshev polynomials of the covariance, which
damp all directions whose variance lies in an interval and amplify those above it. Only
products of the covariance with the block are needed, and each is one pass over the
centred vectors, whose partial sums Spark adds up. After each polynomial the
block is made orthogonal and its best directions are read off (Rayleigh-Ritz),
until what they miss is no more than rounding.

The interval must hold the smallest variance but should not reach far below it. A
single direction that takes part in the first passes bounds it (Lanczos).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfitry.session import materialize

SCALE, SHIFT = 1_024, 100_000  # entries become whole numbers: floor(SCALE * entry) + SHIFT
LARGEST = 2.0 ** 38  # entries beyond it have no exact whole number here
COMPONENTS = 8
SPARE = 24  # further directions of the block; the more, the fewer passes
FIRST_DEGREE, DEGREE = 8, 10  # passes of the first and of each later polynomial
PRECISION = 1e-13  # what a component may miss, as a part of the largest variance
SEED = 11
Product = Callable[[np.ndarray], np.ndarray]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) for the usable vectors, with entries as whole numbers."""
    usable = F.forall(vector_col, lambda v: F.coalesce(F.abs(v.cast("double")) <= LARGEST, F.lit(False)) & ~F.isnan(v))
    whole = F.transform(vector_col, lambda v: F.floor(v.cast("double") * SCALE) + SHIFT)
    return vectors.where(F.size(vector_col) > 0).where(usable).select(F.col(id_col).alias("id"), whole.alias("x"))


def column_sums(x: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            rows = rows_of(batch.column(0))
            n += len(rows)
            # Halves of the numbers, so that no sum of a batch overflows.
            sums = sums + (rows >> 24).sum(axis=0).astype(object) * (1 << 24) + (rows & 0xFFFFFF).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_pydict({"place": np.arange(-1, len(sums), dtype=np.int32), "total": [str(t) for t in (n, *sums)]})

    totals = (x.select("x").mapInArrow(partial, "place int, total string")
              .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect())
    n, *sums = [int(r["total"]) for r in totals] or [0]
    return n, sums


def rows_of(vectors: pa.Array) -> np.ndarray:
    """A batch of vectors of equal length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def covariance_product(x: DataFrame, n: int, means: np.ndarray) -> Product:
    """The function that multiplies the covariance with a block of directions, in one pass over `x`."""
    def multiply(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                centred = rows_of(batch.column(0)) - means
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

        sums = (x.select("x").mapInArrow(partial, "place int, total double")
                .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
        result = np.zeros(block.size)
        result[sums["place"]] = sums["total"]
        return result.reshape(block.shape) / n
    return multiply


def damp(multiply: Product, block: np.ndarray, product: np.ndarray, low: float, high: float,
         degree: int = DEGREE) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times `block`: variances from `low` to `high` fade.

    `product` is the covariance times `block`, so the first degree needs no pass.
    """
    centre, half = (high + low) / 2, (high - low) / 2 or 1.0
    before, now = block, (product - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) - centre * now) / half - before
        scale = np.linalg.norm(now, axis=0)  # columns grow apart; each keeps its direction
        before, now = before / scale, now / scale
    return now


def first_filter(multiply: Product, block: np.ndarray, product: np.ndarray, high: float,
                 rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """`damp` from 0 to `high`, and a bound below the smallest variance found in the same passes."""
    probe = rng.standard_normal(len(block))
    basis, alphas, betas = [probe / np.linalg.norm(probe)], [], []

    def with_probe(directions: np.ndarray) -> np.ndarray:
        both = multiply(np.column_stack([directions, basis[-1]]))
        step, q = both[:, -1], np.column_stack(basis)
        alphas.append(float(step @ basis[-1]))
        step = step - q @ (q.T @ step)
        betas.append(float(np.linalg.norm(step)))
        basis.append(step / (betas[-1] or 1.0))
        return both[:, :-1]

    block = damp(with_probe, block, product, 0.0, high, FIRST_DEGREE)
    tridiagonal = np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1)
    return block, max(0.0, float(np.linalg.eigvalsh(tridiagonal)[0]) - betas[-1])


def leading_components(multiply: Product, dims: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(variances, components as columns, covariance of the components) of the `count` largest variances."""
    rng = np.random.default_rng(SEED)
    block = np.linalg.qr(rng.standard_normal((dims, min(dims, count + SPARE))))[0]
    product, low, missed_before = multiply(block), None, math.inf
    while True:
        # Rayleigh-Ritz: the best directions within the block, largest variance first.
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        missed = np.linalg.norm(product[:, :count] - block[:, :count] * values[:count], axis=0).max()
        if missed <= PRECISION * values[0] or block.shape[1] == dims:
            return values[:count], block[:, :count], block[:, :count].T @ product[:, :count]

        if low is None:
            block, low = first_filter(multiply, block, product, values[-1], rng)
        else:
            block = damp(multiply, block, product, low, values[-1])
        if missed > missed_before / 10:  # variances lie too close together: a wider block tells them apart
            more = min(dims - block.shape[1], block.shape[1])
            block = np.column_stack([block, rng.standard_normal((dims, more))])
        missed_before = missed
        block = np.linalg.qr(block)[0]
        product = multiply(block)


def whiten(vectors: DataFrame, count: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable vector along the `count` main components: one row for each vector and component.

    Columns: the id, `component` from 1, `n` (vectors used), `deviation` (squared
    distance from the mean times n squared, exact), `whitened`, `explained` (the component's
    share of the total variance) and `identity_error` (how far the covariance of the
    whitened vectors is from the identity, at most).

    Left out are vectors that are null or empty, that hold null, infinite or NaN entries
    or some beyond `LARGEST`, and those of another length than most. Components
    without variance have no whitened form and give no rows; so do an empty table
    and a table of equal vectors. Repeated rows and rows without an id count each.
    Other columns are ignored.
    """
    x = materialize(whole_vectors(vectors, id_col, vector_col))
    lengths = x.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    dims = lengths[0]["dims"] if lengths else 1
    x = x.where(F.size("x") == dims)
    n, sums = column_sums(x)
    means = np.array([s / n for s in sums]) if n else np.zeros(dims)
    multiply = covariance_product(x, max(n, 1), means)
    variances, components, covariance = leading_components(multiply, dims, min(count, dims))
    kept = variances > dims * np.finfo(float).eps * means.max(initial=1.0) ** 2
    variances, components, covariance = variances[kept], components[:, kept], covariance[kept][:, kept]
    components = components * np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(variances))])
    scales = np.sqrt(variances)
    error = float(np.abs(covariance / np.outer(scales, scales) - np.eye(len(scales))).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(1, len(scales) + 1, dtype=np.int32)
        for batch in batches:
            rows = rows_of(batch.column(1))
            whitened = (rows - means) @ components / scales
            each = np.repeat(np.arange(len(rows)), len(places))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(places, len(rows))),
                 deviations(rows, n, sums).take(pa.array(each)), pa.array(whitened.ravel())],
                ["id", "component", "deviation", "whitened"])

    id_type = x.schema["id"].dataType.simpleString()
    shares = F.lit([float(v) for v in variances / total_variance(x, n, means)]) if len(variances) else F.array(F.lit(0.0))
    projected = x.mapInArrow(project, f"id {id_type}, component int, deviation decimal(38,0), whitened double")
    return projected.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                            F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def total_variance(x: DataFrame, n: int, means: np.ndarray) -> float:
    """The sum of the variances of all dimensions."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"total": [float(np.square(rows_of(batch.column(0)) - means).sum())]})
    return x.select("x").mapInArrow(partial, "total double").agg(F.sum("total")).first()[0] / n


def deviations(rows: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The sum of (n * entry - sum)^2 over the dimensions of each vector, exact however large."""
    largest = max(int(np.abs(rows).max(initial=0)) * n, *map(abs, sums))
    if largest < 2 ** 62:
        apart = rows * n - np.array(sums)
        if int(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 2 ** 63:
            return pa.array(np.square(apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    apart = rows.astype(object) * n - np.array(sums, dtype=object)
    return pa.array([Decimal(int(d)) for d in (apart ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `embeddings` table along its eight main components. A deviation too large for a long is null."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
