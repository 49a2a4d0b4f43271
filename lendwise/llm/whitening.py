"""Principal components of integer vectors, and the vectors whitened by them.

The covariance matrix is never built.  A block of orthonormal directions is
multiplied by it in passes over the centred vectors (X'X Q), and those passes
are combined by the Chebyshev recurrence into a polynomial that stays small over
the unwanted part of the spectrum and grows fast above it.  After each
polynomial the block is made orthonormal again (QR) and turned to the best
directions in its span (Rayleigh-Ritz).  Components are accepted once the residual
of every one certifies it.

The vectors are written once as blocks of numbers, so a pass reads bytes and
multiplies matrices.  A pass returns sums of the size of the block of directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.scratch import Scratch

COMPONENTS = 8
# Directions carried beside the wanted ones; more of them make the polynomial steeper.
SPARE_DIRECTIONS = 32
DEGREE = 8  # passes of one polynomial
BLOCK_ROWS = 4096
ROWS_PER_TASK = 200_000
# Residual relative to the largest eigenvalue: sought, and required once it no longer falls.
SOUGHT, REQUIRED = 1e-14, 1e-10
MAX_POLYNOMIALS = 200


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    table = np.zeros((len(lengths), width), np.int64)
    table[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return table


class Covariance:
    """Covariance matrix of all vectors, known by its products alone."""

    def __init__(self, blocks: DataFrame, n: int, sums: np.ndarray):
        self.blocks, self.n, self.sums, self.passes = blocks, n, sums, 0

    def times(self, directions: np.ndarray) -> np.ndarray:
        """The matrix times each column, in one pass over the centred vectors."""
        mean, width = self.sums / self.n, len(self.sums)

        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(directions.shape)
            for batch in batches:
                for kind, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                    centred = np.frombuffer(data.as_buffer(), kind).reshape(-1, width) - mean
                    total += centred.T @ (centred @ directions)
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

        found = (self.blocks.select("kind", "data").mapInArrow(multiplied, "place long, value double")
                 .groupBy("place").agg(F.sum("value")).toPandas().to_numpy())  # directions.size rows
        self.passes += 1
        product = np.zeros(directions.size)
        product[found[:, 0].astype(int)] = found[:, 1]
        return product.reshape(directions.shape) / self.n


def leading_components(covariance: Covariance, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, in falling order, and their unit eigenvectors as columns."""
    width = len(covariance.sums)
    size = min(width, wanted + SPARE_DIRECTIONS)
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((width, size)))[0]
    earlier = np.inf
    for _ in range(MAX_POLYNOMIALS):
        product = covariance.times(basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        if values[0] <= 0:
            return values[:wanted], basis[:, :wanted]
        residual = np.linalg.norm(product - basis * values, axis=0)[:wanted].max() / values[0]
        if residual <= SOUGHT or (residual <= REQUIRED and residual > earlier / 2):
            return values[:wanted], basis[:, :wanted]
        earlier = residual
        # The unwanted eigenvalues lie between 0 and the smallest one of the block.
        half = max(values[-1], values[0] / 1000) / 2
        before, now = basis, (product - half * basis) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (covariance.times(now) - half * now) / half - before
            scale = np.linalg.norm(now, axis=0)
            before, now = before / scale, now / scale
        basis = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified: residual {residual:.1e} after {covariance.passes} passes")


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each vector on the leading principal components of all vectors, scaled to unit variance.

    ``vector`` holds lists of integers.  Returns a row for each vector and
    component: ``key``, component (from 1, by falling variance), n (vectors),
    deviation (sum over dimensions of (n * x - sum of x) ** 2, exact), whitened,
    explained (the component's share of all variance) and identity_error (largest
    difference of the whitened vectors' covariance from the identity).

    Null vectors take no part; shorter ones are filled up with zeros.  Components without
    variance are left out, so a table of fewer than two different vectors has no rows.
    Repeated rows count, and are returned, each time.  Other columns are left out.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    usable = vectors.where(F.col(vector).isNotNull()).select(F.col(key), F.col(vector).alias("vector"))
    n, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                rows = rows_of(batch.column(0).slice(first, BLOCK_ROWS), width)
                kind = "<i4" if np.abs(rows).max(initial=0) < 1 << 31 else "<i8"
                yield pa.RecordBatch.from_pydict({
                    "kind": [kind], "data": [rows.astype(kind).tobytes()], "sums": [rows.sum(axis=0).tolist()],
                    "squares": [float(np.square(rows - rows.mean(axis=0)).sum())], "rows": [len(rows)]})

    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, n // ROWS_PER_TASK)
    blocks, _ = scratch.write(usable.select("vector").coalesce(tasks).mapInArrow(
        packed, "kind string, data binary, sums array<long>, squares double, rows long"), large_rows=True)
    sums = np.zeros(width, object)  # exact at any size
    for place, value in (blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place")
                         .agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()):  # one row for each dimension
        sums[place] = int(value)
    # Variance within blocks, and of the blocks' means.
    mean = (sums / max(n, 1)).astype(float)
    between = F.aggregate(F.zip_with("sums", F.array(*map(F.lit, mean.tolist())).cast("array<double>"),
                                     lambda total, m: F.pow(total / F.col("rows") - m, F.lit(2.0))),
                          F.lit(0.0), lambda a, b: a + b)
    variance = blocks.agg(F.sum(F.col("squares") + F.col("rows") * between)).first()[0] if width else None

    covariance = Covariance(blocks, n, sums.astype(float))
    if variance:
        values, directions = leading_components(covariance, min(components, width))
        kept = values > 1e-12 * variance / n
        values, scaled = values[kept], directions[:, kept] / np.sqrt(values[kept])
        explained = values * n / variance
        identity_error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(values))).max())
    else:
        explained, scaled, identity_error = np.zeros(0), np.zeros((width, 0)), 0.0

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def projected(column: pa.Array) -> pa.Array:
        deviations, whitened = [], []
        for first in range(0, len(column), BLOCK_ROWS):
            rows = rows_of(column.slice(first, BLOCK_ROWS), width)
            largest = n * int(np.abs(rows).max(initial=0)) + int(np.abs(sums).max(initial=0))
            exact = np.int64 if width * largest ** 2 < 1 << 63 else object
            if exact is object and 2 * largest < 1 << 62:  # centred first, values may be small enough after all
                centred = rows * n - sums.astype(np.int64)
                exact = np.int64 if width * int(np.abs(centred).max(initial=0)) ** 2 < 1 << 63 else object
                centred = centred.astype(exact)
            else:
                centred = rows.astype(exact) * n - sums.astype(exact)
            deviations.extend(map(int, (centred * centred).sum(axis=1)))
            whitened.extend(((centred / n).astype(float) @ scaled).tolist())
        return pa.StructArray.from_arrays([pa.array(list(map(str, deviations)), pa.string()).cast(pa.decimal128(38, 0)),
                                           pa.array(whitened, pa.list_(pa.float64()))], names=["deviation", "whitened"])

    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return (usable.select(key, projected("vector").alias("found"))
            .select(key, "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error).alias("identity_error")))
