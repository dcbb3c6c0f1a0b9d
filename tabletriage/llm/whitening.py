"""Whitening embeddings with principal components found by exact arithmetic.

Vectors are rounded to whole numbers, so their scatter matrix is one of integers and holds no
rounding error, whatever the order in which Spark adds it up. The components follow from it:

1. **Polynomial.** The matrix is brought to Hessenberg form modulo many primes, which gives
   its characteristic polynomial modulo each; Chinese remaindering joins them to the exact one.
2. **Roots.** All roots are real. The sign changes in the coefficients of the polynomial
   moved by t thus count the roots above t exactly, and halving intervals isolates each root to
   as many digits as wanted, however close its neighbours are.
3. **Components.** Inverse iteration finds the null space of the matrix less the root, in
   decimal arithmetic with more digits than the root has.

Primes and roots are shared out as Spark tasks. What reaches the driver depends on the number
of dimensions only; the work there grows with its fourth power, which suits some hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.storage import stored

COMPONENTS = 16
#: Steps into which a unit is cut before rounding down.
STEPS = 64
#: Rounded entries beyond this count as it, so that sums of products fit in a decimal of 38 digits.
LARGEST = 1 << 40
#: Bits of a root, and decimal digits with which its component is computed.
ROOT_BITS, DIGITS = 110, 80


def rounded(vector: str) -> Column:
    """``vector`` in whole steps, as longs; null if it or one of its entries is null, infinite or not a number."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) < F.lit(math.inf), F.lit(False)))  # NaN is above infinity
    bound = F.lit(float(LARGEST))
    return F.when(sound, F.transform(entries, lambda c: F.floor(F.greatest(-bound, F.least(bound, c * STEPS)))))


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists of ``column``, all of one length, as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact matrix product of integers, as Python integers where 64 bits might not do."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[-1]
    if most < 1 << 53:  # floating-point numbers are exact up to here, and fast
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left.astype(object) @ right.astype(object)


def _products(points: DataFrame, dims: int) -> np.ndarray:
    """Sum over ``points`` of the outer product of (1, x) with itself: the count, the sums and the sums of products."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), dtype=object)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                x = np.column_stack([np.ones(len(x), dtype=np.int64), x])
                total += _product(x.T, x).astype(object)
        row, column = np.triu_indices(dims + 1)
        yield pa.record_batch([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(
            [Decimal(int(value)) for value in total[row, column]], pa.decimal128(38, 0))], names=["row", "column", "total"])

    found = np.zeros((dims + 1, dims + 1), dtype=object)
    totals = points.select("x").mapInArrow(add_up, "row int, column int, total decimal(38,0)").groupBy("row", "column").agg(
        F.sum("total").alias("total"))
    for row, column, total in totals.collect():
        found[row, column] = found[column, row] = int(total)
    return found


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2^31, tested by the method of Miller and Rabin."""
    found, n = [], 1 << 31
    while len(found) < count:
        n -= 1
        odd = (n - 1) // ((n - 1) & (1 - n))
        powers = [[pow(base, odd << k, n) for k in range(((n - 1) // odd).bit_length() - 1)] for base in (2, 3, 5, 7)] if n % 2 else []
        if powers and all(tries[0] == 1 or n - 1 in tries for tries in powers):
            found.append(n)
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial of an integer ``matrix`` modulo ``prime``, constant first."""
    a = (matrix % prime).astype(np.int64)
    dims = len(a)
    for k in range(1, dims - 1):
        below = np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        swap, back = [k, k + below[0]], [k + below[0], k]
        a[swap] = a[back]
        a[:, swap] = a[:, back]
        factors = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, prime) % prime
        a[k + 1:] = (a[k + 1:] - factors[:, None] * a[k] % prime) % prime
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    # Row k holds the polynomial of the first k rows and columns.
    found = np.zeros((dims + 1, dims + 1), dtype=np.int64)
    found[0, 0] = 1
    for k in range(dims):
        weights, product = np.zeros(k + 1, dtype=np.int64), 1
        for row in range(k, -1, -1):
            weights[row] = int(a[row, k]) * product % prime
            product = product * int(a[row, row - 1]) % prime
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % prime).sum(axis=0)) % prime
    return found[dims]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a symmetric integer ``matrix`` without negative roots, constant first."""
    dims = len(matrix)
    # By the inequality of means, no coefficient exceeds (1 + trace / dims) ** dims.
    bits = dims * (int(np.trace(matrix)) // dims + 2).bit_length() + 2
    moduli = primes(-(-bits // 30))

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch["prime"].to_pylist():
                yield pa.record_batch([[prime], [polynomial_modulo(matrix, prime).tolist()]], names=["prime", "residues"])

    product, total = math.prod(moduli), np.zeros(dims + 1, dtype=object)
    rows = spark.createDataFrame([(prime,) for prime in moduli], "prime long")
    for prime, residues in rows.mapInArrow(reduce, "prime long, residues array<long>").collect():
        rest = product // prime
        total += np.array(residues, dtype=object) * (rest * pow(rest, -1, prime))
    return [int(c) - product * (2 * int(c) > product) for c in total % product]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots of a ``polynomial`` with only real roots exceed ``bound``, repeated ones counted each time."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):  # moves the polynomial by ``bound``, by repeated division
        for k in range(1, end):
            moved[k] += bound * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def root(polynomial: list[int], rank: int) -> Decimal:
    """The ``rank``-th largest root (from 1) of a ``polynomial`` with only real roots, which has to be positive."""
    high = -polynomial[-2]  # the sum of all roots
    low, scale = 0, 0
    while high - low > 1 or high.bit_length() < ROOT_BITS:
        if high - low <= 1:  # isolated to whole numbers: go on with finer ones
            finer = ROOT_BITS - high.bit_length()
            low, high, scale = low << finer, high << finer, scale + finer
            polynomial = [c << finer * (len(polynomial) - 1 - k) for k, c in enumerate(polynomial)]
        middle = (low + high) // 2
        if roots_above(polynomial, middle) >= rank:
            low = middle
        else:
            high = middle
    with localcontext(prec=DIGITS):
        return Decimal(high) / (1 << scale)


def null_vector(matrix: np.ndarray, value: Decimal, seed: int) -> np.ndarray:
    """A unit vector that ``matrix`` stretches by its root ``value``, by inverse iteration from a start that ``seed`` picks."""
    dims = len(matrix)
    with localcontext(prec=DIGITS):
        shifted = np.array([[Decimal(int(x)) for x in row] for row in matrix], dtype=object)
        shifted[np.diag_indices(dims)] -= value
        tiny = value.scaleb(-DIGITS // 2)
        found = np.array([Decimal(int(x)) for x in np.random.default_rng(seed).integers(1, 1000, dims)], dtype=object)
        for _ in range(2):
            a = np.column_stack([shifted, found])
            for k in range(dims):
                best = k + int(np.argmax(np.abs(a[k:, k])))
                a[[k, best]] = a[[best, k]]
                a[k, k] = a[k, k] or tiny
                a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
            for k in range(dims - 1, -1, -1):
                a[k, dims] = (a[k, dims] - (a[k, k + 1:dims] * a[k + 1:, dims]).sum()) / a[k, k]
            found = a[:, dims] / max(np.abs(a[:, dims]))
    found = found.astype(float)
    return found / np.linalg.norm(found)


@dataclass
class Whitening:
    """What whitens a vector of whole steps: the fitted count and sums, components as rows, and their variances."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def of(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, on each component and over its standard deviation."""
        mean = (self.sums / self.count).astype(float)
        return (x - mean) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row of ``x``, the squared length of count * x - sums, exactly."""
        squares = [int(_product(row, row)) for row in x]
        along = _product(x, np.array([int(s) for s in self.sums], dtype=object)).tolist()
        length = sum(int(s) ** 2 for s in self.sums)
        return [self.count**2 * square - 2 * self.count * int(a) + length for square, a in zip(squares, along, strict=True)]


def fit_components(spark: SparkSession, products: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """The first ``components`` principal components, by the sums that ``_products`` gives; fewer if variances are zero."""
    count, sums = int(products[0, 0]), products[0, 1:]
    scatter = count * products[1:, 1:] - np.outer(sums, sums)  # count squared times the covariance
    polynomial = characteristic_polynomial(spark, scatter)
    ranks = range(1, min(components, roots_above(polynomial, 0)) + 1)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank in batch["rank"].to_pylist():
                value = root(polynomial, rank)
                yield pa.record_batch([[rank], [str(value)], [null_vector(scatter, value, rank).tolist()]],
                                      names=["rank", "value", "component"])

    solved = spark.createDataFrame([(rank,) for rank in ranks], "rank long").mapInArrow(
        solve, "rank long, value string, component array<double>").orderBy("rank").collect() if ranks else []
    found = np.array([row.component for row in solved]).reshape(len(solved), -1)
    for k in range(1, len(found)):  # components of one repeated root come out at any angle
        for other in found[:k]:
            found[k] -= (found[k] @ other) * other
        found[k] /= np.linalg.norm(found[k])
    variances = np.array([float(Decimal(row.value) / count**2) for row in solved])
    return Whitening(count, sums, found, variances, float(Decimal(int(np.trace(scatter))) / count**2))


def _identity_error(points: DataFrame, whitening: Whitening) -> float:
    """The largest entry of the covariance of the whitened ``points`` less the identity."""
    size = len(whitening.variances)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                found = whitening.of(_matrix(batch["x"]))
                total += found.T @ found
        yield pa.record_batch([np.arange(size * size), total.reshape(-1)], names=["entry", "total"])

    totals = points.select("x").mapInArrow(add_up, "entry long, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    covariance = np.zeros(size * size)
    for entry, total in totals.collect():
        covariance[entry] = total / whitening.count
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max())


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    The components are fitted to the distinct rounded vectors, ``n`` in number. ``deviation`` is the
    squared distance from their mean times n squared, ``explained`` a component's share of their
    variance, and ``identity_error`` the largest error of the whitened vectors' covariance.
    Rows whose vector is null or has null or non-finite entries are left out, and so are vectors
    that aren't of the most frequent length. Repeated rows and rows without a vec_id get their rows
    each. Components without variance aren't returned, so an empty table, or one of equal vectors, gives
    an empty result. Further columns aren't read.
    """
    spark = vectors.sparkSession
    points = vectors.select("vec_id", rounded(vector).alias("x")).where("x is not null")
    lengths = points.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    dims = lengths.dims if lengths else 0
    points = points.where(F.size("x") == dims)
    distinct = stored(points.select("x").distinct(), "distinct_vectors")
    products = _products(distinct, dims) if dims else np.zeros((1, 1), dtype=object)
    flat = not dims or not any(products[0, 0] * products[k, k] - products[0, k]**2 for k in range(1, dims + 1))
    if flat:
        whitened, error, shares, count = spark.createDataFrame([], schema), 0.0, [0.0], 0
    else:
        whitening = fit_components(spark, products, components)
        error, count = _identity_error(distinct, whitening), whitening.count
        shares = (whitening.variances / whitening.trace).tolist()

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch["x"])
                    yield pa.record_batch([
                        batch["vec_id"], pa.array(map(Decimal, whitening.deviations(x)), pa.decimal128(38, 0)),
                        pa.array(list(whitening.of(x)), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

        whitened = points.select(F.col("vec_id").cast("long"), "x").mapInArrow(apply, schema)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their first 16 whitened components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
