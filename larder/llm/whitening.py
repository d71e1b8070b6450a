"""Whitening of embeddings with components taken from an exact characteristic polynomial.

Entries become integers, so the vectors' scatter matrix is exact.  Its characteristic polynomial is
worked out modulo many primes, each by a reduction to Hessenberg form, and put together by the
Chinese remainder theorem (Cohen, "A Course in Computational Algebraic Number Theory", 2.2).  All its
roots are real, so sign changes of the shifted polynomial count the roots above any point, which
parts them; bisection then narrows each down.  A component spans the null space that its root leaves,
found by inverse iteration in long decimals.

Spark sums the scatter matrix and shares out the primes and the null spaces.  What the driver holds
depends on the number of dimensions alone.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.tables import load

#: An entry c becomes floor(SCALE * c).
SCALE = 64
#: Binary places to which roots are found, and decimal digits beyond the roots' own for null spaces.
PLACES, DIGITS = 64, 50
#: Integers whose sums of products stay below this are exact as doubles.
EXACT = 2**53


def _integers(batches: Iterator[pa.RecordBatch], width: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as rows of integers, filled up with zeros to the same length."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            y = np.zeros((batch.num_rows, max(width, int(lengths.max()))), np.int64)
            y[np.arange(y.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
            yield batch, y


def products(y: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns, as Python integers."""
    largest = int(np.abs(y).max(initial=1))
    rows = EXACT // largest**2
    if not rows:
        return y.T.astype(object) @ y.astype(object)
    parts = (y[i:i + rows].astype(float) for i in range(0, len(y), rows))
    return sum(((p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((y.shape[1],) * 2, object))


def _sum_products(batches):
    """(i, j, value) of the sums of products; place 0 stands for a one beside each vector."""
    total = np.zeros((0, 0), object)
    for _, y in _integers(batches):
        found = products(np.column_stack([np.ones(len(y), np.int64), y]))
        if len(found) > len(total):
            total, found = found, total
        total[:len(found), :len(found)] += found
    i, j = np.triu_indices(len(total))
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                      pa.array([decimal.Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "value"])


def primes(count: int) -> list[int]:
    """The largest ``count`` primes below 2**31, by Miller's test with bases that suffice there."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all(pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 3, 5, 7))

    found, n = [], 2**31 - 1
    while len(found) < count:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p``, the highest power first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        pivot = k + int(np.argmax(h[k:, k - 1] != 0))
        if h[pivot, k - 1]:
            h[[k, pivot]] = h[[pivot, k]]
            h[:, [k, pivot]] = h[:, [pivot, k]]
            times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
            h[k + 1:] = (h[k + 1:] - times[:, None] * h[k] % p) % p
            h[:, k] = (h[:, k] + (h[:, k + 1:] * times % p).sum(axis=1)) % p
    # Row k: the polynomial of the leading k by k block, the constant first.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        below, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = below * int(h[i, k]) % p
            below = below * int(h[i, i - 1]) % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[size, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), the highest power first, for a matrix without negative eigenvalues."""
    trace, size = int(np.trace(matrix)), len(matrix)
    moduli = primes(int(size * log2(trace + 1) / 30.9) + 2)  # coefficients are at most (trace + 1) ** size
    shared = spark.sparkContext.broadcast(matrix)

    def run(batches):
        for batch in batches:
            found = [polynomial_modulo(shared.value, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "rest"])

    rests = spark.createDataFrame([(p,) for p in moduli], "p long").mapInArrow(run, "p long, rest array<long>").collect()
    product, coefficients = 1, [0] * (size + 1)
    for p, rest in rests:
        inverse = pow(product, -1, p)
        coefficients = [c + product * ((r - c) * inverse % p) for c, r in zip(coefficients, rest, strict=True)]
        product *= p
    return [c - product if c > product // 2 else c for c in coefficients]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, for a polynomial that has real roots only (Descartes' rule)."""
    rest, signs = polynomial, []
    while rest:
        *rest, value = accumulate(rest, lambda total, c: total * at + c)
        if value:
            signs.append(value > 0)
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int, limit: int) -> list[int]:
    """The ``count`` largest roots, each rounded up, of a polynomial with real roots in (0, limit]."""
    def positive(at: int) -> int:
        *_, value = accumulate(polynomial, lambda total, c: total * at + c)
        return (value > 0) - (value < 0)

    found: list[int] = []
    parts = [(0, limit, roots_above(polynomial, 0), 0)]
    while parts and len(found) < count:
        low, high, above_low, above_high = parts.pop()
        if above_low - above_high == 1:
            side = positive(high)
            while side and high - low > 1:
                middle = (low + high) // 2
                if positive(middle) in (side, 0):
                    high = middle
                else:
                    low = middle
        if above_low - above_high == 1 or high - low == 1:
            found += [high] * (above_low - above_high)
        elif above_low > above_high:
            middle = (low + high) // 2
            above = roots_above(polynomial, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def null_space(matrix: np.ndarray, root: Fraction, dimensions: int) -> np.ndarray:
    """Unit vectors, as rows, that ``matrix`` stretches by ``root``; orthogonal to each other."""
    size = len(matrix)
    with decimal.localcontext() as context:
        context.prec = DIGITS + len(str(int(root))) + PLACES // 3
        number = np.vectorize(decimal.Decimal, otypes=[object])
        base = number(matrix)
        base[np.diag_indices(size)] -= decimal.Decimal(root.numerator) / root.denominator
        vectors = number(np.random.default_rng(size).integers(1, 1000, (size, dimensions)).astype(object))
        for _ in range(3):
            both = np.column_stack([base, vectors])
            for i in range(size):
                pivot = i + int(np.argmax(np.abs(both[i:, i])))
                both[[i, pivot]] = both[[pivot, i]]
                both[i, i] = both[i, i] or decimal.Decimal(10) ** -DIGITS
                both[i + 1:, i:] -= np.outer(both[i + 1:, i] / both[i, i], both[i, i:])
            vectors = both[:, size:]
            for i in range(size - 1, -1, -1):
                vectors[i] = (vectors[i] - both[i, i + 1:size] @ vectors[i + 1:]) / both[i, i]
            for k in range(dimensions):
                for _ in range(2):
                    vectors[:, k] -= vectors[:, :k] @ (vectors[:, :k].T @ vectors[:, k])
                    vectors[:, k] /= (vectors[:, k] @ vectors[:, k]).sqrt()
        return vectors.T.astype(float)


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[Fraction], np.ndarray]:
    """The largest eigenvalues above 0 of an integer scatter matrix, at most ``count``, and their unit vectors as rows."""
    polynomial = characteristic_polynomial(spark, matrix)
    while polynomial[-1] == 0:  # roots at 0
        polynomial.pop()
    places = [c << PLACES * i for i, c in enumerate(polynomial)]  # the same roots, times 2 ** PLACES
    found = largest_roots(places, min(count, len(polynomial) - 1), int(np.trace(matrix)) << PLACES)
    equal = [(str(root), found.count(root)) for root in dict.fromkeys(found)]
    shared = spark.sparkContext.broadcast(matrix)

    def run(batches):
        for batch in batches:
            for root, n in zip(batch.column("root").to_pylist(), batch.column("n").to_pylist(), strict=True):
                vectors = null_space(shared.value, Fraction(int(root), 2**PLACES), n)
                yield pa.RecordBatch.from_arrays([pa.array([root] * n), pa.array(vectors.tolist(), pa.list_(pa.float64()))], ["root", "vector"])

    rows = (spark.createDataFrame(equal, "root string, n int").repartition(max(1, len(equal)))
            .mapInArrow(run, "root string, vector array<double>").collect())
    rows.sort(key=lambda r: -int(r["root"]))
    return [Fraction(int(r["root"]), 2**PLACES) for r in rows], np.array([r["vector"] for r in rows]).reshape(len(rows), len(matrix))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 32) -> DataFrame:
    """Each vector along the ``count`` components of greatest variance, every one scaled to variance 1.

    One row per vector and ``component`` (1 has the greatest variance).  Entries count in steps of
    1/64.  ``n`` is the number of vectors, ``deviation`` the exact squared distance from their mean in
    steps, times n squared (null beyond the range of a long), ``whitened`` the value along the
    component, and ``explained`` the component's share of all variance.  ``identity_error`` is the
    largest difference between the whitened values' covariance and the identity matrix.

    Vectors that are null or hold a null, infinite or NaN entry are left out.  Shorter vectors count
    as ending in zeros.  Directions without variance are no components, so an empty table, a single
    vector or equal vectors give no rows.  Repeated rows count repeatedly; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    result = f"{id_col} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"
    sums = rows.mapInArrow(_sum_products, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max((r["j"] for r in sums), default=0)
    table = np.zeros((size + 1, size + 1), object)
    for i, j, value in sums:
        table[i, j] = table[j, i] = int(value)
    n, total = table[0, 0] if sums else 0, table[0, 1:]
    scatter = n * table[1:, 1:] - np.outer(total, total)  # n squared times the covariance
    if not np.trace(scatter):
        return spark.createDataFrame([], result + ", identity_error double")
    roots, components = principal_components(spark, scatter, count)
    variance = np.array([float(r / n**2) for r in roots])
    explained = np.array([float(r / int(np.trace(scatter))) for r in roots])
    shared = spark.sparkContext.broadcast((int(n), total.astype(np.int64), (components / np.sqrt(variance)[:, None]).T, explained))

    def along(batches):
        n, total, scaled, _ = shared.value
        for batch, y in _integers(batches, len(total)):
            away = n * y - total
            yield batch, away, away / n @ scaled

    def covariance(batches):
        sums = np.zeros((len(roots) + 1,) * 2)
        for _, _, w in along(batches):
            w = np.column_stack([np.ones(len(w)), w])
            sums += w.T @ w
        i, j = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(sums.ravel())], ["i", "j", "value"])

    def run(batches):
        n, _, _, explained = shared.value
        k = len(explained)
        for batch, away, w in along(batches):
            fits = (away.astype(float)**2).sum(axis=1) < 2**62
            deviation = pa.array((away**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(w)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(w))), pa.array(np.full(len(w) * k, n)),
                deviation.take(each), pa.array(w.ravel()), pa.array(np.tile(explained, len(w)))],
                [id_col, "component", "n", "deviation", "whitened", "explained"])

    found = np.zeros((len(roots) + 1,) * 2)
    for i, j, value in rows.mapInArrow(covariance, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        found[i, j] = value / n
    error = np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(roots))).max()
    return rows.mapInArrow(run, result).withColumn("identity_error", F.lit(float(error)))


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 first whitened components of all ``embeddings``."""
    return whiten(load(spark, tables_dir, "embeddings"))
