"""The characteristic polynomial of an integer matrix, exactly, and its real roots.

The polynomial is computed modulo many primes, each by reduction to Hessenberg
form, and put together by the Chinese remainder theorem.  All roots of a
symmetric matrix's polynomial are real, so its coefficients' changes of sign
count the roots beyond any point exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of working matrices that a task holds at once.
MATRIX_BYTES = 32 << 20


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes in falling order; ``limit`` is at most 2^31."""
    for n in range(limit - 1 - limit % 2, 10, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These four bases tell primes from other numbers up to 3,215,031,751.
        if all(pow(b, odd, n) == 1 or any(pow(b, odd << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7)):
            yield n


def residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """det(xI - matrix) modulo each prime: coefficients from the constant one up, shape (primes, size + 1)."""
    size, every = len(matrix), np.arange(len(primes))
    q = np.array(primes, np.int64)[:, None]
    p = q[:, None]
    h = np.stack([(matrix % prime).astype(np.int64) for prime in primes])
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[every, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[every, pivot]
        h[every, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[every, :, pivot]
        inverse = np.array([pow(v, -1, m) if v else 0 for v, m in zip(h[:, k + 1, k].tolist(), primes)])
        times = h[:, k + 2:, k] * inverse[:, None] % q
        h[:, k + 2:] = (h[:, k + 2:] - times[:, :, None] * h[:, k + 1, None]) % p
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * times[:, None] % p).sum(axis=2)) % q
    # The polynomials of the leading blocks, each from the smaller ones.
    blocks = np.zeros((len(primes), size + 1, size + 1), np.int64)
    blocks[:, 0, 0] = 1
    for k in range(size):
        path, factors = np.ones(len(primes), np.int64), np.zeros((len(primes), k + 1), np.int64)
        for i in range(k, -1, -1):
            factors[:, i] = h[:, i, k] * path % q[:, 0]
            path = path * h[:, i, i - 1] % q[:, 0]
        blocks[:, k + 1, 1:] = blocks[:, k, :-1]
        blocks[:, k + 1] = (blocks[:, k + 1] - (factors[:, :, None] * blocks[:, :k + 1] % p).sum(axis=1)) % q
    return blocks[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(xI - matrix), the constant one first.

    ``matrix`` holds Python integers and is symmetric with no negative
    eigenvalue, which bounds the coefficients.  The primes are shared out over
    the executors; what comes back is a number for each prime and coefficient.
    """
    size = len(matrix)
    # A mean never exceeds the mean of powers: no coefficient is beyond (1 + trace / size) ^ size.
    bits = size * (int(np.trace(matrix)) // max(1, size) + 2).bit_length() + 2
    source, primes = primes_below(1 << 31), []
    while len(primes) * 30 < bits:
        primes.append(next(source))
    together = max(1, MATRIX_BYTES // (32 * (size + 1) ** 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["prime"].to_pylist()
            for k in range(0, len(own), together):
                part = own[k:k + together]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(residues(matrix, part).tolist(), pa.list_(pa.int64()))],
                                                 ["prime", "values"])

    rows = (spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(-(-len(primes) // together))
            .mapInArrow(run, "prime bigint, values array<bigint>").collect())
    product = 1
    for prime, _ in rows:
        product *= prime
    shares = [(product // prime) * pow(product // prime, -1, prime) for prime, _ in rows]
    found = [sum(share * row["values"][k] for share, row in zip(shares, rows)) % product for k in range(size + 1)]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, each as often as it occurs; all roots must be real."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += moved[k - 1] * point
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, fraction_bits: int = 96, exact_bits: int = 80) -> list[tuple[int, int]]:
    """(root * 2^fraction_bits, times it occurs): the largest positive roots, ``count`` in all if there are so many.

    Roots are told apart down to ``exact_bits`` bits after their first; closer
    ones count as one that occurs more often.
    """
    size = len(polynomial) - 1
    scaled = [c << fraction_bits * (size - k) for k, c in enumerate(polynomial)]
    top = 1 - scaled[-2]                                # the roots' sum is the largest that one can be
    found: list[tuple[int, int]] = []
    spans = [(0, top, roots_above(scaled, 0), 0)]       # two points, and the roots above each
    while spans and sum(times for _, times in found) < count:
        low, high, above_low, above_high = spans.pop()
        if above_low == above_high:
            continue
        if high - low <= max(1, low >> exact_bits):
            found.append((high, above_low - above_high))
            continue
        middle = (low + high) // 2
        if above_low - above_high > 1:
            above = roots_above(scaled, middle)
        else:                                           # for a lone root, the sign tells its side
            value = 0
            for c in reversed(scaled):
                value = value * middle + c
            above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
        spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found
