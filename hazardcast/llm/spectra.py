"""Greatest eigenvalues and eigenvectors of an integer covariance matrix, exactly.

The characteristic polynomial is found modulo many primes, each from a
Hessenberg form of its own, and put together by Chinese remainders.  Its roots
are real and not negative, so the signs of its shifted coefficients tell how
many of them lie above a number; halving intervals isolates each root to any
precision.  Inverse iteration then finds the null space below each root.
"""

import math
import random
from collections.abc import Iterable

import numpy as np

#: Binary places of eigenvalues and of the elimination.
PLACES = 128


def primes(product: int) -> list[int]:
    """Primes below 2^31, from the greatest down, until their product exceeds ``product``."""
    odd = np.arange(3, 46342, 2)
    small = odd[[all(n % q for q in range(3, math.isqrt(n) + 1, 2)) for n in odd.tolist()]]
    found, n = [], 2**31 - 1
    while product >= 0:
        if (n % small).all():
            found.append(n)
            product = product // n if product >= n else -1
        n -= 2
    return found


def bound(matrix: np.ndarray) -> int:
    """No coefficient of the characteristic polynomial of this matrix, which has
    no negative eigenvalues, is greater: they add up to at most (1 + mean)^d."""
    return (2 + int(matrix.trace()) // len(matrix)) ** len(matrix)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo the prime ``p``, constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if len(below):
            swap = [k + 1 + below[0], k + 1]
            h[swap[::-1]] = h[swap]
            h[:, swap[::-1]] = h[:, swap]
            factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
            h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
            h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the first k rows and columns; each follows from those before.
    found = np.zeros((d + 1, d + 2), np.int64)
    found[0, 0] = 1
    links = np.zeros(d, np.int64)
    for k in range(d):
        links[:k] = links[:k] * h[k, k - 1] % p
        links[k] = 1
        weights = links[:k + 1] * h[:k + 1, k] % p
        below = (weights[:, None] * found[:k + 1] % p).sum(axis=0)
        found[k + 1] = (np.roll(found[k], 1) - below) % p
    return found[d, :d + 1]


def combined(residues: Iterable[tuple[int, list[int]]]) -> list[int]:
    """The integers nearest to zero that leave these residues modulo these primes."""
    residues = list(residues)
    product = math.prod(p for p, _ in residues)
    units = [(rest := product // p) * pow(rest, -1, p) for p, _ in residues]
    sums = (sum(u * r for u, r in zip(units, column, strict=True)) % product
            for column in zip(*(r for _, r in residues), strict=True))
    return [s - product if 2 * s > product else s for s in sums]


def greatest_roots(polynomial: list[int], most: int) -> list[int]:
    """The greatest positive roots times 2^PLACES, rounded up, with repeats; all roots must be real and none negative."""
    d = len(polynomial) - 1
    scaled = [c << PLACES * (d - k) for k, c in enumerate(polynomial)]

    def above(x: int) -> int:
        """Number of roots above ``x``: changes of sign of the coefficients around it."""
        shifted = np.array([c * x**k for k, c in enumerate(scaled)][::-1] if x else scaled[::-1], object)
        for end in range(d + 1, 1, -1) if x else ():
            shifted[:end] = np.add.accumulate(shifted[:end])
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    # The counts found for one root also narrow the intervals of the next ones.
    counts = {0: above(0), -scaled[d - 1] + 1: 0}
    roots = []
    for k in range(min(most, counts[0])):
        low = max(x for x, n in counts.items() if n > k)
        high = min(x for x, n in counts.items() if n <= k)
        while high - low > 1:
            middle = (low + high) // 2
            if counts.get(low, k + 1) - counts.get(high, k) > 1:
                more = counts[middle] = above(middle)
            else:  # one root is left between them: the sign tells on which side of it the middle lies
                more = k + 1 if value(middle) * (-1) ** (k + 1) > 0 else k
            low, high = (middle, high) if more > k else (low, middle)
        roots.append(high)
    return roots


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a linear system by elimination; all numbers are integers that stand for 2^-PLACES of them."""
    rows, d = np.column_stack([matrix, right]), len(matrix)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1  # the matrix is singular to the last place, as it should be
        factors = (rows[k + 1:, k] << PLACES) // rows[k, k]
        rows[k + 1:, k:] -= factors[:, None] * rows[k, k:] >> PLACES
    found = np.zeros(d, object)
    for k in reversed(range(d)):
        found[k] = ((rows[k, d] << PLACES) - (rows[k, k + 1:d] * found[k + 1:]).sum()) // rows[k, k]
    return found


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors as rows, for eigenvalues times 2^PLACES.  Those of equal eigenvalues are at right angles too."""
    one, draw = 1 << PLACES, random.Random(0)
    found: list[np.ndarray] = []
    for root in roots:
        shifted = matrix * one - np.diag(np.array([root] * len(matrix), object))
        vector = np.array([draw.randrange(-one, one) for _ in matrix], object)
        for _ in range(2):
            vector = solve(shifted, vector)
            for other in found:
                vector = vector - ((vector * other).sum() * other >> 2 * PLACES)
            vector = (vector << PLACES) // math.isqrt(int((vector * vector).sum()))
        found.append(vector)
    return np.array([[x / one for x in vector] for vector in found]).reshape(len(found), len(matrix))
