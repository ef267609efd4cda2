"""Exact integer products of large matrices in float32, by residues modulo several small primes.

Float32 holds whole numbers exactly up to 2**24.  Residues of at most half a prime under 512,
multiplied and summed over 256 components, stay below that, so each prime's product is exact.
Chinese remaindering puts the true scores together from as many primes as their size needs.
"""

from __future__ import annotations

import numpy as np

#: Components summed at once, and the largest prime whose residues allow that.
SLICE = 256
PRIMES = [p for p in range(511, 2, -2) if all(p % q for q in range(3, 23, 2) if q < p)]


def primes_for(bound: float) -> list[int]:
    """The fewest of the largest primes whose product tells apart all whole numbers up to ``bound`` on either side of 0."""
    chosen, product = [], 1
    for p in PRIMES:
        chosen.append(p)
        product *= p
        if product > 2.02 * bound + 2:  # room for rounding, here and in the last digit
            return chosen
    raise ValueError("the scores are too large")


#: Added to a small float32 and taken away again, this rounds it to a whole number.
_ROUND = np.float32(3 << 22)


def _reduce(r: np.ndarray, p: int) -> None:
    """Bring whole numbers below 2**24 to their residues, from -p/2 to p/2, in place."""
    times = r * np.float32(1 / p)
    times += _ROUND
    times -= _ROUND
    times *= np.float32(p)
    r -= times


def length(x: np.ndarray) -> float:
    """The length of the longest row: no score exceeds the product of two lengths."""
    return float(np.sqrt(np.square(x).sum(1).max(initial=0)))


def residues(x: np.ndarray, primes: list[int]) -> np.ndarray:
    """The residues of whole numbers, held as float64: one float32 matrix per prime."""
    out = np.stack([np.fmod(x, p).astype(np.float32) for p in primes])
    for r, p in zip(out, primes):
        _reduce(r, p)
    return out


def scores(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """The inner products of all rows behind ``a`` with all rows behind ``b``, from their residues.

    With one or two primes they come as float32, else as int64, exact in both; like other 64-bit
    integers they wrap around beyond 2**63.
    """
    digits: list[np.ndarray] = []  # mixed radix: score = d0 + d1*p0 + d2*p0*p1 + ...
    for left, right, p in zip(a, b, primes):
        r = left[:, :SLICE] @ right[:, :SLICE].T
        for at in range(SLICE, left.shape[1], SLICE):
            _reduce(r, p)
            r += left[:, at : at + SLICE] @ right[:, at : at + SLICE].T
        base = 1
        for q, digit in zip(primes, digits):
            _reduce(r, p)
            r -= np.float32(base % p) * digit
            base *= q
        _reduce(r, p)
        if base > 1:
            r *= np.float32(pow(base, -1, p))
            _reduce(r, p)
        digits.append(r)
    exact = np.float32 if len(primes) < 3 else np.int64
    out, base = digits[0].astype(exact, copy=False), 1
    for q, digit in zip(primes, digits[1:]):
        base *= q
        out = out + digit.astype(exact, copy=False) * exact((base + (1 << 63)) % (1 << 64) - (1 << 63))
    return out
