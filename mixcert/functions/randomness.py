"""Keyed, partition-independent random numbers.

``rand()`` and ``randn()`` depend on how rows are partitioned, so a re-run on a
different cluster shape would give different splits and draws.  Here every
random number is a pure function of ``(seed, purpose, key...)``: a 64-bit
xxhash of the tuple, turned into a uniform in (0, 1) and, by Box–Muller, into
standard normals.  Re-running a job, or re-running a lost task, gives the same
numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def keyed_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """64-bit hash of (seed, purpose, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def keyed_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """Uniform in the open interval (0, 1), from the top 53 bits of the keyed hash."""
    bits = F.shiftrightunsigned(keyed_hash(seed, purpose, *keys), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def keyed_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """Standard normal by Box–Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, purpose + "/u1", *keys)
    u2 = keyed_uniform(seed, purpose + "/u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# XXH64's primes.
_P1, _P2, _P3, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def normal_seeds(seed: int, purpose: str, *keys: Column) -> tuple[Column, Column]:
    """What :func:`np_keyed_normals` needs of every key but the last one."""
    return keyed_hash(seed, purpose + "/u1", *keys), keyed_hash(seed, purpose + "/u2", *keys)


def _np_uniforms(seeds: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of several keys takes each one with the hash so far as its seed; this adds the last key, an integer."""
    h = (seeds.astype(np.uint64) + (_P5 + np.uint64(4)))[:, None] ^ (last.astype(np.uint64) * _P1)
    h = (h << 23 | h >> 41) * _P2 + _P3
    for shift, prime in ((33, _P2), (29, _P3)):
        h ^= h >> shift
        h *= prime
    h ^= h >> 32
    h >>= 11
    return (h + 0.5) / _TWO_53


def np_keyed_normals(first: np.ndarray, second: np.ndarray, n: int) -> np.ndarray:
    """:func:`keyed_normal` for the last keys 0 to n − 1, one row for each pair of :func:`normal_seeds`."""
    last = np.arange(n)
    return np.sqrt(-2.0 * np.log(_np_uniforms(first, last))) * np.cos(2.0 * math.pi * _np_uniforms(second, last))
