"""Normal distribution functions as Spark Columns and as NumPy functions.

Spark SQL has no ``erf`` or normal quantile function, so both are written as
closed-form approximations that whole-stage code generation compiles:

* the CDF by Abramowitz and Stegun (1964), formula 26.2.17 (absolute error
  below 7.5e-8);
* the quantile function by P. J. Acklam's rational approximation (relative
  error below 1.15e-9).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)
# Abramowitz and Stegun 26.2.17: p and b1..b5.
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Acklam's inverse normal coefficients a1..a6, b1..b5, c1..c6, d1..d4 and the
# lower break point.
_ACK_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
          1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_ACK_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
          6.680131188771972e01, -1.328068155288572e01)
_ACK_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
          -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_ACK_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
          3.754408661907416e00)
_ACK_LOW = 0.02425

# One-sided 95% standard normal quantile used by the normal-approximation rule.
Z_95 = 1.6448536


def _horner(x, coefs):
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def normal_pdf(x: Column) -> Column:
    return F.exp(F.lit(-0.5) * x * x) / F.lit(SQRT_2PI)


def normal_cdf(x: Column) -> Column:
    """Φ(x) as a Column (null in, null out)."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * ax)
    poly = t * _horner(t, tuple(F.lit(b) for b in reversed(_AS_B)))
    tail = normal_pdf(ax) * poly
    return F.when(x >= 0, F.lit(1.0) - tail).otherwise(tail)


def normal_ppf(p: Column) -> Column:
    """Φ⁻¹(p) for p in (0, 1) as a Column."""
    lit = F.lit
    a = [lit(v) for v in _ACK_A]
    b = [lit(v) for v in _ACK_B]
    c = [lit(v) for v in _ACK_C]
    d = [lit(v) for v in _ACK_D]
    q_lo = F.sqrt(lit(-2.0) * F.log(p))
    low = _horner(q_lo, c) / (_horner(q_lo, d) * q_lo + lit(1.0))
    q_hi = F.sqrt(lit(-2.0) * F.log(lit(1.0) - p))
    high = -_horner(q_hi, c) / (_horner(q_hi, d) * q_hi + lit(1.0))
    q = p - lit(0.5)
    r = q * q
    central = _horner(r, a) * q / (_horner(r, b) * r + lit(1.0))
    return (
        F.when(p < _ACK_LOW, low)
        .when(p > 1.0 - _ACK_LOW, high)
        .otherwise(central)
    )


# NumPy versions for code that runs inside Arrow batches.

def np_normal_pdf(x):
    return np.exp(-0.5 * np.square(x)) / SQRT_2PI


def np_normal_cdf(x):
    x = np.asarray(x, dtype=float)
    ax = np.abs(x)
    t = 1.0 / (1.0 + _AS_P * ax)
    poly = t * _horner(t, tuple(reversed(_AS_B)))
    tail = np_normal_pdf(ax) * poly
    return np.where(x >= 0, 1.0 - tail, tail)


def normal_tail(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """1 − Φ(|x|) and φ(x) by the formula of :func:`np_normal_cdf` with few temporary arrays."""
    t = np.abs(x)
    t *= _AS_P
    t += 1.0
    np.reciprocal(t, out=t)
    tail = t * _AS_B[-1]
    for b in _AS_B[-2::-1]:
        tail += b
        tail *= t
    density = np.multiply(x, x, out=t)
    density *= -0.5
    np.exp(density, out=density)
    density *= 1 / SQRT_2PI
    tail *= density
    return tail, density


def np_normal_ppf(p):
    """Φ⁻¹ with Acklam's approximation refined by one Halley step on math.erfc."""
    p = np.asarray(p, dtype=float)
    out = np.empty_like(p)
    low = p < _ACK_LOW
    high = p > 1.0 - _ACK_LOW
    mid = ~(low | high)
    q = np.sqrt(-2.0 * np.log(p[low]))
    out[low] = _horner(q, _ACK_C) / (_horner(q, _ACK_D) * q + 1.0)
    q = np.sqrt(-2.0 * np.log1p(-p[high]))
    out[high] = -_horner(q, _ACK_C) / (_horner(q, _ACK_D) * q + 1.0)
    q = p[mid] - 0.5
    r = q * q
    out[mid] = _horner(r, _ACK_A) * q / (_horner(r, _ACK_B) * r + 1.0)
    erfc = np.vectorize(math.erfc, otypes=[float])
    e = 0.5 * erfc(-out / math.sqrt(2.0)) - p
    u = e * SQRT_2PI * np.exp(0.5 * out * out)
    return out - u / (1.0 + 0.5 * out * u)
