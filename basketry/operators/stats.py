"""Distribution functions for test statistics, in plain Python.

Only aggregated statistics (a handful of numbers) reach these functions; the
per-row work that produces them runs on Spark.
"""

from __future__ import annotations

import math

import numpy as np


def normal_two_sided(z: float) -> float:
    """Two-sided tail probability of a standard normal."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    total = term = 1.0 / a
    ap = a
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularised gamma Q)."""
    if math.isinf(statistic):
        return 0.0
    if dof <= 0:
        return float("nan")
    if statistic <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return min(1.0, _gamma_continued_fraction(a, x))


def kolmogorov_sf(lam: float) -> float:
    """Limiting Kolmogorov distribution: P(K > lam)."""
    if lam <= 0:
        return 1.0
    total = 0.0
    for k in range(1, 200):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-18:
            break
    return min(1.0, max(0.0, total))


def ks_two_sample_exact(m: int, n: int, statistic: float) -> float:
    """Exact two-sided p-value P(D >= statistic) of the two-sample
    Kolmogorov-Smirnov test, by counting monotone lattice paths from (0, 0)
    to (m, n) that stay strictly inside the band |i/m - j/n| < statistic.

    Row counts are rescaled as they grow, and the band test is done in
    integers, so ties at the band edge are decided exactly.
    """
    g = math.gcd(m, n)
    lcm = (m // g) * n
    h = int(round(statistic * lcm))
    if h == 0:
        return 1.0
    # |i/m - j/n| < h/lcm  <=>  |i*n - j*m| * lcm < h * m * n
    limit = h * m * n
    j = np.arange(n + 1, dtype=np.int64)
    row = np.zeros(n + 1)
    log_scale = 0.0
    for i in range(m + 1):
        inside = np.abs(i * n - j * m) * lcm < limit
        if i == 0:
            row = np.where(inside, 1.0, 0.0)
            # along the first row a path moves only rightwards: stop at the first exit
            blocked = np.cumsum(~inside) > 0
            row[blocked] = 0.0
        else:
            # enter from the row below, then move right within the band
            cells = np.where(inside, row, 0.0)
            new = np.zeros(n + 1)
            # the band is one contiguous interval of j for a fixed i
            idx = np.nonzero(inside)[0]
            if idx.size:
                lo, hi = idx[0], idx[-1]
                new[lo : hi + 1] = np.cumsum(cells[lo : hi + 1])
            row = new
        top = row.max()
        if top <= 0:
            return 1.0
        row = row / top
        log_scale += math.log(top)
    log_inside = math.log(row[n]) + log_scale if row[n] > 0 else -math.inf
    log_total = math.lgamma(m + n + 1) - math.lgamma(m + 1) - math.lgamma(n + 1)
    return float(min(1.0, max(0.0, 1.0 - math.exp(log_inside - log_total))))


def ks_two_sample_p(m: int, n: int, statistic: float, exact_limit: int = 10_000) -> float:
    """Two-sided p-value: exact when neither sample exceeds ``exact_limit``
    values, otherwise the asymptotic Kolmogorov distribution."""
    if m == 0 or n == 0:
        return float("nan")
    if max(m, n) <= exact_limit:
        return ks_two_sample_exact(m, n, statistic)
    en = m * n / (m + n)
    return kolmogorov_sf(math.sqrt(en) * statistic)
