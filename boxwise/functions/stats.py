"""Statistical column expressions that stay inside Spark's code generation.

Spark has no ``erf``, so the two-sided normal tail is evaluated with two
classic expansions folded by the higher-order ``aggregate`` function:

* |z| < 3: Marsaglia's series, 1 - Phi(a) = 1/2 - phi(a) (a + a^3/3 + a^5/(3*5) + ...),
  nested as t <- 1 + t * a^2 / (2k + 1) for k = 60 .. 1;
* |z| >= 3: the continued fraction of Abramowitz and Stegun 26.2.14,
  1 - Phi(a) = phi(a) / (a + 1/(a + 2/(a + 3/(a + ...)))), folded from k = 60.

Both agree with ``math.erfc`` to about 1e-13 relative error for |z| <= 30.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

TERMS = 60
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_density(a: Column) -> Column:
    return F.lit(_INV_SQRT_2PI) * F.exp(-(a * a) / 2.0)


def two_sided_normal_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)); NULL for NULL z."""
    a = F.abs(z.cast("double"))
    ks = F.sequence(F.lit(TERMS), F.lit(1), F.lit(-1))
    series = F.aggregate(ks, F.lit(1.0),
                         lambda t, k: 1.0 + t * a * a / (k * 2 + 1))
    fraction = F.aggregate(ks, a, lambda t, k: a + k / t)
    small = 1.0 - normal_density(a) * a * series * 2.0
    large = normal_density(a) * 2.0 / fraction
    return F.when(z.isNull(), F.lit(None).cast("double")) \
        .when(a < 3.0, small).otherwise(large)


def chi_square_p(x: Column, degrees: Column) -> Column:
    """Upper tail of the chi-square distribution; NULL for NULL ``x`` or no degrees of freedom.

    With h = x / 2 the tail is exp(-h) for 2 degrees and the two-sided normal
    tail of sqrt(x) for 1; every 2 further degrees add h^a exp(-h) / Gamma(a + 1),
    where a is half the degrees before them.  The terms are carried as logarithms.
    """
    h = x / 2.0
    even = degrees % 2 == 0
    start = F.when(even, F.lit(1.0)).otherwise(F.lit(0.5))
    first = F.when(even, F.exp(-h)).otherwise(two_sided_normal_p(F.sqrt(x)))
    log_gamma = F.when(even, F.lit(0.0)).otherwise(F.lit(math.lgamma(1.5)))
    steps = F.floor((degrees - 1) / 2).cast("int")
    added = F.aggregate(
        F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")),
        F.struct(first.alias("tail"), (start * F.log(h) - h - log_gamma).alias("log_term")),
        lambda acc, j: F.struct((acc["tail"] + F.exp(acc["log_term"])).alias("tail"),
                                (acc["log_term"] + F.log(h / (start + j))).alias("log_term")))
    return F.when(x.isNull() | (degrees < 1), F.lit(None).cast("double")) \
        .when(x <= 0, F.lit(1.0)).otherwise(F.least(added["tail"], F.lit(1.0)))


def _log_factorial_rest(n: Column) -> Column:
    """What Stirling's formula leaves of log(n!): log(n!) - log(sqrt(2 pi n) (n/e)^n), for n of 1 or more."""
    exact = F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))
    short = exact - (n + 0.5) * F.log(n) + n - 0.5 * math.log(2.0 * math.pi)
    far = (1.0 / 12 - (1.0 / 360 - (1.0 / 1260 - 1.0 / 1680 / (n * n)) / (n * n)) / (n * n)) / n
    return F.when(n <= 20, short).otherwise(far)


def _surprise(seen: Column, expected: Column) -> Column:
    """seen * log(seen / expected) - seen + expected, without the loss of digits where both are close."""
    off = (seen - expected) / expected
    return expected * ((1.0 + off) * F.log1p(off) - off)


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Chance of ``k`` or more hits among ``n`` independent tries that each hit with chance ``p``.

    The chance of exactly ``k`` hits comes from its saddle-point form (Loader,
    2000), which keeps its digits for any ``n``.  The following terms are added
    by their ratios, as far as they matter: about ten standard deviations.
    Below the mean the other tail is added up instead.
    """
    k, n, p = k.cast("double"), n.cast("double"), p.cast("double")
    swap = k <= n * p
    hits = F.when(swap, n - k + 1).otherwise(k)
    chance = F.when(swap, 1.0 - p).otherwise(p)
    misses = n - hits
    log_first = F.when(misses == 0, n * F.log(chance)).otherwise(
        _log_factorial_rest(n) - _log_factorial_rest(hits) - _log_factorial_rest(misses)
        - _surprise(hits, n * chance) - _surprise(misses, n * (1.0 - chance))
        + 0.5 * F.log(n / (2.0 * math.pi * hits * misses)))
    terms = F.least(misses, 20 + F.ceil(10 * F.sqrt(n * p * (1.0 - p)))).cast("int")
    odds = chance / (1.0 - chance)
    added = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, j: F.struct((acc["term"] * (misses - j + 1) / (hits + j) * odds).alias("term"),
                                (acc["total"] + acc["term"] * (misses - j + 1) / (hits + j) * odds).alias("total")))
    tail = F.exp(log_first) * added["total"]
    found = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.when(swap, 1.0 - tail).otherwise(tail)))
    return F.when((k <= 0) | (p >= 1), F.lit(1.0)).when((k > n) | (p <= 0), F.lit(0.0)).otherwise(found)


def two_proportion_ztest(x1: Column, n1: Column, x2: Column, n2: Column) -> dict[str, Column]:
    """Pooled two-proportion z-test, two-sided, no continuity correction.

    Rates of an empty arm are NULL; with an empty arm or a pooled rate of 0
    or 1 the standard error is NULL or 0 and so are ``z`` and ``p_value``.
    """
    p1 = F.try_divide(x1, n1)
    p2 = F.try_divide(x2, n2)
    diff = p1 - p2
    p_pool = F.try_divide(x1 + x2, n1 + n2)
    inv = F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)
    se = F.sqrt(p_pool * (1.0 - p_pool) * inv)
    z = F.when(se > 0, diff / se)
    return {"p1": p1, "p2": p2, "diff": diff, "p_pool": p_pool, "se": se,
            "z": z, "p_value": two_sided_normal_p(z)}


def verdict(diff: Column, p_value: Column, alpha: float = 0.05) -> dict[str, Column]:
    """Lift in percentage points, significance and a sign-aware recommendation."""
    significant = F.coalesce(p_value < alpha, F.lit(False))
    recommendation = (F.when(significant & (diff > 0), F.lit("roll_out"))
                      .when(significant & (diff < 0), F.lit("stop"))
                      .otherwise(F.lit("keep_testing")))
    return {"lift_pp": diff * 100.0, "significant": significant,
            "recommendation": recommendation}


# DuckDB form of the same tail, used by the reference SQL of the tests.
# ``{z}`` is replaced by the expression that holds the z statistic.
NORMAL_P_DUCKDB = (
    "CASE WHEN {z} IS NULL THEN NULL WHEN abs({z}) < 3 THEN "
    "1 - 2 * exp(-abs({z})*abs({z})/2) / sqrt(2*pi()) * abs({z}) * "
    "list_reduce(range(60, 0, -1), lambda t, k: 1 + t * abs({z})*abs({z}) / (2*k + 1), 1.0::DOUBLE) "
    "ELSE 2 * exp(-abs({z})*abs({z})/2) / sqrt(2*pi()) / "
    "list_reduce(range(60, 0, -1), lambda t, k: abs({z}) + k / t, abs({z})::DOUBLE) END")
