"""Tail probabilities of the test statistics as Spark column expressions.

Spark SQL has no distribution functions, but it ships Apache Commons Math.
``try_reflect`` calls its static special functions on the executors and gives
null instead of failing on bad input, so p-values are computed next to the
statistics without a round trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast(
        "double"
    )


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return F.when(x.isNotNull(), _call(_ERF, "erfc", x))


def gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma function ``Q(a, x)``."""
    return F.when(a.isNotNull() & x.isNotNull(), _call(_GAMMA, "regularizedGammaQ", a, x))


def beta_i(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function ``I(x; a, b)``."""
    return F.when(
        x.isNotNull() & a.isNotNull() & b.isNotNull(), _call(_BETA, "regularizedBeta", x, a, b)
    )


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution."""
    return gamma_q(dof / 2.0, stat / 2.0)


def normal_two_sided(z: Column) -> Column:
    """Two-sided normal tail ``erfc(z / sqrt 2)``, capped at 1; null stays null."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / F.sqrt(F.lit(2.0)))))


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation ``r`` over ``n`` pairs (t test, n - 2 dof).

    Null when ``r`` is null or ``n < 3``; 0 when ``|r| = 1``.
    """
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - r * r))
    return (
        F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(beta_i(x, (n - 2) / 2.0, F.lit(0.5)))
    )
