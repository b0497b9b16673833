"""Distribution tails as column expressions.

Tail probabilities come from Apache Commons Math, which ships with Spark,
through ``try_reflect``; it returns NULL for NULL input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = (df / (df + t * t)).cast("double")
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, (df / 2).cast("double"),
                         F.lit(0.5).cast("double")).cast("double")


def normal_two_sided(z: Column) -> Column:
    """Two-sided standard normal tail probability: erfc(|z| / sqrt 2)."""
    arg = (F.abs(z) / math.sqrt(2.0)).cast("double")
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double")


def normal_upper_tail(z: Column) -> Column:
    """One-sided tail P(Z > |z|)."""
    return normal_two_sided(z) / 2


def chi_squared_upper_tail(x: Column, df: Column) -> Column:
    """Upper tail of the chi-squared distribution: Q(df/2, x/2)."""
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), (df / 2).cast("double"), (x / 2).cast("double")).cast("double")
