"""Normal, Student's t and F distribution functions, which Spark SQL does not provide."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from growthloom.functions.columns import constant_array

MIN_REPORTED_P_VALUE = 1e-9

_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(64)


def normal_quantile(probability: float) -> float:
    """Return the standard normal quantile of a scalar probability, such as a significance level."""
    return NormalDist().inv_cdf(probability)


def normal_tail(z: Column) -> Column:
    """Compute the standard normal survival function ``P(Z > z)`` to about 13 significant digits.

    The complementary error function is approximated by the trapezoidal rule with step 1/2 and a pole
    correction (Matta and Reichel, 1971), or by its Taylor series near zero.
    """
    x = F.abs(z) / math.sqrt(2)
    x_squared = x * x
    nodes = constant_array((k / 2) ** 2 for k in range(1, 14))
    node_sum = F.aggregate(
        nodes, F.lit(0.0), lambda acc, node: acc + F.exp(-node) / (node + x_squared)
    )
    trapezoid = F.exp(-x_squared) / math.pi * (0.5 / x + x * node_sum)
    pole_correction = F.when(x < 2 * math.pi, 2 / F.expm1(4 * math.pi * x)).otherwise(
        0.0
    )
    taylor_approx = 1 - 2 / math.sqrt(math.pi) * x * (1 - x_squared / 3)
    half_erfc = (
        F.when(x < 1e-3, taylor_approx).otherwise(trapezoid - pole_correction) / 2
    )
    return F.when(z < 0, 1 - half_erfc).otherwise(half_erfc)


def two_sided_p(statistic: float, dof: float) -> float:
    """Return the two-sided Student's t p-value for integer ``dof``, or the normal p-value if infinite."""
    if math.isinf(dof):
        return math.erfc(abs(statistic) / math.sqrt(2))
    return _integrate_f_density(
        math.atan(abs(statistic) / math.sqrt(dof)), dof
    ) / _integrate_f_density(0.0, dof)


def two_sided_critical(alpha: float, dof: float) -> float:
    """Find the two-sided critical value for significance level ``alpha`` by bisection."""
    low, high = 0.0, 1 / math.tan(math.pi * alpha / 2)
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if two_sided_p(mid, dof) > alpha else (low, mid)
    return high


def f_tail(statistic: float, dof_num: int, dof_denom: float) -> float:
    """Return the F upper-tail probability. With infinite ``dof_denom``, F is chi-square / ``dof_num``."""
    dof_denom = min(dof_denom, 1e18)
    angle = math.atan(math.sqrt(max(statistic, 0.0) * dof_num / dof_denom))
    return _integrate_f_density(angle, dof_denom, dof_num) / _integrate_f_density(
        0.0, dof_denom, dof_num
    )


def _integrate_f_density(
    start_angle: float, dof_denom: float, dof_num: int = 1
) -> float:
    """Integrate the unnormalised F density in angular form from ``start_angle`` to pi/2.

    The integrand is ``sin^(dof_num - 1) * cos^(dof_denom - 1)``. Student's t is the case ``dof_num = 1``.
    """
    max_width = (9 + math.sqrt(dof_num)) / math.sqrt(dof_denom)
    half_width = (min(math.pi / 2, start_angle + max_width) - start_angle) / 2
    angles = start_angle + half_width * (1 + _NODES)
    log_density = (dof_num - 1) * np.log(
        np.sin(angles) * math.sqrt(1 + dof_denom / dof_num)
    )
    log_density += (1 - dof_denom) / 2 * np.log1p(np.tan(angles) ** 2)
    return half_width * float(_NODE_WEIGHTS @ np.exp(log_density))
