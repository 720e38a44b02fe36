"""Chi-squared CDF and quantile function, used for robust distance thresholds and consistency factors."""

import math
from bisect import bisect_left

_STEPS_PER_UNIT = 10**6


def cdf(statistic: float, dof: int) -> float:
    """Evaluate the CDF using the power series of the incomplete gamma function."""
    shape, x = dof / 2, statistic / 2
    powers = (shape + term for term in range(100 + int(statistic)))
    return (
        sum(
            math.exp(power * math.log(x) - x - math.lgamma(power + 1))
            for power in powers
        )
        if x
        else 0.0
    )


def quantile(probability: float, dof: int) -> float:
    """Invert the CDF by binary search, to six decimal places."""
    steps = range((100 + 10 * dof) * _STEPS_PER_UNIT)
    return (
        bisect_left(
            steps, probability, key=lambda step: cdf(step / _STEPS_PER_UNIT, dof)
        )
        / _STEPS_PER_UNIT
    )
