"""Compute generalised Stirling numbers of any size in constant time per value.

S(n, t) is n! / (t! d^t) times the coefficient of z^n in (1 - (1 - z)^d)^t. The coefficient is
evaluated with Cauchy's integral formula on a contour through the saddle point, where the trapezoid
rule converges geometrically. This is not an asymptotic approximation: accuracy is limited only by
floating-point error.
"""

import math

import numpy as np

_BISECTIONS = 48
_CIRCLE_THRESHOLD = 0.7
_CIRCLE_STEPS = (np.arange(48) + 0.5) / 48
_CIRCLE_DEVIATIONS = 14

# A ray angled towards the branch cut, with nodes clustered double-exponentially near its origin.
_RAY_STEP = 0.11
_RAY_GRID = np.arange(-3.3, 7, _RAY_STEP)
_RAY = np.exp(_RAY_GRID - np.exp(-_RAY_GRID) + 5j * np.pi / 8)
_RAY_WEIGHTS = _RAY * (1 + np.exp(-_RAY_GRID)) * _RAY_STEP / np.pi

_BATCH_SIZE = 2048


def log_stirling(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return ln(S(n, t) / n!) for n customers and t tables. Assumes n is at least a few hundred."""
    pairs, inverse = np.unique(customer_counts + 1j * table_counts, return_inverse=True)
    values = -np.fromiter(
        map(math.lgamma, pairs.imag + 1), float
    ) - pairs.imag * math.log(discount)
    for start in range(0, len(pairs), _BATCH_SIZE):
        batch = pairs[start : start + _BATCH_SIZE, None]
        values[start : start + _BATCH_SIZE] += _log_coefficient(
            batch.real, batch.imag, discount
        )
    return values[inverse]


def _log_coefficient(n: np.ndarray, t: np.ndarray, d: float) -> np.ndarray:
    # Find the saddle point, 1 - gap, by bisection.
    low = np.full(n.shape, -200.0)
    high = np.zeros(n.shape)
    for _ in range(_BISECTIONS):
        log_gap = (low + high) / 2
        log_slope = (
            t
            * d
            * np.exp((d - 1) * log_gap)
            * np.expm1(log_gap)
            / np.expm1(d * log_gap)
        )
        low = np.where(log_slope > n + 1, log_gap, low)
        high = np.where(log_slope > n + 1, high, log_gap)
    gap, power_base = np.exp(low), -np.expm1(d * low)
    peak = t * np.log(power_base) - (n + 1) * np.log1p(-gap)
    width = (1 - gap) / np.sqrt((n + 1) * (1 + (1 - gap) / gap * (1 - d / power_base)))

    integrals = np.empty(len(n))
    use_circle = 1 - gap[:, 0] <= _CIRCLE_THRESHOLD
    for integrate, mask in (
        (_integrate_around_circle, use_circle),
        (_integrate_along_ray, ~use_circle),
    ):
        integrals[mask] = integrate(
            *(column[mask] for column in (n, t, gap, width, peak)), d
        )
    return peak[:, 0] + np.log(integrals)


def _integrate_around_circle(
    n: np.ndarray,
    t: np.ndarray,
    gap: np.ndarray,
    width: np.ndarray,
    peak: np.ndarray,
    d: float,
) -> np.ndarray:
    arc = np.minimum(np.pi, _CIRCLE_DEVIATIONS * width / (1 - gap))
    z = (1 - gap) * np.exp(1j * arc * _CIRCLE_STEPS)
    log_power = t * np.log(-np.expm1(d * _log1p(-z)))
    return (np.exp(log_power - n * np.log(z) - peak) * arc / np.pi).real.mean(axis=1)


def _integrate_along_ray(
    n: np.ndarray,
    t: np.ndarray,
    gap: np.ndarray,
    width: np.ndarray,
    peak: np.ndarray,
    d: float,
) -> np.ndarray:
    scale = np.maximum(width, 1 / n)
    u = gap + scale * _RAY
    log_power = t * _log1p(-(u**d))
    log_kernel = -(n + 1) * _log1p(-u) - peak
    integrand = np.exp(log_power + log_kernel)
    # Subtract 1 where the power is close to 1: the constant contributes only rounding error.
    is_near_one = (t * scale**d < 1)[:, 0]
    integrand[is_near_one] = np.expm1(log_power[is_near_one]) * np.exp(
        log_kernel[is_near_one]
    )
    return (integrand * scale @ _RAY_WEIGHTS).imag


def _log1p(z: np.ndarray) -> np.ndarray:
    """Compute log(1 + z), avoiding the precision loss of `np.log1p` for small complex inputs."""
    return np.log1p(z.real * (2 + z.real) + z.imag**2) / 2 + 1j * np.arctan2(
        z.imag, 1 + z.real
    )
