"""Sample per-dish table counts in a Chinese restaurant process.

With discount d, the probability that a dish's customers occupy t tables is proportional to
S(customers, t) * rate^t, where S is a generalised Stirling number and the rate summarises the rest
of the model. Prediction needs only these table counts, not the full seating arrangement.
"""

import numpy as np

from sortroom.llm.stirling import log_stirling

MAX_TABULATED = 256

_BISECTIONS = 40


def sample_table_rates(
    n_tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the auxiliary variable that makes each restaurant's dishes conditionally independent.

    A dish's rate is this value multiplied by its probability in the parent restaurant.
    """
    return discount * rng.gamma(strength / discount + n_tables)


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count from its exact distribution, regardless of customer count.

    Dishes with up to `MAX_TABULATED` customers use inverse transform sampling. Larger ones use
    rejection sampling, which evaluates about five Stirling numbers per dish.
    """
    table_counts = np.minimum(customer_counts, 1)
    rates = np.maximum(np.broadcast_to(rates, customer_counts.shape), 1e-100)
    order = np.argsort(
        np.minimum(customer_counts, MAX_TABULATED + 1).astype("u2"), kind="stable"
    )
    bounds = np.cumsum(np.bincount(np.minimum(customer_counts, MAX_TABULATED + 1)))

    log_stirling_row = np.zeros(1)
    for n_customers in range(2, min(len(bounds), MAX_TABULATED + 1)):
        log_existing = log_stirling_row + np.log(
            n_customers - 1 - discount * np.arange(1, n_customers)
        )
        log_stirling_row = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling_row)
        )
        dish_idx = order[bounds[n_customers - 1] : bounds[n_customers]]
        logits = log_stirling_row[:, None] + np.arange(n_customers)[:, None] * np.log(
            rates[dish_idx]
        )
        cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[dish_idx] = 1 + (
            cum_weights < cum_weights[-1] * rng.random(len(dish_idx))
        ).sum(axis=0)

    is_large = customer_counts > MAX_TABULATED
    table_counts[is_large] = _rejection_sample_tables(
        customer_counts[is_large], rates[is_large], discount, rng
    )
    return table_counts


def _rejection_sample_tables(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection sampling with a two-piece geometric envelope.

    The distribution is log-concave, so a line through any two adjacent log probabilities is an
    upper bound on all of them. The envelope uses one such line on each side of the mean.
    """

    def log_prob(dish_idx: np.ndarray, table_counts: np.ndarray) -> np.ndarray:
        return log_stirling(
            customer_counts[dish_idx], table_counts, discount
        ) + table_counts * np.log(rates[dish_idx])

    pending, (mean, std) = np.arange(len(customer_counts)), _approximate_moments(
        customer_counts, rates, discount
    )
    anchor = np.clip(
        np.floor(mean + [[-1], [1]] * np.maximum(std, 0.5)), 1, customer_counts - 1
    )
    anchor_log_prob = np.array([log_prob(pending, side) for side in anchor])
    slope = np.array([log_prob(pending, side + 1) for side in anchor]) - anchor_log_prob
    slope = np.where(slope == 0, 1e-300, slope)

    split_point = np.clip(np.floor(mean), 1, customer_counts - 1)
    low = np.array([np.ones_like(split_point), split_point + 1])
    high = np.array([split_point, customer_counts])
    mode = np.where(slope > 0, high, low)
    log_decay = -np.abs(slope)
    truncation = np.expm1(log_decay * (high - low + 1))
    log_mass = (
        anchor_log_prob
        + slope * (mode - anchor)
        + np.log(truncation / np.expm1(log_decay))
    )
    upper_prob = np.exp(log_mass[1] - np.logaddexp(*log_mass))

    table_counts = np.empty(len(customer_counts), np.int64)
    while len(pending):
        u_side, u_offset, u_accept = rng.random((3, len(pending)))
        idx = (u_side < upper_prob[pending]).astype(int), pending
        steps = np.floor(np.log1p(u_offset * truncation[idx]) / log_decay[idx])
        table_counts[pending] = proposal = np.clip(
            mode[idx] - np.sign(slope[idx]) * steps, low[idx], high[idx]
        )
        log_envelope = anchor_log_prob[idx] + slope[idx] * (proposal - anchor[idx])
        pending = pending[
            np.log1p(-u_accept) > log_prob(pending, proposal) - log_envelope
        ]
    return table_counts


def _approximate_moments(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation. Errors only add rejections."""
    # The saddle point 1 - gap solves customer_counts = rate * (1 - gap) * gap^(discount - 1).
    target = np.log(customer_counts / rates)
    low = np.full(len(customer_counts), -700.0)
    high = np.zeros(len(customer_counts))
    for _ in range(_BISECTIONS):
        log_gap = (low + high) / 2
        too_small = np.log(-np.expm1(log_gap)) + (discount - 1) * log_gap > target
        low = np.where(too_small, log_gap, low)
        high = np.where(too_small, high, log_gap)
    gap = np.exp(low)

    mean = np.minimum(customer_counts, -np.expm1(discount * low) * rates / discount)
    variance = np.maximum(
        0, mean - customer_counts * gap / (gap + (1 - discount) * (1 - gap))
    )
    return 1 + mean * (customer_counts - 1) / customer_counts, np.sqrt(variance)
