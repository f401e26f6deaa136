"""Blocked Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. Given the new-table
weight `a`, c customers occupy t tables with probability proportional to S(c, t) a^t, where S are the
generalised Stirling numbers of the discount (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).

Each dish's table count is sampled exactly from this distribution. For small customer counts, the full support is
enumerated. Large counts use rejection sampling, which evaluates only a few points.
"""

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from appgauge.llm.arrays import run_starts, sigmoid

# Largest customer count per dish covered by the Stirling number lookup table.
MAX_TABULATED_CUSTOMERS = 512
# Discount range in which the Stirling number integral is numerically stable.
LEAST_DISCOUNT, MOST_DISCOUNT = 0.5, 0.95
_NEGLIGIBLE_LOG = -25


def sample_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and new-table weight."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-30)
    tabulated = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    tabulated = tabulated[np.argsort(customers[tabulated], kind="stable")]
    for dishes in np.split(tabulated, run_starts(customers[tabulated]))[1:]:
        count = customers[dishes[0]]
        logits = _log_stirling(discount)[count, 1 : count + 1, None] + np.outer(
            range(count), np.log(weights[dishes])
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (
            cumulative < rng.random(len(dishes)) * cumulative[-1]
        ).sum(axis=0)
    if (is_large := customers > MAX_TABULATED_CUSTOMERS).any():
        tables[is_large] = _sample_by_rejection(
            customers[is_large], weights[is_large], discount, rng
        )
    return tables


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log Stirling numbers using the recurrence S(c + 1, t) = S(c, t - 1) + (c - t * discount) S(c, t)."""
    lookup = np.full(
        (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
    )
    lookup[1, 1] = 0
    for customers in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        lookup[customers + 1, tables + 1] = lookup[customers, tables]
        existing_table_term = (
            np.log(customers - discount * tables) + lookup[customers, tables]
        )
        lookup[customers + 1, tables] = np.logaddexp(
            lookup[customers + 1, tables], existing_table_term
        )
    return lookup


def log_normalised_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log(S(c, t) / (c - 1)!) for any customer count by contour integration.

    By Lagrange inversion, the ratio is the mean of u^t / (1 - (1 - u)^(1 / d))^c on a circle, divided by (t - 1)! d^t.
    A contour through the saddle point avoids cancellation, and only an arc around that point contributes.
    """
    c = customers.astype(float)
    t = tables.astype(float)

    def log_integrand(
        radius: np.ndarray, angle: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the integrand's log magnitude and phase. Half-angle identities avoid catastrophic cancellation."""
        sagitta = 2 * radius * np.sin(angle / 2) ** 2
        log_power = (
            np.log1p(-radius) + np.log1p(2 * sagitta / (1 - radius) ** 2) / 2
        ) / discount
        phase = np.arctan2(radius * np.sin(angle), 1 - radius + sagitta) / discount
        power = np.exp(log_power)
        complement = -np.expm1(log_power)
        sagitta = 2 * power * np.sin(phase / 2) ** 2
        log_magnitude = t * np.log(radius) - c * np.log(complement**2 + 2 * sagitta) / 2
        return log_magnitude, t * angle - c * np.arctan2(
            power * np.sin(phase), complement + sagitta
        )

    def is_below_saddle(radius_logit: np.ndarray) -> np.ndarray:
        # Subtract 0.5 from t so that the contour does not collapse to a point when t == c.
        return c * np.exp(radius_logit) > (t - 0.5) * discount * np.expm1(
            np.logaddexp(0, radius_logit) / discount
        )

    def is_above_cutoff(log_arc_fraction: np.ndarray) -> np.ndarray:
        return (
            log_integrand(radius, math.pi * np.exp(log_arc_fraction))[0]
            > log_peak + _NEGLIGIBLE_LOG
        )

    radius = sigmoid(_bisect(is_below_saddle, -35, 35))
    log_peak, _ = log_integrand(radius, 0.0)
    arc = math.pi * np.exp(_bisect(is_above_cutoff, -35, 0, steps=9))
    nodes, node_weights = _quadrature(math.ceil(12 / (1 - discount)) + 24)
    log_magnitudes, phases = log_integrand(radius, np.outer(nodes, arc))
    mean = (
        node_weights
        @ (np.exp(log_magnitudes - log_peak) * np.cos(phases))
        * arc
        / math.pi
    )
    return (
        log_peak
        + np.log(mean)
        - np.fromiter(map(math.lgamma, t), float)
        - t * math.log(discount)
    )


def _sample_by_rejection(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by rejection sampling with a two-piece exponential envelope.

    The distribution is log-concave, so the secant through any two adjacent points is an upper bound in log space.
    One secant applies up to the estimated mean and another above it. A poor estimate only lowers the acceptance rate.
    """

    def log_target(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return log_normalised_stirling(
            customers[dishes], tables, discount
        ) + tables * np.log(weights[dishes])

    # The saddle point z solves customers = weight z (1 - z)^(discount - 1).
    saddle = _bisect(
        lambda x: x - discount * np.logaddexp(0, x) < np.log(customers / weights),
        -60,
        600,
        50,
    )
    extra_tables = weights / discount * -np.expm1(-discount * np.logaddexp(0, saddle))
    std = np.sqrt(
        np.maximum(extra_tables - customers / (1 + (1 - discount) * np.exp(saddle)), 0)
    )
    left, middle, right = np.clip(
        1 + extra_tables + np.outer([-1, 0, 1], std), 1, customers - 1
    ).astype(np.int64)

    pending = np.arange(len(customers))
    anchors = np.array([left, right])
    logits, next_logits = log_target(
        np.tile(pending, 4), np.append(anchors, anchors + 1)
    ).reshape(2, 2, -1)
    slopes = next_logits - logits
    widths = np.array([middle, customers - middle])
    modes = np.where(
        slopes > 0, [middle, customers], [np.ones_like(middle), middle + 1]
    )
    logits = logits + slopes * (modes - anchors)
    decay_rates = np.maximum(np.abs(slopes), 1e-300)
    log_masses = logits + np.log(
        np.expm1(-decay_rates * widths) / np.expm1(-decay_rates)
    )

    tables = np.zeros_like(customers)
    while len(pending):
        segment = (
            rng.random(len(pending)) < sigmoid(log_masses[1] - log_masses[0])[pending]
        ).astype(int), pending
        steps = (
            np.log1p(
                rng.random(len(pending))
                * np.expm1(-decay_rates[segment] * widths[segment])
            )
            / -decay_rates[segment]
        )
        steps = np.minimum(steps.astype(np.int64), widths[segment] - 1)
        tables[pending] = modes[segment] + np.where(slopes[segment] > 0, -steps, steps)
        log_ratio = (
            logits[segment]
            - decay_rates[segment] * steps
            - log_target(pending, tables[pending])
        )
        pending = pending[rng.exponential(size=len(pending)) < log_ratio]
    return tables


def _bisect(
    is_too_low: Callable[[np.ndarray], np.ndarray],
    low: float,
    high: float,
    steps: int = 30,
) -> np.ndarray:
    for _ in range(steps):
        middle = (low + high) / 2
        too_low = is_too_low(middle)
        low = np.where(too_low, middle, low)
        high = np.where(too_low, high, middle)
    return high


@lru_cache(maxsize=4)
def _quadrature(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre nodes and weights on [0, 1], with the nodes squared to cluster near the integrand's peak."""
    nodes, weights = np.polynomial.legendre.leggauss(count)
    return ((nodes + 1) / 2) ** 2, weights * (nodes + 1) / 2
