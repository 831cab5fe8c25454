"""Vectorized Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish. A
dish with ``c`` customers and parent probability ``p`` has ``t`` tables with weight
``S(c, t) * p ** t``, where ``S`` is the generalized Stirling number, times a factor that depends on
the restaurant's total table count. One auxiliary gamma variable per restaurant (``appetite``)
replaces that factor with ``appetite ** t``. Conditioned on it, the dishes are independent and can
be sampled on any shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import is_run_start

# Up to this many customers, table counts are sampled from tabulated Stirling numbers.
_TABULATED_CUSTOMERS = 256
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class PitmanYorPrior:
    """The Pitman-Yor hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must be between 0 and 1, and the strength positive"
            )

    def backoff(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the probability that the next customer opens a table, backing off to the parent."""
        return (self.strength + self.discount * tables) / (self.strength + customers)

    def draw_appetite(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable given its total table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self,
        customers: np.ndarray,
        new_table_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish.

        ``new_table_weights`` is the auxiliary variable times each dish's parent probability.
        """
        tables = np.ones(len(customers), np.int64)
        is_large = customers > _TABULATED_CUSTOMERS
        tables[is_large] = self._draw_crowded(
            customers[is_large], new_table_weights[is_large], rng
        )

        indices = np.flatnonzero((customers > 1) & ~is_large)
        indices = indices[
            np.argsort(customers[indices].astype(np.int16), kind="stable")
        ]
        log_stirling = self.log_stirling(customers[indices].max(initial=1))
        for group in np.split(
            indices, np.flatnonzero(is_run_start(customers[indices]))
        )[1:]:
            count = customers[group[0]]
            choices = np.arange(1, count + 1)
            logits = log_stirling[count, choices, None] + choices[:, None] * np.log(
                new_table_weights[group]
            )
            cumulative = np.exp(logits - logits.max(0)).cumsum(0)
            tables[group] += (cumulative < rng.random(len(group)) * cumulative[-1]).sum(
                0
            )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Tabulate log Stirling numbers by customer and table count, up to ``max_customers``."""
        log_values = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_values[1, 1] = 0
        for customers in range(1, max_customers):
            tables = np.arange(1, customers + 1)
            prev_row = log_values[customers, tables]
            log_values[customers + 1, tables] = prev_row + np.log(
                customers - self.discount * tables
            )
            log_values[customers + 1, tables + 1] = np.logaddexp(
                log_values[customers + 1, tables + 1], prev_row
            )
        return log_values

    def _draw_crowded(
        self,
        customers: np.ndarray,
        new_table_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample table counts for dishes with many customers using a binomial approximation.

        The mean and variance come from the saddle point of the generating function.
        """
        discount = self.discount
        other_customers = customers - 1
        odds = np.zeros(len(customers))
        for _ in range(_NEWTON_STEPS):
            scaled_weights = new_table_weights * (1 + odds) ** -discount
            slope = 1 - discount + scaled_weights * (1 - discount * odds / (1 + odds))
            odds += (other_customers - (1 - discount + scaled_weights) * odds) / slope
        mean = -new_table_weights * np.expm1(-discount * np.log1p(odds)) / discount
        variance_deficit = scaled_weights**2 * odds / (1 + odds) / slope
        trials = np.clip(
            np.ceil(mean**2 / variance_deficit), 1, other_customers
        ).astype(np.int64)
        return 1 + rng.binomial(trials, np.minimum(mean / trials, 1))
