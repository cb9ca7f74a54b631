"""Chinese restaurant process (CRP) sampling for Pitman-Yor processes, vectorized over dishes.

In CRP terms, a dish is a word in one context (restaurant), and its customers are the word's occurrences there.
A customer joins one of the dish's tables with weight (size - discount), or opens a new table with
weight (strength + discount * tables in the restaurant) * the parent's probability of the word.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import (
    invert_permutation,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

TURNS = 8
DISCOUNTS = np.linspace(0.05, 0.95, 19)
STRENGTHS = 2.0 ** np.arange(-3, 15)

# NumPy's hypergeometric sampler needs a population below this. Beyond it, the binomial approximation is accurate.
_MAX_URN_SIZE = 10**9


class LevelParameters(NamedTuple):
    """Pitman-Yor hyperparameters shared by all restaurants on one level of the hierarchy."""

    discount: float = 0.75
    strength: float = 1.0

    def opening(
        self, restaurant_tables: np.ndarray, parent_prob: np.ndarray
    ) -> np.ndarray:
        return (self.strength + self.discount * restaurant_tables) * parent_prob

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        restaurant_customers: np.ndarray,
        restaurant_tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of each dish. Empty restaurants back off to ``parent_prob``."""
        weight = (
            customers
            - self.discount * tables
            + self.opening(restaurant_tables, parent_prob)
        )
        return weight / (self.strength + restaurant_customers)


def _distribute_across_tables(
    counts: np.ndarray, offsets: np.ndarray, cum_weights: np.ndarray, sampler: Callable
) -> np.ndarray:
    """Distribute each dish's count across its tables, given the cumulative table weights.

    ``sampler`` takes the weights of two halves of the tables and a count, and returns the count for the left half.
    Bisection continues down to single tables, so the cost scales with the number of tables, not customers.
    """
    allocations = np.zeros(offsets[-1], np.int64)
    starts = offsets[:-1]
    ends = offsets[1:]
    while len(counts):
        allocations[starts] = counts
        active = np.flatnonzero((ends - starts > 1) & (counts > 0))
        starts = starts[active]
        ends = ends[active]
        counts = counts[active]
        mids = (starts + ends) // 2
        left = sampler(
            cum_weights[mids] - cum_weights[starts],
            cum_weights[ends] - cum_weights[mids],
            counts,
        )
        starts, ends, counts = map(
            np.concatenate, ([starts, mids], [mids, ends], [left, counts - left])
        )
    return allocations


class Seating:
    """CRP state: the number of ``tables`` per dish and a flat array of table ``sizes``, ordered by dish."""

    def __init__(self, tables: np.ndarray, sizes: np.ndarray):
        self.tables, self.sizes = tables, sizes

    def customers(self) -> np.ndarray:
        return segment_sums(self.sizes, lengths_to_offsets(self.tables))

    def _select(self, indices: np.ndarray) -> None:
        tables = self.tables[indices]
        self.tables, self.sizes = (
            tables,
            self.sizes[concat_ranges(lengths_to_offsets(self.tables)[indices], tables)],
        )

    def remove(self, counts: np.ndarray, rng: np.random.Generator) -> None:
        """Remove ``counts`` random customers from each dish and drop empty tables."""

        def sample_removals(
            left: np.ndarray, right: np.ndarray, count: np.ndarray
        ) -> np.ndarray:
            is_small = left + right < _MAX_URN_SIZE
            is_large = left + right >= _MAX_URN_SIZE
            samples = rng.hypergeometric(
                left * is_small, right * is_small, count * is_small
            )
            samples[is_large] = rng.binomial(
                count[is_large], left[is_large] / (left[is_large] + right[is_large])
            )
            return samples.clip(count - right, left)

        offsets = lengths_to_offsets(self.tables)
        sizes = self.sizes - _distribute_across_tables(
            counts, offsets, lengths_to_offsets(self.sizes), sample_removals
        )
        self.tables, self.sizes = segment_sums(sizes > 0, offsets), sizes[sizes > 0]

    def add(
        self,
        counts: np.ndarray,
        new_table_weight: np.ndarray | float,
        discount: float,
        rng: np.random.Generator,
    ) -> None:
        """Add ``counts`` customers to each dish in one batch, with table assignments drawn from a multinomial."""

        def sample_additions(
            left: np.ndarray, right: np.ndarray, count: np.ndarray
        ) -> np.ndarray:
            return rng.binomial(count, left / (left + right))

        offsets = lengths_to_offsets(self.tables)
        cum_weights = lengths_to_offsets(self.sizes) - discount * np.arange(
            len(self.sizes) + 1
        )
        new_tables = rng.binomial(
            counts,
            new_table_weight / (np.diff(cum_weights[offsets]) + new_table_weight),
        )
        sizes = self.sizes + _distribute_across_tables(
            counts - new_tables, offsets, cum_weights, sample_additions
        )
        self.tables, self.sizes = self.tables + new_tables, np.insert(
            sizes, np.repeat(offsets[1:], new_tables), 1
        )

    def sweep(
        self,
        new_table_weight: np.ndarray | float,
        discount: float,
        rng: np.random.Generator,
    ) -> None:
        """Run a random-scan Gibbs sweep: as many reassignments as a dish has customers, in up to ``TURNS`` steps.

        Dishes with at most ``TURNS`` customers resample one per step. Larger dishes resample a batch per step,
        with no limit on its size. The new-table weight is then scaled down with the fraction of customers left
        seated, with a small upward correction because a step can remove a table of two but cannot create one.
        Dishes are sorted by the number of steps they need and leave the active set as they finish.
        """
        customers = self.customers()
        num_steps = (np.minimum(customers, TURNS) * (customers > 1)).astype(np.int8)
        order = np.argsort(num_steps, kind="stable")
        finished = []
        customers = customers[order]
        new_table_weight = np.broadcast_to(new_table_weight, order.shape)[order]
        self._select(order)
        for step, num_done in enumerate(np.bincount(num_steps, minlength=1)):
            num_tables = self.tables[:num_done].sum()
            finished.append((self.tables[:num_done], self.sizes[:num_tables]))
            self.tables, self.sizes = self.tables[num_done:], self.sizes[num_tables:]
            customers = customers[num_done:]
            new_table_weight = new_table_weight[num_done:]
            batch_sizes = (customers + (TURNS - 1 - step)) // TURNS
            self.remove(batch_sizes, rng)
            seated_frac = (customers - batch_sizes) / (customers - 1)
            self.add(
                batch_sizes,
                new_table_weight
                * (seated_frac + (1 - seated_frac) * (1 - discount) / 2),
                discount,
                rng,
            )
        self.tables, self.sizes = map(np.concatenate, zip(*finished))
        self._select(invert_permutation(order))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma up to a constant, using Stirling's series at ``values + 4`` (accurate to about 1e-6)."""
    z = values + 4
    shift_product = values * (values + 1) * (values + 2) * (values + 3)
    return (
        (z - 0.5) * np.log(z)
        - z
        + (1 / 12 - 1 / (360 * z * z)) / z
        - np.log(shift_product)
    )


def _log_rising_factorial(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each ``start``, sum log(start * (start + 1) * ... * (start + n - 1)) over all n in ``lengths``."""
    lengths, counts = np.unique(lengths, return_counts=True)
    return (
        _log_gamma(start[..., None] + lengths) - _log_gamma(start)[..., None]
    ) @ counts


def table_log_likelihoods(sizes: np.ndarray) -> np.ndarray:
    """Return the table term of the seating log-likelihood over the (discount, strength) grid."""
    return _log_rising_factorial(1 - DISCOUNTS, sizes - 1)[:, None] + np.zeros(
        len(STRENGTHS)
    )


def restaurant_log_likelihoods(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the restaurant term of the seating log-likelihood over the (discount, strength) grid."""
    discounts = DISCOUNTS[:, None]
    log_numerator = (tables - 1).sum() * np.log(discounts) + _log_rising_factorial(
        STRENGTHS / discounts + 1, tables - 1
    )
    return log_numerator - _log_rising_factorial(STRENGTHS + 1, customers - 1)


def sample_level_parameters(
    log_probs: np.ndarray, rng: np.random.Generator
) -> LevelParameters:
    """Gibbs-sample a level's hyperparameters with the Gumbel-max trick, using a uniform prior over the grid."""
    discount_idx, strength_idx = divmod(
        np.argmax(log_probs.ravel() + rng.gumbel(size=log_probs.size)), len(STRENGTHS)
    )
    return LevelParameters(
        float(DISCOUNTS[discount_idx]), float(STRENGTHS[strength_idx])
    )
