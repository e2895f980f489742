"""Plan how to bin-pack chunks into sequences, using only the histogram of chunk lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The Gilmore-Gomory linear
program (LP) chooses how often to use each one to cover all chunks with the fewest sequences.

The LP is solved by multiplicative weights. Each length has a weight, and a configuration is used in
proportion to the product of its chunks' weights. A weight increases while its length is
under-covered and decreases while it is over-covered; its logarithm is the length's dual price.
Column generation then solves a knapsack over those prices and adds configurations whose value
exceeds the cost of one sequence. Finally, the solution is rounded and the remaining chunks are
packed with best-fit decreasing.

Runtime is quadratic in the capacity and independent of the number of chunks. Throughout this
module, ``demand[n]`` is the number of chunks of length ``n``; the capacity is ``len(demand) - 1``.
"""

from collections import Counter

import numpy as np

from linernotes.llm.ragged import is_run_start

Configuration = tuple[int, ...]
Plan = Counter[Configuration]

# Annealing schedule, one value per pass: the price change, in sequences, per unit of log weight.
_TEMPERATURES = np.geomspace(0.01, 0.001, 40)
# Passes after these only refine the amounts of existing configurations.
_PRICING_PASSES = 32
_UPDATES_PER_PASS = 25
# New configurations initially cover at most this fraction of the demand for any length.
_ENTRY_SHARE = 0.15
# Subtracted from each chunk's price, in units of temperature, so that noise does not favor
# configurations with many tiny chunks.
_CHUNK_PENALTY = 0.1


def pack_best_fit_decreasing(
    demand: np.ndarray, initial_plan: Plan | None = None
) -> Plan:
    """Extend ``initial_plan`` by placing chunks, longest first, in the tightest-fitting sequence."""
    capacity = len(demand) - 1
    by_free_space = [Counter() for _ in demand]
    for configuration, count in (initial_plan or {}).items():
        by_free_space[capacity - sum(configuration)][configuration] += count
    by_free_space[capacity][()] = int(demand.sum())
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            configuration, count = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            if n_filled < count:
                by_free_space[free_space][configuration] = count - n_filled
            by_free_space[free_space - per_sequence * length][
                configuration + (length,) * per_sequence
            ] += n_filled
            remaining -= n_filled * per_sequence
    return Counter(
        {c: count for sequences in by_free_space[:-1] for c, count in sequences.items()}
    )


def find_best_configurations(prices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the highest-value configuration containing each length, as zero-padded rows.

    A single unbounded knapsack table covers every remaining capacity, so all lengths share it.
    """
    best_value = np.zeros(len(prices))
    best_length = np.zeros(len(prices), np.int64)
    for capacity in range(1, len(prices)):
        values = prices[1 : capacity + 1] + best_value[capacity - 1 :: -1]
        best_length[capacity] = values.argmax() + 1
        best_value[capacity] = values[best_length[capacity] - 1]
    chunks = [lengths]
    free_space = len(prices) - 1 - lengths
    while free_space.any():
        chunks.append(
            np.where(prices[best_length[free_space]] > 0, best_length[free_space], 0)
        )
        free_space = free_space - best_length[free_space]
    return np.sort(np.stack(chunks, axis=1))[:, ::-1]


class _LinearProgram:
    """The restricted master LP over the configurations found so far, stored as a sparse matrix."""

    def __init__(self, demand: np.ndarray):
        self.demand = demand
        self.lengths = np.flatnonzero(demand)
        self.prices = (demand > 0) * np.linspace(0, 1, len(demand))
        self.configurations: dict[Configuration, None] = {}
        self.amounts = np.zeros(0)
        self._entries = np.zeros((3, 0), np.int64)

    def add(self, configurations: list[Configuration]) -> None:
        """Add unseen configurations, with small initial amounts to limit the change in coverage."""
        unseen = [
            c for c in dict.fromkeys(configurations) if c not in self.configurations
        ]
        if not unseen:
            return
        indexed = enumerate(unseen, len(self.configurations))
        entries = np.array(
            [(i, *entry) for i, c in indexed for entry in Counter(c).items()]
        ).T
        column, length, multiplicity = entries
        starts = np.flatnonzero(is_run_start(column))
        max_amounts = np.minimum.reduceat(self.demand[length] / multiplicity, starts)
        coverage = np.bincount(length, max_amounts[column - column[0]] * multiplicity)
        scaled_amounts = max_amounts * np.minimum.reduceat(
            self.demand[length] / coverage[length], starts
        )
        self.configurations |= dict.fromkeys(unseen)
        self.amounts = np.append(self.amounts, _ENTRY_SHARE * scaled_amounts)
        self._entries = np.hstack([self._entries, entries])

    def price(self, temperature: float, rng: np.random.Generator) -> None:
        """Add each length's best configuration if its value covers the cost of one sequence."""
        adjusted_prices = np.maximum(
            self.prices - _CHUNK_PENALTY * temperature, self.prices / 2
        )
        adjusted_prices[self.lengths] += 1e-9
        # Add jitter to break the many ties between full configurations differently on each pass.
        adjusted_prices *= 1 + 1e-6 * rng.random(len(adjusted_prices))
        candidates = find_best_configurations(adjusted_prices, self.lengths)
        accepted = candidates[self.prices[candidates].sum(axis=1) > 1 - 1e-9]
        self.add([tuple(row[row > 0].tolist()) for row in accepted])

    def _per_configuration(self, values_by_length: np.ndarray) -> np.ndarray:
        column, length, multiplicity = self._entries
        return np.bincount(column, values_by_length[length] * multiplicity)

    def reweigh(self, temperature: float) -> None:
        """Rescale configuration amounts by their surplus, then update weights to cover demand."""
        column, length, multiplicity = self._entries
        surplus = self._per_configuration(self.prices) - 1
        self.amounts *= np.exp(np.clip(surplus / temperature, -20, 20))
        n_chunks = np.bincount(column, multiplicity)[column]
        for _ in range(_UPDATES_PER_PASS):
            usage = self.amounts[column] * multiplicity
            coverage = np.bincount(length, usage)[self.lengths]
            # All chunks in a configuration update its amount at once, so damp by the chunk count.
            damping = coverage / np.bincount(length, usage * n_chunks)[self.lengths]
            shortfall = np.clip(np.log(self.demand[self.lengths] / coverage), -9, 1)
            log_factors = np.zeros(len(self.demand))
            log_factors[self.lengths] = damping * shortfall
            log_factors = np.maximum(log_factors, -self.prices / temperature)
            self.prices += temperature * log_factors
            self.amounts *= np.exp(np.minimum(self._per_configuration(log_factors), 2))
            np.maximum(self.amounts, 1e-12, out=self.amounts)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation from a feasible plan, returning fractional configuration counts."""
    initial_plan = pack_best_fit_decreasing(demand)
    if not initial_plan:
        return {}
    program = _LinearProgram(demand)
    program.add(list(initial_plan))
    program.amounts = np.array(list(initial_plan.values()), float)
    rng = np.random.default_rng(0)
    for pass_index, temperature in enumerate(_TEMPERATURES):
        if pass_index < _PRICING_PASSES:
            program.price(temperature, rng)
        program.reweigh(temperature)
    return dict(zip(program.configurations, program.amounts.tolist()))


def plan_sequences(demand: np.ndarray) -> Plan:
    """Return the number of sequences per configuration, covering ``demand`` exactly."""
    remaining, rounded_plan = demand.copy(), Counter()
    for configuration, amount in Counter(solve_relaxation(demand)).most_common():
        if amount < 0.5:
            break
        lengths, multiplicity = np.unique(configuration, return_counts=True)
        if count := min(round(amount), int((remaining[lengths] // multiplicity).min())):
            rounded_plan[configuration] = count
            remaining[lengths] -= count * multiplicity
    return pack_best_fit_decreasing(remaining, rounded_plan)
