"""The arithmetic that a task does to pick the likeliest language of each of its titles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Weights are whole multiples of one over this. They add up alike in any order, so a close call is
# the same in every run.
WEIGHT_SCALE = 100_000

# A task holds about this many weights or scores at once, however long its titles are.
WORKING_CELLS = 2**18


class LanguageModel(NamedTuple):
    """Sorted ``grams`` with a row of ``weights`` each, and a column, or slot, for each language."""

    grams: np.ndarray
    weights: np.ndarray
    prior: np.ndarray
    per_gram: np.ndarray


def _sum_ngram_weights(
    model: LanguageModel, grams: pa.ListArray, rare: pa.ListArray
) -> np.ndarray:
    """For each title and language, the sum of the model's weights and of the ``rare`` ones."""
    evidence = np.zeros((len(grams), len(model.prior)), np.int64)
    slots, weights = (field.to_numpy() for field in rare.flatten().flatten())
    np.add.at(evidence, (rare.value_parent_indices().to_numpy(), slots), weights)

    hashes = grams.flatten().to_numpy()
    rows = np.searchsorted(model.grams, hashes)
    known = np.searchsorted(model.grams, hashes, "right") > rows
    rows = rows[known]
    titles = grams.value_parent_indices().to_numpy()[known]
    step = max(WORKING_CELLS // len(model.prior), 1)
    for at in range(0, len(rows), step):
        present, starts = np.unique(titles[at : at + step], return_index=True)
        looked_up = model.weights[rows[at : at + step]]
        evidence[present] += np.add.reduceat(looked_up, starts, dtype=np.int64)
    return evidence


def predict_language_indices(
    model: LanguageModel, grams: pa.ListArray, rare: pa.ListArray
) -> pa.Array:
    """Each title's best slot among those that have any of its grams; in a tie, the first."""
    step = max(WORKING_CELLS // len(model.prior), 1)
    slots = []
    for at in range(0, len(grams), step):
        titles = grams[at : at + step]
        evidence = _sum_ngram_weights(model, titles, rare[at : at + step])
        n_grams = titles.value_lengths().to_numpy()[:, None]
        likelihood = model.prior + n_grams * model.per_gram + evidence / WEIGHT_SCALE
        best = np.where(evidence > 0, likelihood, -np.inf).argmax(axis=1)
        slots.append(pa.array(best, mask=~evidence.any(axis=1)))
    return pa.concat_arrays(slots)
