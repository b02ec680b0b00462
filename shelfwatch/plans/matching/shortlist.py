"""Generate top-k substitute candidates for the stale products in a single task's tile."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of each component in a substitute's score. Components range from 0 to 1.
SCORE_WEIGHTS = {
    "name_similarity": 0.6,
    "size_similarity": 0.15,
    "price_similarity": 0.15,
    "merit": 0.1,
}
SCORE_DIGITS = 9

# Scores that differ by more than this keep their order after rounding.
_SCORE_TOLERANCE = 2 * 10.0**-SCORE_DIGITS

# Words in more than this fraction of the offers are faster to count with a dense mask than with a posting list.
_COMMON_WORD_FRACTION = 1 / 32


def compute_weighted_score(
    **components: Column | np.ndarray | float,
) -> Column | np.ndarray | float:
    """Return the unrounded weighted sum of the score components."""
    return sum(components[name] * weight for name, weight in SCORE_WEIGHTS.items())


def generate_shortlists(
    products: pa.RecordBatch, num_offers: int, top_k: int
) -> Iterator[np.ndarray]:
    """Yield, for each stale product, the row indices of the offers that could rank in its ``top_k``.

    The first ``num_offers`` rows of ``products`` must be the available products, sorted by id, and the rest stale.
    Offers are scored in descending order of word overlap, stopping once no remaining offer can reach the top k.
    """
    count_overlaps = _build_word_overlap_counter(products["words"], num_offers)
    word_counts = products["words"].value_lengths().to_numpy()
    price = products["price"].fill_null(0).to_numpy()
    merit = products["merit"].to_numpy()
    units, quantities = products["pack"].flatten()
    size_codes = _factorize(products["size"])
    unit_codes = _factorize(units)
    quantity = np.nan_to_num(quantities.fill_null(1).to_numpy(), nan=1)

    def score_offers(row: int, offer_rows: np.ndarray, overlap: int) -> np.ndarray:
        same_unit, same_size = (
            (codes[offer_rows] == codes[row]) & (codes[row] > 0)
            for codes in (unit_codes, size_codes)
        )
        return compute_weighted_score(
            name_similarity=overlap
            / np.maximum(word_counts[offer_rows] + (word_counts[row] - overlap), 1),
            size_similarity=np.where(
                same_unit,
                _min_max_ratio(quantity[offer_rows], quantity[row]),
                same_size,
            ),
            price_similarity=_min_max_ratio(price[offer_rows], price[row]),
            merit=merit[offer_rows],
        )

    for row in range(num_offers, len(products)):
        overlaps = count_overlaps(row)
        candidates = np.empty(0, "int64")
        scores = np.empty(0)
        max_components = {
            "size_similarity": float(size_codes[row] > 0),
            "price_similarity": float(price[row] > 0),
            "merit": 1.0,
        }
        for overlap in range(int(overlaps.max(initial=0)), -1, -1):
            upper_bound = compute_weighted_score(
                name_similarity=overlap / max(int(word_counts[row]), 1),
                **max_components,
            )
            if np.count_nonzero(scores > upper_bound + _SCORE_TOLERANCE) >= top_k:
                break
            if len(offer_rows := np.flatnonzero(overlaps == overlap)):
                candidates = np.append(candidates, offer_rows)
                scores = np.append(scores, score_offers(row, offer_rows, overlap))
                top_indices = _select_top_k_indices(candidates, scores, top_k)
                candidates = candidates[top_indices]
                scores = scores[top_indices]
        yield candidates


def _select_top_k_indices(
    candidates: np.ndarray, scores: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the indices of the ``top_k`` scores and any that may tie after rounding. Exact ties favor earlier rows."""
    threshold = np.partition(scores, -top_k)[-top_k] if len(scores) > top_k else 0
    indices = np.flatnonzero(scores >= threshold - _SCORE_TOLERANCE)
    indices = indices[np.lexsort((candidates[indices], -scores[indices]))]
    negated_scores = -scores[indices]
    return indices[
        np.arange(len(indices)) - np.searchsorted(negated_scores, negated_scores)
        < top_k
    ]


def _build_word_overlap_counter(
    names: pa.ListArray, num_offers: int
) -> Callable[[int], np.ndarray]:
    """Return a function that counts the words a row's name shares with each of the first ``num_offers`` names."""
    word_ids = _factorize(names.flatten())
    name_offsets = names.offsets.to_numpy()
    offer_word_ids = word_ids[: name_offsets[num_offers]]
    postings = names.value_parent_indices().to_numpy()[
        np.argsort(offer_word_ids, kind="stable")
    ]
    doc_freqs = np.bincount(offer_word_ids, minlength=word_ids.max(initial=0) + 1)
    offsets = np.append(0, np.cumsum(doc_freqs))
    common_word_masks = {
        word_id: np.bincount(
            postings[offsets[word_id] : offsets[word_id + 1]], minlength=num_offers
        ).astype("uint8")
        for word_id in np.flatnonzero(
            doc_freqs > num_offers * _COMMON_WORD_FRACTION
        ).tolist()
    }

    def count_overlaps(row: int) -> np.ndarray:
        row_word_ids = word_ids[name_offsets[row] : name_offsets[row + 1]].tolist()
        overlaps = np.zeros(num_offers, np.min_scalar_type(len(row_word_ids)))
        for word_id in row_word_ids:
            if word_id in common_word_masks:
                overlaps += common_word_masks[word_id]
            else:
                overlaps[postings[offsets[word_id] : offsets[word_id + 1]]] += 1
        return overlaps

    return count_overlaps


def _factorize(strings: pa.Array) -> np.ndarray:
    """Encode each distinct string as an integer. Null and the empty string map to 0."""
    empty_first = pa.concat_arrays(
        [pa.array([""], strings.type), strings.fill_null("")]
    )
    return empty_first.dictionary_encode().indices.to_numpy()[1:]


def _min_max_ratio(values: np.ndarray, value: float) -> np.ndarray:
    return np.minimum(values, value) / np.maximum(values, value)
