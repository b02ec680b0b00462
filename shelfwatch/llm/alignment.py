"""Banded alignment of two sequences under edit distance.

Each column of the distance matrix is stored as two bit vectors marking its positive and negative vertical deltas
(Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999). Only
rows near the diagonal are stored, since a low-cost alignment must stay close to it (Ukkonen, 1985).
"""

from collections.abc import Hashable, Sequence

import numpy as np

# Number of columns to compute before advancing the row window.
_STRIPE_SIZE = 256
_NARROW_MARGIN = 32


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    shorter, longer = sorted((first, second), key=len)
    margin = (max_distance - len(longer) + len(shorter)) // 2
    if margin < 0:
        return False
    # Strip the common prefix, then reverse to strip the common suffix. Neither affects the distance.
    for _ in range(2):
        prefix_len = np.flatnonzero(shorter != longer[: len(shorter)]).min(
            initial=len(shorter)
        )
        shorter, longer = shorter[prefix_len:][::-1], longer[prefix_len:][::-1]
    # Try a narrow band first: it runs in linear time and is enough for most long near duplicates.
    margins = [_NARROW_MARGIN, margin] if 2 * margin > _STRIPE_SIZE else [margin]
    return any(
        banded_edit_distance(longer.tolist(), shorter.tolist(), m) <= max_distance
        for m in margins
    )


def banded_edit_distance(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], margin: int
) -> int:
    """Return an upper bound on the edit distance, no greater than the cost of any alignment within the band.

    The band extends ``margin`` beyond the diagonals through the start and end corners of the distance matrix.
    """
    # vp/vn and hp/hn mark the positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    top = height = top_cost = vp = vn = 0
    for column in range(0, len(shorter), _STRIPE_SIZE):
        stripe = shorter[column : column + _STRIPE_SIZE]
        shift = max(column - margin, 0) - top
        top_cost += (
            (vp % (1 << shift)).bit_count()
            - (vn % (1 << shift)).bit_count()
            + len(stripe)
        )
        top += shift
        window = longer[
            top : column + len(stripe) + len(longer) - len(shorter) + margin
        ]
        window_mask = (1 << len(window)) - 1
        new_rows_mask = window_mask >> (height - shift) << (height - shift)
        vp = vp >> shift | new_rows_mask
        vn = vn >> shift
        height = len(window)

        match_masks = dict.fromkeys(stripe, 0)
        for row, symbol in enumerate(window):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in stripe:
            matches = match_masks[symbol]
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = (vn | ((d0 | vp) ^ window_mask)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ((d0 | hp) ^ window_mask)) & window_mask
            vn = hp & d0 & window_mask
    return top_cost + vp.bit_count() - vn.bit_count() + len(longer) - top - height
