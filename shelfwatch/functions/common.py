"""Shared column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if several branches reference it."""
    return F.transform(F.array(value), func)[0]


def first_capture(text: Column | str, pattern: str) -> Column:
    """Return the first match's capture group, possibly empty. Unlike ``regexp_extract``, return null on no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def nesting_depths(brackets: Column, is_opening: Callable[[Column], Column]) -> Column:
    """Return the number of enclosing pairs for each element of ``brackets``. Matching brackets have the same depth.

    Spark has no cumulative sum over arrays, but none is needed: a bracket at index p with index n among brackets of
    its type (opening or closing) is preceded by n of that type and p - n of the other.
    """

    def pack_key(position: Column, depth: Column) -> Column:
        return F.shiftleft(position.cast("bigint"), 32) + depth

    def compute_depths(signed_positions: Column) -> Column:
        opening = F.transform(
            F.filter(signed_positions, lambda p: p >= 0),
            lambda p, n: pack_key(p, 2 * n - p),
        )
        closing = F.transform(
            F.filter(signed_positions, lambda p: p < 0),
            lambda p, n: pack_key(-1 - p, -2 - p - 2 * n),
        )
        return F.transform(
            F.sort_array(F.concat(opening, closing)),
            lambda key, p: key - pack_key(p, F.lit(0)),
        )

    return let(
        F.transform(
            brackets,
            lambda bracket, p: F.when(is_opening(bracket), p).otherwise(-1 - p),
        ),
        compute_depths,
    )
