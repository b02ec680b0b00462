"""Normalize and tokenize brand and product names for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize_name(name: Column | str) -> Column:
    """Split a name into tokens of letters and decimal digits, NFKD-normalized, lowercased and stripped of accents.

    Spark has no Unicode normalization function, so this calls its bundled ICU library.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), name, F.lit(True)
    )
    unaccented = F.regexp_replace(F.lower(decomposed), r"\p{M}", "")
    return F.when(
        F.isnotnull(name), F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def plain_form(name: Column | str) -> Column:
    """Concatenate the tokens from ``tokenize_name`` without a separator."""
    return F.array_join(tokenize_name(name), "")


def words(name: Column | str) -> Column:
    """Split on ASCII whitespace and return the distinct lowercase tokens in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"\S+"), 0))
