"""Strict parsing of lines that must each contain a single JSON object."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.common import let, nesting_depths

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)"
# Matches an unquoted bracket and the text up to the next one. An unterminated string consumes the rest of the line.
_SEGMENT = rf'(?s)[{{}}\[\]](?:{_STRING}|[^"{{}}\[\]]++|".*)*+'
_FLAT_OBJECT = rf'(?s)\A[ \t\r\n]*+\{{(?:{_STRING}|[^"{{}}\[\]]++)*+\}}[ \t\r\n]*+\z'
_UP_TO_SCALAR = rf'(?s)\G((?:{_STRING}|[^":]++|:(?!\s*+{_SCALAR}))*+:\s*+)({_SCALAR})'
_CORRUPT_RECORD_COLUMN = "__corrupt__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def parse_json_object(line: Column, keys: Sequence[str]) -> Column:
    """Parse the top-level ``keys`` into a struct of strings. Return null unless the line is exactly one JSON object.

    Values other than strings and nulls keep their raw JSON text. ``from_json`` alone would rewrite ``2.50``
    as ``2.5``, which parses to a different price, and would ignore trailing content. The line is therefore split at
    its brackets first, and their nesting depths determine where the object ends and which values to quote. Most
    lines are flat objects and take a fast path that skips the split.
    """
    schema = ", ".join(f"`{name}` string" for name in (*keys, _CORRUPT_RECORD_COLUMN))

    def try_parse(text: Column) -> Column:
        return let(
            F.from_json(text, schema, _STRICT_JSON_OPTIONS),
            lambda fields: F.when(fields[_CORRUPT_RECORD_COLUMN].isNull(), fields),
        )

    def parse_segments(segments: Column, depths: Column) -> Column:
        ends_at_last_bracket = (
            F.array_position(F.slice(depths, 2, F.size(depths)), 0)
            == F.size(depths) - 1
        )
        is_single_object = ends_at_last_bracket & F.try_element_at(
            segments, F.lit(-1)
        ).rlike(r"\A\}[ \t\r\n]*\z")
        # Quoting masks syntax errors in nested values, so also validate the original line if it has any nesting.
        is_valid = (F.size(depths) == 2) | try_parse(line).isNotNull()
        return F.when(
            is_single_object & is_valid,
            try_parse(F.array_join(F.zip_with(segments, depths, _quote_segment), "")),
        )

    def parse_nested(segments: Column) -> Column:
        return let(
            nesting_depths(segments, _starts_with_open_bracket),
            lambda depths: parse_segments(segments, depths),
        )

    nested_result = let(F.regexp_extract_all(line, F.lit(_SEGMENT), 0), parse_nested)
    flat_result = try_parse(_quote_scalars(line))
    return F.when(line.rlike(_FLAT_OBJECT), flat_result).when(
        line.rlike(r"\A[ \t\r\n]*\{"), nested_result
    )


def _starts_with_open_bracket(stretch: Column) -> Column:
    return stretch.startswith("{") | stretch.startswith("[")


def _quote_scalars(text: Column) -> Column:
    return F.regexp_replace(text, _UP_TO_SCALAR, '$1"$2"')


def _quote_segment(stretch: Column, depth: Column) -> Column:
    """Quote and escape a segment so that every non-null top-level value becomes a JSON string."""
    top_level = _quote_scalars(stretch)
    nested = stretch
    for raw, escaped in _ESCAPES.items():
        nested = F.replace(nested, F.lit(raw), F.lit(escaped))
    return (
        F.when(depth == 0, top_level)
        .when(depth > 1, nested)
        .when(_starts_with_open_bracket(stretch), F.concat(F.lit('"'), nested))
        .otherwise(F.overlay(top_level, F.lit('"'), 2, 0))
    )
