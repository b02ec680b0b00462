"""Decode HTML5 character references using Spark string functions."""

import re
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.common import let

_TOKEN_PATTERN = "[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)?"

# Legacy entities are also recognized without a semicolon. The longest match takes precedence.
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# Spark map lookups are linear scans, so put the legacy entities, which are the most common, first.
_ENTITY_MAP_ENTRIES = "\1".join(
    f"&{name}\2{html5[name]}"
    for name in sorted(html5, key=lambda name: name[:-1] not in html5)
)
_NAMED_ENTITY_MAP_SQL = "str_to_map('{}', '\1', '\2')".format(
    re.sub(r"['\\]", r"\\\g<0>", _ENTITY_MAP_ENTRIES)
)

# Numeric references 128 to 159 map to Windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_C1_REPLACEMENTS = "".join(unescape(f"&#{code};") for code in range(128, 160))
_HEX_DIGITS_SQL = r"""coalesce(
    conv(regexp_extract(piece, r'#0*([0-9]{1,7});?\z'), 10, 16),
    conv(regexp_extract(piece, r'(?i)#x0*([0-9a-f]{1,6});?\z'), 16, 16),
    '0')"""
# Zero, surrogates and out-of-range code points map to U+FFFD. The leading U+FEFF is a byte order mark for the decoder.
_CODE_POINT_SQL = rf"regexp_replace(lpad({_HEX_DIGITS_SQL}, 8, '0'), r'\A(?:0{{8}}|0000D[89A-F]..|(?!000|0010).+)', '0000FFFD')"
_NUMERIC_ENTITY_SQL = f"translate(decode(unhex('0000FEFF' || {_CODE_POINT_SQL}), 'UTF-32'), '{_C1_CONTROLS}', '{_C1_REPLACEMENTS}')"


def decode_entities(encoded: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric character references in a single pass, as a browser does.

    In an attribute, a name without a semicolon is left as is if it looks like a URL query parameter: ``?a=1&copy=2``.
    """
    legacy_pattern = f"&(?:{_LEGACY_ENTITY_PATTERN})" + (r"\z" if in_attribute else "")
    decode_token_sql = f"""piece ->
        CASE WHEN NOT startswith(piece, '&') THEN piece
             WHEN startswith(piece, '&#') THEN {_NUMERIC_ENTITY_SQL}
             ELSE aggregate(
                 array(piece, regexp_extract(piece, r'{legacy_pattern}', 0)),
                 string(NULL),
                 (found, name) -> coalesce(found, try_element_at({_NAMED_ENTITY_MAP_SQL}, name) || substr(piece, length(name) + 1)),
                 found -> coalesce(found, piece))
        END"""

    def decode_text(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
        return F.array_join(
            F.call_function("transform", tokens, F.expr(decode_token_sql)), ""
        )

    return let(
        encoded,
        lambda text: F.when(text.contains("&"), decode_text(text)).otherwise(text),
    )
