"""Parse numbers and timestamps from product card text. Unparseable text returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_PLAIN_PRICE_PATTERN = r"\A([0-9]+)(?:[.,]([0-9]{1,2}))?€\z"
_STARS_PATTERN = r"\A([0-4](?:[.,][0-9]+)?|5(?:[.,]0+)?)/5\z"
_PACK_SIZE_PATTERN = (
    r"(?<![0-9])(?:([0-9]++)x)?([0-9]++(?:[.,][0-9]++)?)(kg|g|ml|cl|l)\z"
)


def price_digits(text: Column | str) -> Column:
    """Concatenate a price's ASCII digits into an int: 123450 for ``1 234,50 €``, but 3 for ``3 €``."""
    return F.regexp_replace(text, "[^0-9]+", "").try_cast("int")


def price_cents(text: Column | str) -> Column:
    """Parse a price into cents. The text must contain only a single euro amount."""
    normalized = F.regexp_replace(text, r"[ \u00a0\u202f]", "")
    euros = F.regexp_extract(normalized, _PLAIN_PRICE_PATTERN, 1)
    cents = F.rpad(F.regexp_extract(normalized, _PLAIN_PRICE_PATTERN, 2), 2, "0")
    return F.when(euros != "", F.concat(euros, cents).try_cast("bigint"))


def review_count(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as an int. Unlike a cast, this rejects surrounding whitespace."""
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("int"))


def run_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def star_value(text: Column | str) -> Column:
    """Parse a star rating, e.g. 4.5 for ``4,5/5``. Ratings above five return null."""
    return _parse_decimal(F.regexp_extract(text, _STARS_PATTERN, 1))


def pack_size(text: Column | str) -> Column:
    """Parse a trailing pack size into ``base_unit`` (kg or l) and ``quantity``: 1.98 l for ``lot de 6 x 33 cL``."""
    normalized = _normalize_text(text)
    count, amount, unit = (
        F.regexp_extract(normalized, _PACK_SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    per_base_unit = (
        F.when(unit.isin("g", "ml"), 1000).when(unit == "cl", 100).otherwise(1)
    )
    quantity = (
        F.coalesce(_parse_decimal(count), F.lit(1))
        * _parse_decimal(amount)
        / per_base_unit
    )
    base_unit = F.when(unit.isin("g", "kg"), "kg").otherwise("l")
    return F.when(
        quantity > 0, F.struct(base_unit.alias("base_unit"), quantity.alias("quantity"))
    )


def size_label(text: Column | str) -> Column:
    """Return a canonical size label: ``0.5 kg`` for both ``500g`` and ``2 x 250 g``, or an empty string for null."""
    pack = pack_size(text)
    quantity_label = F.concat(
        pack["quantity"].cast("float").cast("string"), F.lit(" "), pack["base_unit"]
    )
    return F.coalesce(quantity_label, _normalize_text(text), F.lit(""))


def _normalize_text(text: Column | str) -> Column:
    return F.regexp_replace(F.lower(text), r"[\x00-\x20\xa0]", "")


def _parse_decimal(digits: Column) -> Column:
    return F.when(digits != "", F.translate(digits, ",", ".").try_cast("double"))
