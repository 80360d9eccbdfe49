"""Column expressions for normalizing and formatting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

# An explicit character list compiles to a regex lookup table, which is five times faster than ranges.
NAME_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789-"


def clean_name(name: Column | str) -> Column:
    """Normalize a name for use as a join key: lowercase it and keep only a-z, 0-9 and hyphens.

    Null becomes an empty string, which also stops joins from re-evaluating the expression for a null check.
    """
    return regexp_replace(lower(coalesce(name, lit(""))), f"[^{NAME_CHARACTERS}]", "")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace. ``trim`` would leave tabs and carriage returns."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. A ``$`` anchor would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters, so that ``ho-oh mk2x`` becomes ``Ho-Oh Mk2X``."""

    def capitalise(token: Column) -> Column:
        capitalised = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"\A\p{LC}"), capitalised).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{LC}+|\P{LC}+"), 0)
    return array_join(transform(tokens, capitalise), "")


def format_decimal(number: Column, decimal_places: int) -> Column:
    """Format a number with the given number of decimal places and no thousands separators."""
    pattern = "0." + "0" * decimal_places if decimal_places else "0"
    return call_function("format_number", number.cast("double"), lit(pattern))


def url_id(url: Column) -> Column:
    """Extract the id from a URL like ``.../type/12/``; null unless the second-last segment is 1 to 9 digits."""
    segment = substring_index(substring_index(url, "/", -2), "/", 1)
    return when(
        url.contains("/") & full_match(segment, "[0-9]{1,9}"),
        segment.try_cast("bigint"),
    )
