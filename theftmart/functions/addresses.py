"""Parse addresses of the form ``city, postal code, country``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_substr,
    replace,
    size,
    split,
    substring,
    upper,
    when,
)

from theftmart.functions.text import strip

# Matches a full, standalone Canadian postal code and captures its area prefix.
_FULL_POSTAL_CODE = (
    r"(?<![A-Za-z0-9])([A-Za-z][0-9][A-Za-z]) ?[0-9][A-Za-z][0-9](?![A-Za-z0-9])"
)


def split_address(address: Column | str) -> Column:
    """Split on commas; return null unless there are exactly three parts, including empty ones."""
    parts = split(address, ",", 4)
    return when(size(parts) == 3, parts)


def city(parts: Column | str) -> Column:
    return strip(get(parts, 0))


def postal_prefix(parts: Column | str) -> Column:
    """Return the postal code's first three non-space characters, upper-cased but not validated."""
    return upper(substring(replace(get(parts, 1), lit(" ")), 1, 3))


def country(parts: Column | str) -> Column:
    return strip(get(parts, 2))


def embedded_postal_prefix(address: Column | str) -> Column:
    """Return the prefix of the first full postal code anywhere in the address, or null."""
    return upper(substring(regexp_substr(address, lit(_FULL_POSTAL_CODE)), 1, 3))
