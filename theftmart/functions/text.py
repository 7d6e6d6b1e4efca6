"""Clean and compare names, titles and colours."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

# Unicode whitespace plus the four information separators; the highest code point is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_LEADING_NUMBER_PATTERN = r"^\p{Nd}+ "
_NUMBER_ONLY_PATTERN = r"^\p{Nd}+\z"


def strip(text: Column | str) -> Column:
    """Strip surrounding whitespace. Unlike ``trim``, this covers tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def normalise(name: Column | str) -> Column:
    """Trim and lower-case a name for matching."""
    return lower(trim(name))


def without_model_year(title: Column | str) -> Column:
    """Remove a leading numeric token from a title; return null if the title is only digits."""
    has_words = ~regexp_like(title, lit(_NUMBER_ONLY_PATTERN))
    return when(has_words, regexp_replace(title, _LEADING_NUMBER_PATTERN, ""))


def words(text: Column | str) -> Column:
    """Tokenise text into lower-case words, returning an empty array for null."""
    lowered = lower(coalesce(text, lit("")))
    return array_remove(split(lowered, r"(?U)\W+"), "")


def join_colours(colours: Column | str) -> Column:
    """Join colours with commas, in order; return null if the array is null or contains a null."""
    has_no_nulls = size(array_compact(colours)) == size(colours)
    return when(has_no_nulls, array_join(colours, ","))


def split_colours(colours_csv: Column | str) -> Column:
    """Split a comma-separated string into distinct, normalised, non-empty colours."""
    colours = transform(split(colours_csv, ","), lambda colour: normalise(colour))
    return array_remove(array_distinct(colours), "")
