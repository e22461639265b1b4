"""Text cleaning and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    translate,
    unhex,
    when,
)

# Words are delimited by spaces, tabs, line feeds and all ASCII punctuation except the apostrophe.
WORD_DELIMITERS = " \t\n" + string.punctuation.replace("'", "")
_WORD = "[^" + "".join(f"\\x{ord(char):02x}" for char in WORD_DELIMITERS) + "]+"

# The lookbehind ensures each interior whitespace run is tried only once, keeping the scan linear.
_SPACE = r"[\s\x1c-\x1f]"
_OUTER_SPACE = rf"(?U)\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"

# Arabic-Indic digits followed by Persian digits.
_EASTERN_DIGITS = "٠١٢٣٤٥٦٧٨٩" "۰۱۲۳۴۵۶۷۸۹"
_INTEGER = r"\A[+-]?[0-9]++(?:_[0-9]++)*+\z"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def strip(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    return regexp_replace(text, _OUTER_SPACE, "")


def words(text: Column | str) -> Column:
    """Tokenize the full text into lowercase words, in order. Null yields an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(_WORD), 0)


def digest(text: Column | str) -> Column:
    """Return a binary SHA-256 digest for comparing texts without shuffling or storing them."""
    return unhex(sha2(text, 256))


def clean_title(title: Column | str) -> Column:
    """Remove ASCII double quotes and outer whitespace from a feed title. Null becomes empty."""
    return strip(replace(null_to_empty(title), lit('"')))


def clean_id(element_id: Column | str) -> Column:
    """Extract the comment ID from its element's ``id`` attribute. Null becomes empty."""
    return replace(null_to_empty(element_id), lit("comment-"))


def read_integer(text: Column | str) -> Column:
    """Parse a signed 64-bit integer in ASCII, Arabic-Indic or Persian digits; null if invalid."""
    normalized = translate(strip(text), _EASTERN_DIGITS, string.digits * 2)
    return when(
        normalized.rlike(_INTEGER), replace(normalized, lit("_")).try_cast("bigint")
    )
