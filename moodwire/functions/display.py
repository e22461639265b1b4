"""Number and label formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    regexp_replace,
    rint,
    shiftright,
    try_divide,
    when,
)

# Arabic display name for each label.
ARABIC_LABELS = {"positive": "إيجابي", "negative": "سلبي", "neutral": "محايد"}

# Mean reaction score thresholds (exclusive) for showing a topic in green or yellow.
GREEN_ABOVE = 0.6
YELLOW_ABOVE = 0.4

# Any fractional part >= 1/128 is an exact multiple of 2**-59, and ten times its fixed-point value
# still fits in 64 bits.
_FRACTION_BITS = 59


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even at two decimal places."""
    return rint(try_divide(part, total) * 100 * 100) / 100


def one_decimal(value: Column) -> Column:
    """Format a double's exact binary value to one decimal place, rounding half away from zero.

    This matches browser formatting: 0.35 is stored as slightly less than 0.35 and gives "0.3",
    whereas Spark's ``round`` uses the decimal representation and gives 0.4.
    """
    integer_part = floor(F.abs(value))
    scaled_fraction = ((F.abs(value) - integer_part) * 2.0**_FRACTION_BITS).cast(
        "bigint"
    )
    tenths = shiftright(
        scaled_fraction * 10 + 2 ** (_FRACTION_BITS - 1), _FRACTION_BITS
    )
    return concat(
        when(value < 0, "-").otherwise(""),
        (integer_part + (tenths == 10).cast("bigint")).cast("string"),
        lit("."),
        (tenths % 10).cast("string"),
    )


def engagement_band(mean_score: Column) -> Column:
    """Map a topic's mean reaction score to a colour. Null maps to red."""
    return (
        when(mean_score > GREEN_ABOVE, "green")
        .when(mean_score > YELLOW_ABOVE, "yellow")
        .otherwise("red")
    )


def localize(text: Column) -> Column:
    """Replace every English label in the text (case-insensitive) with its Arabic name."""
    for label, arabic_name in ARABIC_LABELS.items():
        text = regexp_replace(text, f"(?i){label}", arabic_name)
    return text
