"""Label and polarity conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def cast_label(text: Column) -> Column:
    """Training label text to an integer.

    Surrounding white space is ignored; an optionally signed digit run gives
    its value and ``d.ddd`` keeps its integer part; anything else is null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    pat = r"^([+-]?\d+)(\.\d*)?$"
    return F.when(F.regexp_like(trimmed, F.lit(pat)), F.regexp_extract(trimmed, pat, 1).try_cast("int"))


def polarity_integer(value: Column) -> Column:
    """A scored polarity (number or numeric string) cut toward zero; null if not numeric."""
    text = F.trim(value.cast("string"))
    number = F.when(F.regexp_like(text, F.lit(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")), text)
    # A decimal cast rounds, so the fraction is cut off first.
    whole = number.try_cast("decimal(38,10)")
    return F.when(whole < 0, F.ceil(whole)).otherwise(F.floor(whole))


def name_polarity(value: Column) -> Column:
    """Name a scored polarity for the store: 1 positive, 0 negative, others their text."""
    n = polarity_integer(value)
    return (
        F.when(n == 1, F.lit(POSITIVE))
        .when(n == 0, F.lit(NEGATIVE))
        .otherwise(n.cast("string"))
    )


def polarity_from_score(score: Column) -> Column:
    """0/1 model prediction as a stored polarity name."""
    return F.when(score == 1.0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
