"""Numbers as the billing text writes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number the way Java's Double.parseDouble reads it: optional sign,
# digits with an optional point, optional exponent, optional trailing d or f
# (either case); or NaN / Infinity.  Thousands separators, currency suffixes,
# "N/A" and hexadecimal forms are not numbers.
JAVA_NUMBER_PATTERN = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)$"


def is_java_number(text: Column) -> Column:
    """True when the (already trimmed) text is a number; NULL text is not."""
    return F.coalesce(text.rlike(JAVA_NUMBER_PATTERN), F.lit(False))


def parse_java_double(text: Column) -> Column:
    """The double value of a number text, NULL when it is not a number."""
    stripped = F.regexp_replace(text, "[fFdD]$", "")
    return F.when(is_java_number(text), stripped.try_cast("double"))


def round_half_away(col: Column, digits: int = 6) -> Column:
    """Round half away from zero to ``digits`` decimals; NaN and infinities pass through."""
    return F.round(col, digits)


def format_fixed(col: Column, digits: int = 6) -> Column:
    """Fixed-point text with a decimal point; NaN and Infinity are spelled so."""
    return F.format_string(f"%.{digits}f", col)


# A stored statistic: a number as above, or NaN / Inf / Infinity in any case,
# since stored baselines may come from writers that spell NaN as "nan".
STAT_NUMBER_PATTERN = r"^[+-]?(?:(?i:nan|inf|infinity)|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)$"


def is_stat_number(text: Column) -> Column:
    """True when a stored statistic's text is a number (NaN in any case allowed)."""
    return F.coalesce(text.rlike(STAT_NUMBER_PATTERN), F.lit(False))


def parse_stat_double(text: Column) -> Column:
    """The double value of a stored statistic, NULL when it is not a number."""
    stripped = F.regexp_replace(text, "(?<=[0-9.])[fFdD]$", "")
    return F.when(is_stat_number(text), stripped.try_cast("double"))
