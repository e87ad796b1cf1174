"""Column expressions: all built from Spark's own functions, so they run in the JVM."""

from billwatch.functions.text import (
    csv_field,
    csv_fields,
    csv_quote,
    strip_unicode_space,
    title_case,
    trim_control,
    unquote_csv,
)
from billwatch.functions.numbers import (
    is_java_number,
    parse_java_double,
    round_half_away,
    format_fixed,
)
from billwatch.functions.dates import month_start, valid_year_month, year_month_of

__all__ = [
    "csv_field", "csv_fields", "csv_quote", "strip_unicode_space", "title_case",
    "trim_control", "unquote_csv", "is_java_number", "parse_java_double",
    "round_half_away", "format_fixed", "month_start", "valid_year_month", "year_month_of",
]
