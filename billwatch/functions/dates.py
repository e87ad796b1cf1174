"""Month keys.  Billing dates are text and are never parsed for grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def year_month_of(date_text: Column) -> Column:
    """The period of a date text: its first 7 characters, unparsed."""
    return F.substring(date_text, 1, 7)


def valid_year_month(ym: Column) -> Column:
    """True when the period is four digits, a hyphen and a month 01-12."""
    return F.coalesce(ym.rlike(_YEAR_MONTH), F.lit(False))


def month_start(ym: Column) -> Column:
    """First day of a valid ``YYYY-MM`` period as a DATE, else NULL."""
    return F.when(valid_year_month(ym), F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def previous_month(ym: Column) -> Column:
    """The calendar month before a valid ``YYYY-MM`` period, else NULL."""
    return F.date_format(F.add_months(month_start(ym), -1), "yyyy-MM")


def timestamp_month(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp without time zone, with no zone shift."""
    return F.date_format(ts, "yyyy-MM")
