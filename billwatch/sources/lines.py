"""Parsing of the three text line formats the anomaly jobs exchange.

* Billing lines: enriched admission records as comma-separated text, at least
  17 fields; field 5 is the admission date, 9 the amount, 15 the cleaned
  hospital name and 16 the region.
* Stored baseline lines: ``region,YYYY-MM,mean,std_dev``.
* Labeled lines: ``region,YYYY-MM,amount,z_score,flag``.

All parsing is narrow (no shuffle) and uses Spark's built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.functions.dates import year_month_of
from billwatch.functions.numbers import (
    is_java_number,
    is_stat_number,
    parse_java_double,
    parse_stat_double,
)
from billwatch.functions.text import csv_field, csv_fields
from billwatch.operators.baseline import last_wins

MALFORMED_LINE = "MALFORMED_LINE"
INVALID_FIELDS = "INVALID_FIELDS"
INVALID_BILLING_AMOUNT = "INVALID_BILLING_AMOUNT"
# Reject reasons of a billing line, in the order the rules are tried.
REASONS = (MALFORMED_LINE, INVALID_FIELDS, INVALID_BILLING_AMOUNT)

BILLING_MIN_FIELDS = 17
DATE_FIELD, AMOUNT_FIELD, HOSPITAL_FIELD, REGION_FIELD = 5, 9, 15, 16


def classify_billing_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = True,
                           with_hospital: bool = False, fields: dict[str, int] | None = None) -> DataFrame:
    """Add the parsed fields and the reject reason to every billing line.

    Adds ``field_count``, ``reason`` (first failing rule: fewer than 17 fields,
    then an empty region or a date under 7 characters, then an amount that is
    not a number; NULL for a valid line) and, for valid lines only,
    ``region``, ``admission_date``, ``year_month`` and ``amount`` (NULL on
    rejected lines).  ``hospital`` (field 15) and any other ``fields``, given by
    name and number, are added on request.  Other
    input columns pass through; ``line`` is dropped unless ``keep_line``.
    """
    extra = {**({"hospital": HOSPITAL_FIELD} if with_hospital else {}), **(fields or {})}
    tokens = lines.withColumn("_fields", csv_fields(F.col(line_col)))
    count = F.size("_fields")
    date = csv_field(F.col("_fields"), DATE_FIELD)
    amount_text = csv_field(F.col("_fields"), AMOUNT_FIELD)
    region = csv_field(F.col("_fields"), REGION_FIELD)
    staged = tokens.select("*", count.alias("field_count"), date.alias("_date"),
                           amount_text.alias("_amount_text"), region.alias("_region"),
                           *[csv_field(F.col("_fields"), number).alias(f"_{name}") for name, number in extra.items()])
    staged = staged.withColumn("reason", reason_from(staged))
    ok = F.col("reason").isNull()
    parsed = [
        F.col("field_count"),
        F.when(ok, F.col("_region")).alias("region"),
        F.when(ok, F.col("_date")).alias("admission_date"),
        F.when(ok, year_month_of(F.col("_date"))).alias("year_month"),
        F.when(ok, parse_java_double(F.col("_amount_text"))).alias("amount"),
        *[F.when(ok, F.col(f"_{name}")).alias(name) for name in extra],
        F.col("reason"),
    ]
    passthrough = [c for c in lines.columns if keep_line or c != line_col]
    # The parsed columns leave through a one-row generator.  A filter on them
    # (say, valid lines only) then stays above the generator instead of being
    # pushed down with the whole parse inlined, which would tokenize every
    # line twice.
    return staged.select(*passthrough, F.inline(F.array(F.struct(*parsed))))


def reason_from(staged: DataFrame) -> Column:
    """The first failing rule of a staged billing line (see classify_billing_lines)."""
    return (F.when(F.col("field_count") < BILLING_MIN_FIELDS, F.lit(MALFORMED_LINE))
            .when((F.col("_region") == "") | (F.length("_date") < 7), F.lit(INVALID_FIELDS))
            .when(~is_java_number(F.col("_amount_text")), F.lit(INVALID_BILLING_AMOUNT)))


def valid_billing(lines: DataFrame, with_hospital: bool = False, fields: dict[str, int] | None = None) -> DataFrame:
    """Only the valid billing lines, with line_id, region, year_month, amount and the ``fields`` asked for."""
    parsed = classify_billing_lines(lines, keep_line=False, with_hospital=with_hospital, fields=fields)
    cols = ["line_id", "region", "year_month", "amount"] + (["hospital"] if with_hospital else []) + list(fields or {})
    return parsed.where(F.col("reason").isNull()).select(*cols)


def parse_stored_baseline(baseline_lines: DataFrame, line_col: str = "line", order_col: str = "line_no",
                          group: str = "region") -> DataFrame:
    """Type every stored baseline line: ``order_col``, the group, year_month, mean and std_dev.

    Lines with fewer than 4 fields are skipped.  Group and month are fields 0
    and 1, mean and std_dev fields 2 and 3, all trimmed; further fields are
    ignored.  Statistics may spell NaN and Infinity in any case.  A line of 4+
    fields whose mean or std_dev is not a number fails the load: the check is
    tied to the key columns, so no query can prune it away.
    """
    fields = baseline_lines.select(order_col, csv_fields(F.col(line_col)).alias("_f"))
    usable = fields.where(F.size("_f") >= 4)
    mean_text, std_text = csv_field(F.col("_f"), 2), csv_field(F.col("_f"), 3)
    numbers_ok = is_stat_number(mean_text) & is_stat_number(std_text)
    failure = F.raise_error(F.concat(F.lit("stored baseline line has a non-numeric statistic: "),
                                     F.array_join(F.col("_f"), ",")))
    return usable.select(
        order_col,
        F.when(numbers_ok, csv_field(F.col("_f"), 0)).otherwise(failure).alias(group),
        csv_field(F.col("_f"), 1).alias("year_month"),
        parse_stat_double(mean_text).alias("mean"),
        parse_stat_double(std_text).alias("std_dev"),
    )


def load_stored_baseline(baseline_lines: DataFrame, line_col: str = "line", order_col: str = "line_no",
                         group: str = "region") -> DataFrame:
    """Load stored baseline text into one typed row per group and month.

    A later line (larger ``order_col``) replaces an earlier one with the same
    key; see :func:`parse_stored_baseline` for the rules of a line.
    """
    typed = parse_stored_baseline(baseline_lines, line_col, order_col, group)
    return last_wins(typed, (group, "year_month"), order_col, ("mean", "std_dev"))


LABELED_MIN_FIELDS = 5


def parse_labeled_lines(labeled_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``field_count``, trimmed ``region`` and ``flag`` and the counting rules.

    ``reason`` is MALFORMED_LINE for lines of fewer than 5 fields (empty lines
    included), else NULL.  ``counted`` is true when the trimmed flag equals
    ``true`` in any case; ``1``, ``yes`` and other values are not counted and
    not rejected.  Fields 1 to 3 are never checked.
    """
    tokens = labeled_lines.withColumn("_f", csv_fields(F.col(line_col)))
    ok = F.size("_f") >= LABELED_MIN_FIELDS
    flag = csv_field(F.col("_f"), 4)
    return tokens.select(
        *labeled_lines.columns,
        F.size("_f").alias("field_count"),
        F.when(ok, csv_field(F.col("_f"), 0)).alias("region"),
        F.when(ok, flag).alias("flag"),
        (ok & F.coalesce(F.lower(flag) == "true", F.lit(False))).alias("counted"),
        F.when(~ok, F.lit(MALFORMED_LINE)).alias("reason"),
    )
