"""Text helpers for delimited lines and hospital names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what a Java-style trim removes from both ends
# of a field (spaces, tabs, carriage returns and other control characters).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# One field of a comma-separated line: a sequence of quoted runs and characters
# that are neither comma nor quote.  A field starts at the line start or right
# after a comma, so commas inside quotes never split.  An unclosed quote runs to
# the end of the line.  Matching is linear in the line length.
_FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*+"|"[^"]*+$|[^,"]++)*+'

# Unicode white space as Python's str.strip() sees it: the White_Space property
# plus the information separators U+001C to U+001F.
_UNICODE_SPACE_ENDS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def trim_control(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends (tabs and CR included)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def csv_fields(line: Column) -> Column:
    """Split a line at commas outside double quotes; fields keep their quotes.

    An empty line has one empty field, and a trailing comma adds an empty field.
    A line without any quote is split at every comma, which is the same and
    much cheaper than the quote-aware pattern.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)) \
        .otherwise(F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 0))


def unquote_csv(field: Column) -> Column:
    """Remove the quotes of a fully quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) unquoted and trimmed; NULL when the line is shorter."""
    return trim_control(unquote_csv(F.get(fields, index)))


def csv_quote(col: Column) -> Column:
    """Quote a value for comma-separated text when it holds a comma, quote or line break."""
    needs = col.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(col)


def strip_unicode_space(col: Column) -> Column:
    """Strip Unicode white space (spaces, tabs, no-break spaces) from both ends."""
    return F.regexp_replace(col, _UNICODE_SPACE_ENDS, "")


def title_case(col: Column) -> Column:
    """Title case by runs of cased letters.

    In each maximal run of cased letters the first becomes title case and the
    rest lower case.  Any other character (digit, apostrophe, hyphen, space,
    combining mark) ends a run, so ``o'neil's 3rd`` becomes ``O'Neil'S 3Rd``.
    Spark's ``initcap`` alone restarts words only after spaces.
    """
    runs = F.regexp_extract_all(col, F.lit(r"\p{LC}+|\P{LC}+"), 0)
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(runs, lambda run: F.initcap(run)), ""))
