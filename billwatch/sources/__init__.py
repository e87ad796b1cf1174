"""Readers: named Parquet tables, delimited text files and the three line formats."""

from billwatch.sources.tables import read_table, read_text_lines, scan_csv
from billwatch.sources.lines import (
    REASONS,
    classify_billing_lines,
    load_stored_baseline,
    parse_labeled_lines,
    valid_billing,
)

__all__ = [
    "read_table", "read_text_lines", "scan_csv", "REASONS", "classify_billing_lines",
    "load_stored_baseline", "parse_labeled_lines", "valid_billing",
]
