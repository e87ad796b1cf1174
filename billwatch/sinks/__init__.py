"""Writers for the text formats the jobs exchange, and output completeness checks."""

from billwatch.sinks.text import (
    baseline_text,
    is_complete,
    labeled_text,
    write_baseline_text,
    write_counts_text,
    write_enriched_csv,
    write_labeled_text,
    write_quarantine,
    write_table,
)

__all__ = [
    "baseline_text", "is_complete", "labeled_text", "write_baseline_text", "write_counts_text",
    "write_enriched_csv", "write_labeled_text", "write_quarantine", "write_table",
]
