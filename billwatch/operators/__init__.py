"""DataFrame operators of the anomaly jobs, enrichment and reports."""
