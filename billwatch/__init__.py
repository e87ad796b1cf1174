"""billwatch: find unusual billing amounts in large tables of records, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators and a few composed
jobs.  Billing lines are parsed and validated, a mean and population standard
deviation is fitted per region and month, every line is scored against that
baseline and flagged when its z-score reaches the threshold, and flags are
counted per region.  Enrichment standardizes hospital names and spreads the
hospitals over regions in proportion to population.  Reports, data-quality
tables and streaming variants sit on top of the same operators.
"""

__version__ = "0.1.0"
