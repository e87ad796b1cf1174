"""Structured Streaming versions of the billing and admissions jobs.

Sources are folders where files arrive.  Every query keeps its progress in a
checkpoint folder, so a restart after a stop neither loses nor repeats input,
and every sink is exactly-once: Spark's file sink with its commit log, or a
``foreachBatch`` write keyed by the batch id, which a re-executed batch
overwrites instead of appending twice.
"""
