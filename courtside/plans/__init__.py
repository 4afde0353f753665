"""Batch jobs.  Each public job takes ``(spark, root)``, where ``root`` is the
folder holding the input tables, and returns a DataFrame; the DataFrame-level
steps they are made of are exported beside them for reuse."""
