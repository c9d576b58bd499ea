"""The warehouse tables and reports, composed from operators.

Every job function takes ``(spark, source_dir, ...)`` where ``source_dir`` is the
folder holding the raw tables, and returns a DataFrame; writing is left to the
caller or to the run functions in :mod:`carestar.plans.runs`.
"""
