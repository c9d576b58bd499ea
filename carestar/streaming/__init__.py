"""Structured Streaming jobs: file ingestion, visit counts and the fact stream.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived, then stops, and resumes from its checkpoint on the next run. Sinks are
written with ``foreachBatch`` into one folder per micro-batch id, overwritten on
replay, so a restart after a failure never adds a row twice.
"""
