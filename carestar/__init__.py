"""carestar: a Spark-native medallion warehouse for behavioural-health clinic feeds.

Raw CSV feeds (patients, practitioners, branches, appointments, assessments and
treatments) are loaded into append-only raw tables, copied to bronze, cleansed
row by row into silver and refined into a gold star schema: type-2 slowly
changing dimensions, lookup dimensions and insert-only facts with
point-in-time keys.

Subpackages:

* ``functions``  -- Column -> Column cleansing and hashing rules.
* ``operators``  -- DataFrame -> DataFrame building blocks (deduplication,
  dense surrogate keys, SCD2, point-in-time and lookup joins, graph labels).
* ``sources``    -- feed tables, the landing area, CSV line parsing, the
  load ledger and the landing manifest.
* ``plans``      -- the warehouse tables and reports composed from operators.
* ``streaming``  -- Structured Streaming jobs over feed files and loads.
"""

__all__ = ["config", "runtime", "schemas"]
