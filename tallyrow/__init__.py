"""tallyrow: rule-based batch and streaming jobs on Spark.

Three families of tables are covered:

* password attempts checked against a character policy,
* console sessions cut at a stop command,
* game event logs (sessions, tiers, points) and board snapshots
  (occupancy, fits, clears, upserts).

Operators take and return DataFrames and trigger no actions; the jobs in
``tallyrow.plans`` and ``tallyrow.streaming`` wire them to tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
