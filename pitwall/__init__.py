"""pitwall: motorsport timing, telemetry and weather analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that works over all
tracks at once; ``track`` is part of every grouping, window and join key.
Jobs in :mod:`pitwall.plans.jobs` read the raw tables from a folder of Parquet
files and return one result DataFrame each.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
