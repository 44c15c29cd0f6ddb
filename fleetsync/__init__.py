"""fleetsync: track offline printers from daily CSV snapshots on Spark.

A monitoring service exports, once a day, the complete list of printers that
have been offline for more than 72 hours. fleetsync validates and cleans each
snapshot, then either synchronises a current-state table with it (delete the
printers that came back online, update the ones still offline, insert the new
ones) or appends new outages to a history table. Reports, maintenance jobs and
file-drop streams work on those tables.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so Catalyst plans, prunes and pushes them down.
"""

__all__ = ["schema"]
