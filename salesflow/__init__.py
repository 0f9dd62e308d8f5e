"""salesflow: weekly retail sales analytics as Spark DataFrame jobs.

The package turns wide weekly sales exports and a staged weekly feed into a
typed fact table, audits and filters it, publishes sales reports and fits
least-squares revenue models.  Every operator is a `DataFrame -> DataFrame`
function built on Spark's DataFrame API so Catalyst can push filters to the
scan, prune columns and plan the shuffles.
"""

__version__ = "0.1.0"
