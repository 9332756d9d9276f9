"""fadewatch: disengagement analytics for retail-bank activity data on Apache Spark.

The package turns raw bank tables (accounts, dispositions, cards, loans and
bookings) into a leakage-safe feature table with one row per account and
monthly snapshot, fits and compares classifiers with Spark ML, and turns risk
scores into targeting, economics, segment and action reports.  Every job is a
DataFrame / Spark SQL plan; nothing is pulled through the driver except
results whose size is bounded by a parameter (grid rows, fractions, levels).
"""

from fadewatch.config import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
