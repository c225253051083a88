"""Citation analytics on PySpark.

Turns raw traffic and parking citation exports, court report sheets and monthly
summary counts into attributed, classified and scored ticket facts, and derives
the trend, leaderboard, revenue and reconciliation tables that reporting needs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole chain and the work runs distributed.
"""

__version__ = "0.1.0"
