"""Intraday minute-bar backtesting and portfolio analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
windows, joins and aggregations, so it runs unchanged from a laptop to a large
cluster.  See the README for the module map.
"""

__version__ = "0.1.0"
