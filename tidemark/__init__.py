"""tidemark: Spark-native news and market signal engine.

Turns landed news search hits, prediction-market trades and books, price
exports and macro series into clean, time-aligned feature tables. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
