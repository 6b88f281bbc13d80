"""Spark-native analytics for consumer-finance complaints.

The package loads complaint records from a daily JSON feed into a landing
table, types and classifies them, models them as a star schema (date,
product, company, geography and issue dimensions around one fact table),
runs declarative data checks, answers dashboard reports and turns crawled
web pages into Markdown snapshots. Every job is a DataFrame plan that Spark
partitions and optimizes; Python only composes the plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
