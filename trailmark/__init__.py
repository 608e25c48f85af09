"""Clickstream analytics on Spark.

trailmark lands web events into a date-partitioned Parquet lake, reads the
older JSON lake, cleans and deduplicates events, checks data quality, and
builds a small star schema (pageview facts, user and page dimensions, an
interaction fact) plus a daily engagement report and many audit and
engagement reports derived from them. Every step is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
