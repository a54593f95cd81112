"""Record linkage of hotel listings on Spark.

Two partners list the same hotels with different spellings, coordinates and
ratings and share no key. This package cleans the listings, blocks candidate
pairs on country, computes name, location and rating distances, trains and
evaluates a decision tree on known matches, and links the partners' lists.
Every job is a DataFrame plan; row-level work stays inside Spark SQL functions.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
