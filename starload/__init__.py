"""starload: build and incrementally maintain a star-schema warehouse with Spark.

Source rows (a table, a JDBC relation or delivered CSV files) are extracted
above a stored bookmark into bronze, enriched into silver, and upserted into
Type 1 dimensions with stable surrogate keys and a fact table keyed by them.
Every step is a DataFrame operation, so Catalyst plans it and Spark runs it
partitioned; every stage is safe to rerun.
"""

__version__ = "0.1.0"
