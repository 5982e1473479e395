"""millrace: turn folders of CSV production records into clean, keyed tables on Spark.

The package reads object listings and object text, recognises each file's record
family, validates and repairs headers, drops invalid, repeated and incomplete rows,
stages the rest, and upserts them into production tables.  Every step is a
DataFrame transformation, so the same code runs on one laptop core or a cluster.
"""

__all__ = ["registry", "session"]
