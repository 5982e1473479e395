"""Whole jobs over named tables: ingest, promotion, history and monitoring.

Each public function takes a Spark session and the folder that holds the
tables, and returns a DataFrame; jobs that write take their output folders as
arguments.
"""
