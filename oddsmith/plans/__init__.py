"""Credit scoring jobs and reports.

Each takes a Spark session and a data directory and returns a DataFrame. A module named
``<topic>_sql`` holds the DuckDB reference queries that the tests compare ``<topic>`` against.
"""
