"""Build, validate, apply and monitor points-based credit scorecards on Spark.

* ``sources``: declared schemas, CSV and Parquet inputs, table storage.
* ``functions``: SQL expression builders.
* ``operators``: DataFrame-in, DataFrame-out building blocks that take column names as arguments.
* ``plans``: the lender's jobs and reports, each a function of a session and a data directory.
* ``streaming``: jobs that incrementally update stored tables as rows arrive.
"""

__version__ = "0.1.0"
