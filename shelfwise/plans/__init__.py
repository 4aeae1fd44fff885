"""Query entry points: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. SQL constants next to a query state
the same result in plain SQL over those tables and serve as its test oracle.
"""
