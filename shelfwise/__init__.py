"""shelfwise: cleaning, star modelling and reporting for scraped product listings on Spark.

The package is organised by role:

* ``functions``  -- column expressions (number and time parsing, derived features, markers)
* ``operators``  -- DataFrame -> DataFrame transformations (cleaning, star split, reports, ...)
* ``sources``    -- readers and writers (CSV, partitioned Parquet, warehouse tables)
* ``plans``      -- one entry point per named query, taking ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming jobs that keep the layers current as files arrive
"""

__version__ = "0.1.0"
