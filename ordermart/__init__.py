"""ordermart: an online marketplace's operational tables turned into a tested star schema on Spark.

The package is a set of plain functions over DataFrames:

* ``sources``   -- reading and writing: CSV, JDBC, the date-partitioned Parquet lake, the catalog.
* ``functions`` -- column expressions shared by the models (zoneless timestamps, latest event, ...).
* ``operators`` -- staging views, dimensions and facts, incremental upserts, data contracts,
  data tests and analytical reports.
* ``plans``     -- the end-to-end jobs: extract to the lake, load the raw layer, build the star
  schema, run the tests, replay a past date.
* ``streaming`` -- the sales fact and daily order counts maintained from a stream of orders.
"""

__version__ = "0.1.0"
