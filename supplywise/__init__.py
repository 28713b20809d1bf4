"""Supply-chain analytics on Spark.

Inventory health, on-time-in-full and fill rates, vendor scores, warehouse
performance, demand forecasts, safety stock, cost-minimising reorder points,
alerts, type-2 histories and data-quality checks, written as DataFrame
operations over ERP-style tables.

Layout:

* ``sources``   -- reading raw tables with declared schemas, policy tables,
  saved artifacts and publishing outputs.
* ``functions`` -- ``Column`` builders: business rules, aggregate metrics,
  the standard normal distribution and distributed ranking helpers.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations (staging,
  marts, replenishment, vendors, forecasting, histories, checks).
* ``plans``     -- jobs that read a folder of raw tables and run operators,
  each taking ``(spark, root)``.
* ``streaming`` -- Structured Streaming versions of two marts.
"""

__version__ = "0.1.0"
