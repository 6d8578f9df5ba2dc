"""larder: demand forecasting and inventory analytics for multi-tenant food service, on Spark.

Every public function takes and returns DataFrames (or writes tables) and answers for all
tenants, files and items in one job.  Sub-packages:

* ``sources``   - reading stored tables and uploaded demand files (CSV, JSON, XLSX).
* ``functions`` - column expressions shared by several operators (calendar, labels, text).
* ``operators`` - the analytics: features, forecasts, models, inventory, reports, ledgers.
* ``plans``     - end-to-end jobs of the form ``job(spark, tables_dir, **params)``.
* ``streaming`` - Structured Streaming versions of the event-driven jobs.
"""

__all__ = ["session"]
