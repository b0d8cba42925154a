"""Price analytics and forecasting for collectible-card catalogs, built on Spark.

The package turns landed card-feed responses, stored chart pages and Parquet
price histories into a maintained card registry and a monthly feature table,
trains a three-month price forecaster with Spark MLlib, and answers catalog,
search, market and mover questions.  Every operator is a function from
DataFrames to DataFrames; the jobs in ``pricepanel.plans`` read the stored
tables from a folder and compose them.

Layout:

- ``sources``: declared schemas, table scans, feed and page parsing, writers.
- ``functions``: column-level helpers (exact means, half-up rounding, slugs).
- ``operators``: catalog, indicators, market, registry, ingestion, history,
  search and forecast operators.
- ``plans``: jobs that take ``(spark, tables_dir)`` and return a DataFrame.
- ``streaming``: the daily price append as a Structured Streaming query.
"""

__all__ = ["session"]
