"""barcast: daily market-bar ingestion, return features and per-symbol forecasting on Spark.

Every operator takes and returns DataFrames keyed by ``symbol`` so that one job
covers all symbols at once.  ``barcast.plans`` holds the runnable jobs, each a
function of ``(spark, root)`` where ``root`` is a folder of Parquet tables.
"""

__version__ = "0.1.0"
