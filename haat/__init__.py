"""haat: marketplace analytics for a wholesale produce exchange, built on Spark.

Farmers offer produce, agents collect and deliver it, businesses order it and the hub
tracks stock and money.  Every report, document and table change of that business is a
function from DataFrames to DataFrames: reports are aggregates and joins, table changes
turn a log of requests into new table versions, and live views are Structured Streaming
jobs over the same logic.

Entry points that take ``(spark, root)`` live in :mod:`haat.entrypoints`.
"""

__version__ = "0.1.0"
