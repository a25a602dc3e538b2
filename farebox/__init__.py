"""farebox: trip-record analytics on Spark.

Staging, conformed unions, revenue marts, incremental write strategies,
data-quality checks, nested-document normalisation and event-time windows
over taxi and for-hire trip data, written as DataFrame and Spark SQL plans.
"""

__version__ = "0.1.0"
