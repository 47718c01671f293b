"""freightline: logistics analytics on Spark.

Raw aircraft-position snapshots and daily shipment exports are landed in a Bronze
layer, decoded and validated into Silver tables, and aggregated into Gold KPI tables
served as SQL views. Every transform is a DataFrame -> DataFrame function built from
native Spark expressions, so the same code runs in batch jobs and in Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
