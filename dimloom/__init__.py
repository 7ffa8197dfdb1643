"""dimloom: dimensional-warehouse loading on Spark.

History facts from change events, star schemas with slowly changing
dimensions, incremental and stream-driven loads, landed-file ingestion and
data-quality checks, all as DataFrame functions.
"""
