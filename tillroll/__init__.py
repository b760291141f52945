"""tillroll: an e-commerce sales pipeline on Spark.

Landed order, customer and transaction files flow through bronze (raw), silver (typed, cleaned,
deduplicated) and gold (summarised) tables.  Every job is a Spark DataFrame / SQL / Structured
Streaming plan; storage is Parquet tables in the session catalog.
"""

__version__ = "0.1.0"
