"""Card-transaction ingestion, versioned fraud features and fraud analytics on Apache Spark."""

__version__ = "0.1.0"
