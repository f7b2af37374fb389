"""Job-vacancy ingestion, cleaning and labour-market analytics on Apache Spark."""

__version__ = "0.1.0"
