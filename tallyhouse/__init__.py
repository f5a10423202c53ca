"""Business ETL on Spark: ingest, clean, score, load and report on deals, feedback and inventory."""

__version__ = "0.1.0"
