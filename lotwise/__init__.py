"""Vehicle-listing analytics on Spark: ingest, clean, price, publish and quote."""

__version__ = "0.1.0"
