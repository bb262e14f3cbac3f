"""Weather, air quality and solar data on Spark: a batch warehouse, a live store and reports on both."""

__version__ = "0.1.0"
