"""Market prices, forecasts and news sentiment on Apache Spark."""

__version__ = "0.1.0"
