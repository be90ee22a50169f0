"""Profile large collections of tables with little or no metadata using Apache Spark."""

__version__ = "0.1.0"
