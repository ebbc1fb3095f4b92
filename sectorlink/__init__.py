"""Build crosswalks between industry classifications and apply them to large tables with Spark."""

__version__ = "0.1.0"
