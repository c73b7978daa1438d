"""Spark jobs that turn crawled shop pages into a product catalogue."""

__version__ = "0.1.0"
