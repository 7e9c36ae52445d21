"""Spark pipeline that joins aircraft positions with city weather, from raw feeds to published tables."""

__version__ = "0.1.0"
