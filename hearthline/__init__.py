"""Hearthline: property-listing extraction, storage and market analytics on Apache Spark."""

__version__ = "0.1.0"
