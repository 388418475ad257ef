"""Spacecraft and debris tracking on Apache Spark: catalogs, orbits, position feeds, analytics."""

__version__ = "0.1.0"
