"""Taxi trip reports, maintenance jobs, analyses and streaming tables on Apache Spark."""

__version__ = "0.1.0"
