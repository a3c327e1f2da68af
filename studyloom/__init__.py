"""Spark jobs for a longitudinal clinical study: survey loading, analytic views and the file ledger."""

__version__ = "0.1.0"
