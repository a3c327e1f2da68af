"""Shared DataFrame algorithms that are not built into Spark."""
