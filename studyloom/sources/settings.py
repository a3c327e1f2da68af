"""Temporary Spark session configuration for jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def preferred_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark config values for the duration of a `with` block, without overriding any the user has set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
