"""Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # JSON allows duplicate keys in an object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A few years of monthly partitions are faster to list on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Settings that can only be set at session startup. Jobs run unattended as many short queries,
# so reuse generated code across batches and disable per-column call site capture.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from the Spark configuration."""
    builder = SparkSession.builder.appName("heliospark").config(map=STARTUP_SETTINGS)
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding values that are already set."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
