"""Spark session creation and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These affect performance only, never results, and can be set on a running session.
_TUNING_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which makes scoring four times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up this run's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Folds, years and batches repeat the same plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site costs milliseconds for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default tuning settings to a running session without overriding values already set."""
    for key, value in _TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value within a ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        # When blocks overlap across threads, only the one that changed the value restores it.
        if previous_value != value:
            spark.conf.set(key, previous_value)


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("panelrisk").config(
        map={**_STARTUP_CONF, **(extra_conf or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )
