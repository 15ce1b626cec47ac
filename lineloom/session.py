"""SparkSession configuration. Results do not depend on these settings, so you can also use your own session."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loops and micro-batches rerun the same plans, so keep their generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every response id, so it must not be limited by the JVM heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Adaptive query execution regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

_active_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` adds to or overrides them."""
    builder = SparkSession.builder.appName("lineloom").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting.

    Contexts may nest or overlap across threads; the last one to exit restores the original value.
    """
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key),
        )
        _active_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop((spark, key))
            if ref_count > 1:
                _active_overrides[spark, key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)
