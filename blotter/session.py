"""Spark session helpers: session creation for the CLI, scoped config overrides and concurrent actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every column takes longer than planning most micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keyed by (session, setting, value): the number of active overrides, and the value to restore after the last one.
_setting_ref_counts: Counter[tuple] = Counter()
_previous_settings: dict[tuple, str | None] = {}
_settings_lock = Lock()


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``.

    These settings do not affect results, so the library also works with an externally created session.
    """
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def defaults(
    spark: SparkSession, settings: Mapping[str, object], insist: bool = False
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set. With ``insist``, override user values too.

    Contexts may overlap across threads: a setting is restored only when the last context using it exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, str(value), insist))
        yield


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: str, insist: bool
) -> Iterator[None]:
    key = (spark._jsparkSession.hashCode(), name, value)
    with _settings_lock:
        if not _setting_ref_counts[key]:
            _previous_settings[key] = spark.conf.get(name, None)
            if insist or _previous_settings[key] is None:
                spark.conf.set(name, value)
        _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[key] -= 1
            if not _setting_ref_counts[key]:
                del _setting_ref_counts[key]
                if (previous := _previous_settings.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that a small write does not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error in argument order.
    """

    def run_in_session(action: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]
