"""Utilities for storing intermediate results so they survive executor loss."""

from __future__ import annotations

import functools
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps (session, setting) to the original value, followed by the value of each active override.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured path of the directory shared by all executors.

    Only a local session may leave it unset. It then falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{_get_process_temp_folder().name}"


@functools.cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickmood-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently in the caller's job group. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]:
            future.result()


def override_setting(
    spark: SparkSession, setting: str, value: object
) -> AbstractContextManager:
    """Temporarily override a session setting. If overrides overlap, the last to exit restores the original value."""
    return _scoped_setting(spark, setting, lambda current_value: str(value))


def override_setting_if_unset(
    spark: SparkSession, setting: str, value: object
) -> AbstractContextManager:
    """Like :func:`override_setting`, but preserve any value the user has already set."""
    return _scoped_setting(
        spark, setting, lambda current_value: current_value or str(value)
    )


@contextmanager
def _scoped_setting(
    spark: SparkSession, setting: str, choose: Callable[[str | None], str]
) -> Iterator[None]:
    scope_token = object()
    with _SETTINGS_LOCK:
        current_value = spark.conf.get(setting, None)
        spark.conf.set(setting, choose(current_value))
        values_by_scope = _ACTIVE_OVERRIDES.setdefault(
            (spark, setting), {None: current_value}
        )
        values_by_scope[scope_token] = choose(current_value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            del values_by_scope[scope_token]
            if len(values_by_scope) == 1:
                del _ACTIVE_OVERRIDES[spark, setting]
            if (value_to_restore := next(reversed(values_by_scope.values()))) is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value_to_restore)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so its code ships with tasks and executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
