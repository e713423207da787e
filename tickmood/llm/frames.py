"""Spark utilities shared by the operators in this package."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any, Generic, TypeVar

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

Built = TypeVar("Built")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession, batch_bytes: int = 3 << 20) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each batch is held off-heap twice in the JVM and twice in its worker, which adds up to about 256 MB per core
    at Spark's default size. Jobs that run several operators on small executors should call this first.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)


def select_id_and_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    text = coalesce(col(text_col).cast("string"), lit(""))
    return docs.select(col(id_col).cast("long").alias("doc_id"), text.alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path for use in Python tasks."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class WorkerCache(Generic[Built]):
    """Broadcasts the arguments for ``factory`` and caches its result across tasks in each Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's cached value, building it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
