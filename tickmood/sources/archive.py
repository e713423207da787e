"""The JSON Lines archive of forecast records, used as input for retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmood.operators.decoding import decode_archive_lines
from tickmood.operators.encoding import archive_line
from tickmood.sources.journal import Journal
from tickmood.sources.text_files import read_lines


def append_archive(
    forecasts: DataFrame, path: str, batch_name: str, with_id: bool = False
) -> bool:
    """Append one line per forecast, creating the archive if needed. Idempotent for a given ``batch_name``."""
    lines = forecasts.select(archive_line(with_id))
    return Journal(forecasts.sparkSession, path, layout="text").append(
        lines, batch_name
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode an archive, or any other JSON Lines files under ``path``."""
    return decode_archive_lines(read_lines(spark, path))
