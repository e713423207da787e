"""Replay a stored table into a streaming source directory to rebuild outputs or test a job."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.types import StructType

from tickmood.functions.columns import ColumnOrName, as_column
from tickmood.functions.documents import JSON_TIMES
from tickmood.sources import files


def compute_split_points(
    df: DataFrame, order_col: ColumnOrName, n_chunks: int
) -> list[int]:
    """Return values of the integer column ``order_col`` that split the rows into roughly equal chunks."""
    quantiles = [index / n_chunks for index in range(1, n_chunks)]
    return df.select(percentile_approx(order_col, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)


def read_replay_stream(
    spark: SparkSession, landing_dir: str, schema: str | StructType
) -> DataFrame:
    """Stream the Parquet chunks of a replay. Each batch reads all new files, so a chunk never spans batches."""
    files.make_folder(spark, landing_dir)
    return spark.readStream.schema(schema).parquet(
        landing_dir, recursiveFileLookup=True
    )


def replay(
    df: DataFrame,
    order_col: ColumnOrName,
    split_points: Sequence[int],
    landing_dir: str,
    file_format: str = "parquet",
) -> Iterator[int]:
    """Publish the rows unchanged to ``landing_dir`` one chunk at a time, yielding each chunk's index once it lands.

    Each split point starts a new chunk, so rows with equal ``order_col`` values stay together. The input is read once.
    """
    spark = df.sparkSession
    staging_dir = f"{landing_dir}-waiting"
    chunk_col: Column = sum(
        ((as_column(order_col) >= point).cast("int") for point in split_points), lit(0)
    )
    writer = (
        df.withColumn("piece", chunk_col).write.partitionBy("piece").format(file_format)
    )
    writer.options(**JSON_TIMES).save(staging_dir)
    for index in range(len(split_points) + 1):
        files.make_folder(spark, f"{staging_dir}/piece={index}")
        files.move_folder(
            spark, f"{staging_dir}/piece={index}", f"{landing_dir}/piece-{index}"
        )
        yield index
