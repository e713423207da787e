"""I/O for raw files from collectors and users: landed feeds, CSV files and text logs."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tickmood import schemas
from tickmood.operators.ordering import running_count, with_running_aggregates
from tickmood.sources import files

BYTES_PER_BATCH_SETTING = "spark.tickmood.bytesPerBatch"

# Quotes inside a field are doubled, and a quoted field may span lines.
_CSV_DIALECT = {"quote": '"', "escape": '"', "multiLine": "true"}
# Multiline CSV files are not splittable, so keep output files small.
_CSV_RECORDS_PER_FILE = 250_000


def file_order() -> Column:
    """Return a sort key that orders rows by file path, then by position in the file. Apply it directly to a scan.

    Use it instead of a line number when only the order matters, as it needs no shuffle.
    """
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Replace the ``line_id`` sort key from :func:`file_order` with a 1-based line number."""
    numbered_df = with_running_aggregates(
        df.withColumn("_all", lit(0)), ["_all"], ["line_id"], number=running_count()
    )
    return numbered_df.withColumn("line_id", col("number")).select(*df.columns)


def _create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes new files oldest first, up to a byte limit per micro-batch."""
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BYTES_PER_BATCH_SETTING, str(8 << 30))
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob matching only that file, since streams require a directory or glob."""
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f"{{{name}}}") if files.is_file(spark, path) else path


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream rows from a Parquet file or landing directory, processing each file once."""
    return (
        _create_rate_limited_reader(spark)
        .schema(schema)
        .parquet(_to_stream_path(spark, path), recursiveFileLookup=True)
    )


def read_trade_frames(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read the feed collector's JSON Lines files as ``frame_id``, ``received_at`` and ``payload``.

    A corrupt record becomes a frame with a null timestamp and the raw line as its payload, so decoding rejects it.
    """
    reader, path = (
        (_create_rate_limited_reader(spark), _to_stream_path(spark, path))
        if stream
        else (spark.read, path)
    )
    frame_reader = reader.schema(f"{schemas.TRADE_FRAMES_SCHEMA}, damage string")
    frames_df = frame_reader.option("timeZone", "UTC").json(
        path, columnNameOfCorruptRecord="damage", recursiveFileLookup=True
    )
    return frames_df.select(
        "frame_id", "received_at", coalesce("payload", "damage").alias("payload")
    )


def read_article_pages(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read search responses, one per file, using the file's modification time as the retrieval time."""
    reader, path = (
        (_create_rate_limited_reader(spark), _to_stream_path(spark, path))
        if stream
        else (spark.read, path)
    )
    return reader.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("page_id"),
        col("_metadata.file_modification_time").alias("retrieved_at"),
        col("value").alias("body"),
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``line_id`` (see :func:`file_order`) and ``line``."""
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    return lines_df.select(file_order().alias("line_id"), col("value").alias("line"))


def read_run_log(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read one symbol's plain-text training log as numbered lines."""
    return number_lines(read_lines(spark, path)).select(
        "line_id", lit(symbol).alias("symbol"), "line"
    )


def read_price_csv(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    line_sep: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read daily price CSV files as price history, selecting ``Date`` and ``Close`` by name.

    The instrument comes from ``symbol`` if given, otherwise from the ``Symbol`` column. Row order comes from the
    ``Line`` column if present, otherwise from file position. All files must have the same header.
    Line separators are detected unless ``line_sep`` is given. Large files are split across tasks unless
    ``multi_line`` is set to allow line breaks inside quoted fields.
    """
    dialect = {
        **_CSV_DIALECT,
        "header": "true",
        "multiLine": multi_line,
        **({"lineSep": line_sep} if line_sep else {}),
    }
    header = spark.read.options(**dialect).csv(path).columns
    missing = [
        name
        for name in ["Date", "Close"] + ([] if symbol else ["Symbol"])
        if name not in header
    ]
    if missing:
        raise ValueError(f"the price files in {path} lack the columns {missing}")
    schema = StructType([StructField(name, StringType()) for name in header])
    df = spark.read.schema(schema).options(**dialect, enforceSchema="false").csv(path)
    return df.select(
        (col("Line").try_cast("bigint") if "Line" in header else file_order()).alias(
            "line_id"
        ),
        (lit(symbol) if symbol else coalesce("Symbol", lit(""))).alias("symbol"),
        col("Date").alias("date_text"),
        col("Close").try_cast("double").alias("close_price"),
    )


def read_labelled_csv(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the headerless Latin-1 corpus as ``line_id`` (see :func:`file_order`), ``sentiment``, ``text``.

    Accents, quotes, backslashes, line breaks and surrounding whitespace are preserved. Empty fields become null.
    """
    dialect = {
        **_CSV_DIALECT,
        "encoding": "ISO-8859-1",
        **({"lineSep": line_sep} if line_sep else {}),
    }
    df = spark.read.schema("sentiment string, text string").options(**dialect).csv(path)
    return df.select(file_order().alias("line_id"), "sentiment", "text")


def write_csv(
    df: DataFrame, path: str, header: bool = True, encoding: str = "UTF-8"
) -> None:
    """Write a new directory of CSV files in the dialect that the readers above expect."""
    writer = df.write.options(
        **_CSV_DIALECT,
        header=header,
        encoding=encoding,
        lineSep="\n",
        maxRecordsPerFile=_CSV_RECORDS_PER_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    files.publish_folder(df.sparkSession, path, writer.csv)
