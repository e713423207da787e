"""WARC archives: a writer that deduplicates payloads and a reader that recovers records from corrupt files.

Tasks stream the files through Arrow filesystems, so memory use stays low regardless of archive size.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickmood.llm import warc_records
from tickmood.llm.arrays import SLICE_BYTES, slices
from tickmood.llm.frames import resolve_filesystem
from tickmood.llm.warc_records import BLANK_LINE, MAX_RECORD_BYTES, Gap, Record
from tickmood.operators.lookup import lookup
from tickmood.sources import files
from tickmood.workspace import checkpoint_dataframe

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION_LEVEL = 3
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE)
_GAP_COLUMNS = ["length", "reason"]
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "length": pa.int64(),
        "reason": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: every row with the largest id becomes a
    response record and the rest become revisit records. Null ids sort lowest. Null HTML becomes an empty payload,
    a null URL becomes ``about:blank``, and other columns are ignored. Empty input produces no files.

    Each task attempt writes its own files, and only those from successful attempts are committed to the output
    directory, which is published atomically. Fails if ``path`` already exists.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", sha2("payload", 256))
    originals = (
        pages.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    pages = lookup(pages, checkpoint_dataframe(originals.drop("copies")), ["content"])

    def write_archives(folder: str) -> None:
        files.make_folder(spark, f"{folder}/_attempts")
        attempts_uri = files.to_uri(spark, f"{folder}/_attempts")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                _build_gzip_member(page, timestamp)
                for batch in slices(batches, "payload")
                for page in batch.to_pylist()
            )
            return (
                pa.record_batch({"name": [name]})
                for name in _write_files(members, attempts_uri, file_bytes)
            )

        for index, (name,) in enumerate(
            pages.mapInArrow(write_partition, "name string").collect()
        ):
            files.move_folder(
                spark,
                f"{folder}/_attempts/{name}",
                f"{folder}/pages-{index:06d}.warc.gz",
            )

    files.publish_folder(spark, path, write_archives)


def _record_id(page: dict, content_hash: str) -> str:
    name = f"{page['url']} {page['page_id']} {content_hash}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _build_gzip_member(page: dict, timestamp: str) -> bytes:
    """Serialize a page's record as a gzip member. Revisits keep the HTTP headers, which give the payload length."""
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": warc_records.format_digest(
            hashlib.sha1(payload).digest()
        ),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original and original["page_id"] != page["page_id"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"]),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    return zlib.compress(
        warc_records.format_record(fields, block), _COMPRESSION_LEVEL, wbits=31
    )


def _write_files(
    members: Iterator[bytes], folder: str, file_bytes: int
) -> Iterator[str]:
    filesystem, folder = resolve_filesystem(folder)
    for first_member in members:
        name = uuid.uuid4().hex
        with filesystem.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        ) as archive:
            bytes_written = archive.write(first_member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += archive.write(member)
        yield name


@dataclass(frozen=True)
class WarcScanResult:
    """The records and gaps of an archive scan. Each action rereads the files unless ``scanned`` is persisted."""

    scanned: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records. For a revisit, ``payload_bytes`` and the SHA-1 ``payload_digest`` describe the original."""
        return self.scanned.where("reason IS NULL").drop(*_GAP_COLUMNS)

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: ``file``, ``offset``, ``length`` and ``reason`` for each corrupt byte range."""
        return self.scanned.where("reason IS NOT NULL").select(
            "file", "offset", *_GAP_COLUMNS
        )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = 2 << 30,
) -> WarcScanResult:
    """Scan the ``.warc`` and ``.warc.gz`` files at ``path`` in parallel, skipping only the corrupt byte ranges.

    Every byte of a file belongs to a record or a gap, and each gap is also logged as a warning. A record larger than
    ``max_record_bytes`` becomes a gap; gzip members have no size limit. Empty files and directories produce no rows.

    Files larger than ``split_bytes`` are split across tasks. Finding the split boundaries takes an extra pass, so
    the default leaves typical 1 GB archives unsplit.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from _to_record_batches(
                _row(split["path"], entry)
                for entry in _scan_split(split, max_record_bytes)
            )

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    splits = archives.where(col("length") <= split_bytes).selectExpr(
        "path", "0L AS start", "length AS stop"
    )
    large_archives = archives.where(col("length") > split_bytes).select(
        "path", "length"
    )
    if n_splits := large_archives.agg(F.sum(ceil(col("length") / split_bytes))).first()[
        0
    ]:
        splits = splits.union(
            _plan_splits(large_archives, split_bytes, n_splits, max_record_bytes)
        )
    return WarcScanResult(
        splits.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    )


def _scan_split(split: dict, max_record_bytes: int) -> Iterator[Record | Gap]:
    filesystem, path = resolve_filesystem(quote(split["path"], safe=":/@"))
    with filesystem.open_input_file(path) as archive:
        yield from warc_records.scan_archive(
            archive, max_record_bytes, split["start"], split["stop"]
        )


def _plan_splits(
    archives: DataFrame, split_bytes: int, n_splits: int, max_record_bytes: int
) -> DataFrame:
    """Return splits (``path``, ``start``, ``stop``) that cover the files and are aligned to record boundaries.

    Each fixed-size byte range reports the end offset of the last record that starts in it. The running maximum of
    these offsets skips records embedded in another record's payload and never falls inside a gap.
    """

    def find_last_record_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = (
                _scan_split(byte_range, max_record_bytes)
                for byte_range in batch.to_pylist()
            )
            ends = [
                max(
                    (entry.end for entry in scan if isinstance(entry, Record)),
                    default=0,
                )
                for scan in scans
            ]
            yield batch.append_column("last_end", pa.array(ends, pa.int64()))

    byte_ranges = archives.withColumn(
        "start", explode(expr(f"sequence(0L, length - 1, {split_bytes}L)"))
    )
    byte_ranges = byte_ranges.withColumn(
        "stop", least(col("start") + split_bytes, "length")
    ).repartition(n_splits)
    record_ends = byte_ranges.mapInArrow(
        find_last_record_ends,
        "path string, length long, start long, stop long, last_end long",
    )
    file_window = Window.partitionBy("path").orderBy("start")
    boundaries = record_ends.withColumn(
        "cut", F.max(expr("if(stop = length, length, last_end)")).over(file_window)
    )
    splits = boundaries.select(
        "path", lag("cut", default=0).over(file_window), "cut"
    ).toDF("path", "start", "stop")
    return checkpoint_dataframe(splits.where("start < stop").repartition(n_splits))


def _row(file: str, entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        logging.getLogger(__name__).warning("quarantined in %s: %s", file, entry)
        return {
            "file": file,
            "offset": entry.offset,
            "length": entry.length,
            "reason": entry.reason,
        }
    fields = entry.fields
    http_head = b""
    payload = entry.block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        algorithm, digest = warc_records.parse_digest(
            fields.get("warc-payload-digest", "")
        )
        length = (
            int(length_match[1])
            if (length_match := _HTTP_LENGTH.search(http_head))
            else None
        )
    else:
        algorithm = "sha1"
        digest = hashlib.sha1(payload).digest()
        length = len(payload)
    return {
        "file": file,
        "offset": entry.offset,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": length,
        "payload_digest": digest.hex() if digest and algorithm == "sha1" else None,
        "http_head": http_head,
        "payload": payload,
    }


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffered_rows, size = [], 0
    for row in rows:
        buffered_rows.append(row)
        size += 1024 + len(row.get("payload", b""))
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, _SCAN_SCHEMA)
            buffered_rows, size = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _SCAN_SCHEMA)
