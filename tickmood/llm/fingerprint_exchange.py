"""Finds candidate duplicate digests by exchanging Golomb-coded fingerprints.

Each partition (the sender) sorts short fingerprints of its digests, splits them by range and sends each compressed
range to its owner. The owner responds to each message with a bitmap of the fingerprints it received more than once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, conv, spark_partition_id, substring

from tickmood.llm import golomb
from tickmood.llm.arrays import Ragged
from tickmood.llm.frames import resolve_filesystem
from tickmood.operators.lookup import lookup
from tickmood.sources import files
from tickmood.workspace import checkpoint_dataframe, new_scratch_path

_FINGERPRINTS_PER_OWNER = 2_000_000


@dataclass(frozen=True)
class Exchange:
    """Fingerprint messages joined with their responses. Each owner covers a range of ``span`` fingerprints."""

    answered: DataFrame
    owners: int
    span: int

    @classmethod
    def of(cls, digests: DataFrame, false_suspects: float) -> Exchange:
        """Run the exchange on a checkpointed DataFrame with ``sender`` (the partition id) and ``text_sha256``."""
        if false_suspects <= 0:
            raise ValueError("false_suspects must be above 0")
        n_rows = digests.count()
        n_owners = max(
            -(-n_rows // _FINGERPRINTS_PER_OWNER),
            digests.sparkSession.sparkContext.defaultParallelism,
        )
        span = max(min(int(n_rows / false_suspects), 1 << 60) // n_owners, 1)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := [batch for batch in batches if len(batch)]:
                yield _encode_messages(pa.Table.from_batches(batches), span)

        fingerprints_df = digests.select(
            "sender",
            _fingerprint(col("text_sha256"), n_owners * span).alias("fingerprint"),
        )
        messages_df = checkpoint_dataframe(
            fingerprints_df.mapInArrow(
                encode_partition, "sender int, owner long, code binary"
            )
        )
        # Building and decoding responses in one task would double the Python workers an executor starts and keeps alive.
        responses_df = checkpoint_dataframe(
            messages_df.groupBy("owner").applyInArrow(
                _build_responses, "sender int, owner long, bitmap binary"
            )
        )
        return cls(messages_df.join(responses_df, ["sender", "owner"]), n_owners, span)

    def suspects(self, digests: DataFrame) -> DataFrame:
        """Return the exchanged rows whose fingerprint occurs more than once."""
        span = self.span

        def decode_flagged(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _get_flagged_fingerprints(batch, span)
                for batch in batches
                if len(batch)
            )

        flagged_df = checkpoint_dataframe(
            self.answered.mapInArrow(decode_flagged, "sender int, fingerprint long")
        )
        fingerprints_df = digests.withColumn(
            "fingerprint", _fingerprint(col("text_sha256"), self.owners * span)
        )
        return lookup(fingerprints_df, flagged_df, ["sender", "fingerprint"], "inner")

    def is_suspect(self, digest: Column) -> Column:
        """Return a column that flags candidate duplicates on a second scan, with no input shuffle or broadcast.

        Responses are written to shared storage, partitioned by sender, and each partition reads its own. Rows that
        changed partition since the first scan fall back to searching all responses, which is slow but still correct.
        """
        spark = self.answered.sparkSession
        span = self.span
        responses_path = new_scratch_path(spark, "answers")
        self.answered.repartition("sender").write.partitionBy("sender").parquet(
            responses_path
        )
        responses_uri = files.to_uri(spark, responses_path)

        @arrow_udf("boolean")
        def is_flagged(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            load_responses = functools.cache(
                lambda sender: list(
                    _read_responses(f"{responses_uri}/sender={sender}", span)
                )
            )
            for senders, fingerprints in batches:
                keys = fingerprints.to_numpy()
                found, flagged = _lookup_fingerprints(
                    keys, load_responses(senders[0].as_py())
                )
                if not found.all():
                    flagged[~found] = _lookup_fingerprints(
                        keys[~found], _read_responses(responses_uri, span)
                    )[1]
                yield pa.array(flagged)

        return is_flagged(
            spark_partition_id(), _fingerprint(digest, self.owners * span)
        )


def _fingerprint(digest: Column, modulus: int) -> Column:
    return conv(substring(digest, 1, 15), 16, 10).cast("long") % modulus


def _encode_messages(partition: pa.Table, span: int) -> pa.RecordBatch:
    """Encode a partition's fingerprints as one message per owner. Each fingerprint is sent at most twice."""
    fingerprints, counts = np.unique(
        partition["fingerprint"].to_numpy(), return_counts=True
    )
    owners, _, payloads = zip(
        *golomb.encode_by_owner(np.repeat(fingerprints, np.minimum(counts, 2)), span)
    )
    return pa.record_batch(
        {
            "sender": pa.repeat(partition["sender"][0], len(owners)),
            "owner": owners,
            "code": payloads,
        }
    )


def _build_responses(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = Ragged.of_lengths(counts[inverse] > 1, list(map(len, decoded)))
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _decode_responses(
    responses: pa.RecordBatch, span: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprints and duplicate mask of each message."""
    for message in responses.to_pylist():
        fingerprints = golomb.decode(message["code"]) + message["owner"] * span
        yield fingerprints, np.unpackbits(
            np.frombuffer(message["bitmap"], np.uint8), count=len(fingerprints)
        ).view(bool)


def _get_flagged_fingerprints(responses: pa.RecordBatch, span: int) -> pa.RecordBatch:
    flagged = [
        np.unique(fingerprints[mask])
        for fingerprints, mask in _decode_responses(responses, span)
    ]
    senders = np.repeat(responses["sender"].to_numpy(), list(map(len, flagged)))
    return pa.record_batch({"sender": senders, "fingerprint": np.concatenate(flagged)})


def _read_responses(uri: str, span: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively read fingerprints and duplicate masks, one file at a time. A missing directory yields nothing."""
    filesystem, path = resolve_filesystem(uri)
    for file_info in filesystem.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=True)
    ):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                for batch in parquet_file.iter_batches(use_threads=False):
                    fingerprints, masks = zip(*_decode_responses(batch, span))
                    yield np.concatenate(fingerprints), np.concatenate(masks)


def _lookup_fingerprints(
    keys: np.ndarray, responses: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key appears in the responses, and whether it is flagged as a duplicate."""
    found, flagged = np.zeros((2, len(keys)), bool)
    for fingerprints, mask in responses:
        found |= np.isin(keys, fingerprints)
        flagged |= np.isin(keys, fingerprints[mask])
        if found.all():
            break
    return found, flagged
