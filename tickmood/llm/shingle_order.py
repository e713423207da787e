"""Sort each document's shingles by corpus-wide document frequency, rarest first.

Documents are hash-partitioned into buckets. Each bucket pre-aggregates its shingle counts and sends them to the owner
of each hash range, so even a hot shingle costs only one entry per bucket. Owners sum the counts and respond in request
order. Counts are keyed by cell: an owner id plus 32 bits of the shingle hash. Shingles that collide in a cell have
their frequency overestimated, which can change their order but never a result.

Fan-out per bucket is capped, since messages would otherwise shrink to single shingles on a large corpus. Requests
take as many hops as the cap requires, through relays that partially aggregate the counts, and responses follow the
same route back.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tickmood.llm.arrays import Ragged, run_starts, slices
from tickmood.llm.words import shingle_sets
from tickmood.workspace import checkpoint_dataframe, override_setting

_RANKED_SCHEMA = (
    "doc_id long, n_shingles long, twin long, set_key binary, shared binary"
)
_REQUEST_SCHEMA = "sender long, receiver long, cells binary, counts binary"
_RESPONSE_SCHEMA = "sender long, receiver long, levels binary"
_MOST_RECEIVERS = 4096
_LEVEL_SHIFT, _TOP_LEVEL = 57, 63


def rank_shingles(
    texts_df: DataFrame, size: int, threshold: Fraction, bucket_bytes: int
) -> DataFrame:
    """Return a checkpointed DataFrame with ``n_shingles`` and similarity join inputs per ``(doc_id, text)`` row.

    Shingles unique to one row sort first and cannot match, so ``shared`` lists only the rest, as ascending 64-bit
    tokens with the frequency level in the high bits and a hash in the low bits. ``set_key`` is a digest of the full
    shingle set. Both are null if the row has a null id or too few shared shingles to reach the threshold. They are
    also null if a row with a smaller id in the same bucket has an identical set; ``twin`` then holds that id.
    """
    spark = texts_df.sparkSession
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        -(-total_bytes // bucket_bytes), spark.sparkContext.defaultParallelism
    )
    buckets = texts_df.withColumn(
        "bucket", pmod(xxhash64("doc_id", "text"), lit(n_buckets))
    ).groupBy("bucket")
    hops = next(
        hops for hops in itertools.count(1) if _MOST_RECEIVERS**hops >= n_buckets
    )
    fan_out = min(math.ceil(n_buckets ** (1 / hops)), _MOST_RECEIVERS)
    n_owners = fan_out**hops
    stride = fan_out ** (hops - 1)

    def count_shingles(docs: pa.Table) -> pa.Table:
        return _build_requests(
            docs["bucket"][0],
            *np.unique(
                _cell_keys(_build_shingle_sets(docs, size), n_owners),
                return_counts=True,
            ),
            stride,
        )

    def rank_bucket(docs: pa.Table, responses: pa.Table) -> pa.Table:
        shingles = _build_shingle_sets(docs, size)
        return _build_ranked_table(
            docs["doc_id"],
            shingles,
            _levels_from_responses(_cell_keys(shingles, n_owners), responses),
            threshold,
        )

    responses_df = _exchange_counts(
        buckets.applyInArrow(count_shingles, _REQUEST_SCHEMA), fan_out, stride
    )
    # These are the largest shuffles, and their files are no longer needed once the checkpoint is written.
    with override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return checkpoint_dataframe(
            buckets.cogroup(responses_df.groupBy("sender")).applyInArrow(
                rank_bucket, _RANKED_SCHEMA
            )
        )


def _build_shingle_sets(docs: pa.Table, size: int) -> Ragged:
    batches = slices(docs.to_batches(), "text")
    return Ragged.joined(
        [shingle_sets(Ragged.of_bytes(batch["text"]), size) for batch in batches]
    )


def _cell_keys(shingles: Ragged, n_owners: int) -> np.ndarray:
    owner = ((shingles.values >> 32) * np.uint64(n_owners)) >> 32
    return (owner << 32 | shingles.values & 0xFFFFFFFF).view(np.int64)


def _exchange_counts(requests_df: DataFrame, fan_out: int, stride: int) -> DataFrame:
    """Route requests to their owners and return the responses. Each receiver covers ``stride`` owners."""
    by_receiver = requests_df.groupBy("receiver")
    if stride == 1:
        return by_receiver.applyInArrow(_compute_frequency_levels, _RESPONSE_SCHEMA)

    def relay_requests(received: pa.Table) -> pa.Table:
        cells, _, totals = _sum_cell_counts(received, np.int64)
        return _build_requests(
            received["receiver"][0], cells, totals, stride // fan_out
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            received,
            _levels_from_responses(
                _unpack_column(received, "cells", np.int64).values, responses
            ),
        )

    responses_df = _exchange_counts(
        by_receiver.applyInArrow(relay_requests, _REQUEST_SCHEMA),
        fan_out,
        stride // fan_out,
    )
    return by_receiver.cogroup(responses_df.groupBy("sender")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _build_requests(
    sender: pa.Scalar, cells: np.ndarray, counts: np.ndarray, stride: int
) -> pa.Table:
    """Split sorted cells into one request per ``stride`` owners. The last hop omits the redundant owner bits."""
    first_owners = (cells >> 32) // stride * stride
    offsets = np.flatnonzero(np.r_[run_starts(first_owners), True])
    return pa.table(
        {
            "sender": pa.repeat(sender, len(offsets) - 1),
            "receiver": first_owners[offsets[:-1]] + sender.as_py() % stride,
            "cells": Ragged(
                cells.astype(np.uint32) if stride == 1 else cells, offsets
            ).as_binary(),
            "counts": Ragged(
                counts.clip(max=2**32 - 1).astype(np.uint32), offsets
            ).as_binary(),
        }
    )


def _unpack_column(messages: pa.Table, column: str, dtype: type = np.uint8) -> Ragged:
    return Ragged.of_bytes(messages[column].combine_chunks(), dtype)


def _sum_cell_counts(
    received: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct cells in the requests, each entry's index into them, and the total count per cell."""
    cells, inverse = np.unique(
        _unpack_column(received, "cells", dtype).values, return_inverse=True
    )
    return (
        cells,
        inverse,
        np.bincount(inverse, _unpack_column(received, "counts", np.uint32).values),
    )


def _compute_frequency_levels(received: pa.Table) -> pa.Table:
    """Return the log-scaled total count of each requested cell. Only a count of 1 maps to level 0."""
    _, inverse, totals = _sum_cell_counts(received, np.uint32)
    return _build_responses(
        received,
        np.minimum(np.ceil(2 * np.log2(totals)), _TOP_LEVEL).astype(np.uint8)[inverse],
    )


def _build_responses(received: pa.Table, levels: np.ndarray) -> pa.Table:
    levels_by_request = Ragged(
        levels, _unpack_column(received, "counts", np.uint32).offsets
    ).as_binary()
    return received.select(["sender", "receiver"]).append_column(
        "levels", levels_by_request
    )


def _levels_from_responses(cells: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up each cell's frequency level in the responses, which hold one level per distinct cell."""
    return _unpack_column(responses.sort_by("receiver"), "levels").values[
        np.unique(cells, return_inverse=True)[1]
    ]


def _build_ranked_table(
    doc_ids: pa.ChunkedArray, shingles: Ragged, levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    tokens = levels.astype(np.uint64) << _LEVEL_SHIFT | shingles.values >> (
        64 - _LEVEL_SHIFT
    )
    shared = Ragged(tokens, shingles.offsets).where(levels > 0)
    sizes = shingles.lengths
    is_candidate = (sizes > 0) & (
        shared.lengths * threshold.denominator >= sizes * threshold.numerator
    )
    ids, first_id_by_key = doc_ids.to_pylist(), {}
    duplicate_of, set_keys, packed_tokens = ([None] * len(ids) for _ in range(3))
    for row in sorted(
        np.flatnonzero(is_candidate & doc_ids.is_valid().to_numpy()),
        key=ids.__getitem__,
    ):
        key = hashlib.blake2b(shingles[row], digest_size=16).digest()
        if key in first_id_by_key:
            duplicate_of[row] = first_id_by_key[key]
        else:
            first_id_by_key[key], set_keys[row], packed_tokens[row] = (
                ids[row],
                key,
                np.sort(shared[row]).tobytes(),
            )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "twin": pa.array(duplicate_of, pa.int64()),
            "set_key": pa.array(set_keys, pa.binary()),
            "shared": pa.array(packed_tokens, pa.binary()),
        }
    )
