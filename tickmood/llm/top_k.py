"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT).

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). Dimensions are assigned round-robin
to ``m`` slices, so a score is the sum of ``m`` partial scores and each slice has one score list per query.

1. Gather the top entries of every list. The k-th best exact score among them is a lower bound on the final k-th score.
2. Broadcast this cutoff and gather every entry of at least ``cutoff / m``. A row below that threshold in every list
   cannot be in the top k.
3. Prune rows whose upper bound is below the k-th best known score, and compute exact scores for the rest.

Score lists are never materialized: each partition computes them locally, one broadcast block of queries at a time.
Rows are shuffled only for exact scoring, which happens twice regardless of the number of queries.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tickmood.llm.arrays import Ragged, concat_ranges, run_starts
from tickmood.workspace import checkpoint_dataframe

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_QUERIES_PER_PRODUCT = 64
_HEAD_LENGTH_FACTOR = 4
_MISSING_SENTINEL = np.iinfo(np.int64).min

# Maps (queries, ascending row ids, partial score matrix) to a boolean mask of the entries to emit.
_Selector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def quantize(
    rows: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``, with one row per id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A finite component that
    overflows 64 bits raises an error. Duplicate ids keep the greatest vector. Other columns are ignored.
    """

    def quantize_component(x: Column) -> Column:
        overflow_error = raise_error(
            concat(lit("a component is too large in vector "), col("vec_id"))
        )
        return when(F.abs(x * scale) < 2.0**63, floor(x * scale)).otherwise(
            overflow_error
        )

    rows = rows.select(
        col(id_col).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("xs"),
    )
    valid_rows = rows.where(
        col("vec_id").isNotNull() & forall("xs", lambda x: F.abs(x) < float("inf"))
    )
    return valid_rows.groupBy("vec_id").agg(
        F.max(transform("xs", quantize_component)).alias("vector")
    )


def top_k_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    slices: int = 2,
    query_block: int = 8192,
    row_block: int = 16384,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of :func:`quantize`. Ties are broken by smaller id, and the row with the query's
    own id is excluded. Shorter vectors are zero-padded. If either input is empty, the result is empty. A score or
    partial score that overflows 64 bits raises an error. About ``query_block`` queries are broadcast at a time.
    """
    if min(k, slices, query_block, row_block) < 1:
        raise ValueError("k, slices and the block sizes must be at least 1")
    queries = checkpoint_dataframe(
        queries.select(col("vec_id").alias("query_id"), col("vector").alias("query"))
    )
    # Duplicate vectors always tie, so only their k + 1 smallest ids can rank (one may be the query itself).
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = checkpoint_dataframe(
        rows.select("vec_id", "vector", duplicate_rank.alias("copy"))
        .where(col("copy") <= k + 1)
        .drop("copy")
    )
    score_lists = _ScoreLists(
        rows,
        slices,
        max(-(-queries.count() // query_block), 1),
        max(-(-rows.count() // row_block), 1),
    )

    head_length = _HEAD_LENGTH_FACTOR * k
    top_entries = score_lists.gather(
        queries,
        _top_n_selector(head_length),
        lambda entries: _rank_top_k(entries, slices * head_length),
    )
    initial_top_k = checkpoint_dataframe(
        _rank_top_k(score_lists.exact_scores(queries, top_entries, k), k)
    )

    partial_sums = score_lists.gather(
        queries.join(_cutoffs(initial_top_k, k), "query_id", "left"),
        _cutoff_selector(slices),
        _sum_partial_scores,
    )

    complete_scores = partial_sums.where(col("n") == slices).drop("n")
    known_top_k = checkpoint_dataframe(
        _rank_top_k(initial_top_k.drop("rank").union(complete_scores).distinct(), k)
    )
    bounds = _cutoffs(initial_top_k, k).join(
        _cutoffs(known_top_k, k).selectExpr("query_id", "cutoff AS to_beat"), "query_id"
    )
    can_reach_top_k = expr(
        f"score + ({slices} - n) * cast(cutoff DIV {slices} AS decimal(20, 0)) >= to_beat"
    )
    candidates = (
        partial_sums.where(col("n") < slices)
        .join(bounds, "query_id")
        .where(can_reach_top_k)
    )
    final_scores = (
        known_top_k.drop("rank")
        .union(score_lists.exact_scores(queries, candidates, k))
        .distinct()
    )
    return _rank_top_k(final_scores, k).select("query_id", "rank", "vec_id", "score")


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.withColumn("rank", rank).where(col("rank") <= k)


def _sum_partial_scores(entries: DataFrame) -> DataFrame:
    return entries.groupBy("query_id", "vec_id").agg(
        F.sum("score").alias("score"), F.count("*").alias("n")
    )


def _cutoffs(ranked: DataFrame, k: int) -> DataFrame:
    return ranked.where(col("rank") == k).selectExpr(
        "query_id", "score AS cutoff", "vec_id AS cutoff_id"
    )


def _top_n_selector(count: int) -> _Selector:
    """Build a selector for the top ``count`` entries of each list, breaking ties by smaller id."""

    def choose(queries: pa.Table, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        n_skipped = max(len(ids) - count, 0)
        threshold = np.partition(scores, n_skipped, axis=1)[:, [n_skipped]]
        mask = scores >= threshold
        for query_idx in np.flatnonzero(np.count_nonzero(mask, axis=1) > count):
            mask[query_idx, np.argsort(~scores[query_idx], kind="stable")[count:]] = (
                False
            )
        return mask

    return choose


def _cutoff_selector(slices: int) -> _Selector:
    """Build a selector for entries that reach ``cutoff / slices``, or all entries if the cutoff is null.

    Ids above ``cutoff_id`` must exceed the threshold, so a query for which all rows tie does not select every row.
    """

    def choose(queries: pa.Table, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        cutoff, cutoff_id = (
            queries[name].fill_null(0).to_numpy()[:, None]
            for name in ("cutoff", "cutoff_id")
        )
        meets_threshold = np.where(
            ids <= cutoff_id, scores >= -(-cutoff // slices), scores > cutoff // slices
        )
        return meets_threshold | queries["cutoff"].is_null().to_numpy()[:, None]

    return choose


@dataclass(frozen=True)
class _ScoreLists:
    """Provides TPUT's two access patterns: scanning the partial score lists and looking up exact scores by id."""

    rows: DataFrame
    slices: int
    query_blocks: int
    row_blocks: int

    def gather(
        self,
        queries: DataFrame,
        choose: _Selector,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Select each query's partial score entries with ``choose`` and aggregate them with ``reduce``."""
        sliced_queries = checkpoint_dataframe(self._sliced(queries, "query"))
        sliced_rows = self._sliced(self.rows, "vector")
        results = []
        for block in range(self.query_blocks):
            block_queries = sliced_queries.where(
                _block_id("query_id", self.query_blocks) == block
            )
            broadcast_queries = queries.sparkSession.sparkContext.broadcast(
                block_queries.toArrow()
            )
            results.append(
                checkpoint_dataframe(
                    reduce(
                        sliced_rows.mapInArrow(
                            functools.partial(_scan, broadcast_queries, choose),
                            _SCORES_SCHEMA,
                        )
                    )
                )
            )
            broadcast_queries.destroy()
        return functools.reduce(DataFrame.union, results)

    def exact_scores(
        self, queries: DataFrame, candidates: DataFrame, k: int
    ) -> DataFrame:
        """Compute exact scores for the candidate pairs, keeping the top ``k`` per query and row block."""
        row_block = _block_id("vec_id", self.row_blocks).alias("row_block")
        requests = candidates.groupBy("query_id", row_block).agg(
            collect_set("vec_id").alias("ids")
        )
        vectors = self.rows.select("*", row_block)
        combined = vectors.unionByName(
            requests.join(queries, "query_id"), allowMissingColumns=True
        )
        sorted_blocks = combined.repartition("row_block").sortWithinPartitions(
            "row_block", "query_id"
        )
        return sorted_blocks.mapInArrow(
            functools.partial(_look_up_scores, k), _SCORES_SCHEMA
        )

    def _sliced(self, vectors: DataFrame, column: str) -> DataFrame:
        slice_components = F.filter(
            column, lambda _, index: index % self.slices == col("slice")
        )
        return vectors.withColumn("slice", _explode_range(self.slices)).withColumn(
            column, slice_components
        )


def _scan(
    queries: Broadcast, choose: _Selector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for in_slice in (
            pc.field("slice") == slice_id for slice_id in batch["slice"].unique()
        ):
            slice_queries = queries.value.filter(in_slice)
            vector_block = _VectorBlock.of(pa.table(batch).filter(in_slice))
            for start in range(0, len(slice_queries), _QUERIES_PER_PRODUCT):
                query_chunk = slice_queries[start : start + _QUERIES_PER_PRODUCT]
                query_ids, (query_matrix, matrix) = query_chunk[
                    "query_id"
                ].to_numpy(), vector_block.facing(query_chunk)
                is_self_match = query_ids[:, None] == vector_block.ids
                scores = np.where(
                    is_self_match,
                    _MISSING_SENTINEL,
                    (query_matrix @ matrix.T).astype(np.int64),
                )
                query_idx, row_idx = np.nonzero(
                    choose(query_chunk, vector_block.ids, scores) & ~is_self_match
                )
                yield _to_score_batch(
                    [
                        (
                            query_ids[query_idx],
                            vector_block.ids[row_idx],
                            scores[query_idx, row_idx],
                        )
                    ]
                )


def _look_up_scores(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each block's requests. Its vectors are sorted first, so any number of requests can be streamed."""
    current_block = None
    buffered_rows = []
    vector_block = None
    for batch in batches:
        starts = np.flatnonzero(run_starts(batch["row_block"].to_numpy())).tolist()
        for chunk in (
            pa.table(batch[start:end])
            for start, end in zip(starts, [*starts[1:], len(batch)])
        ):
            if chunk["row_block"][0] != current_block:
                current_block = chunk["row_block"][0]
                buffered_rows = []
                vector_block = None
            if vector_block is None:
                buffered_rows.append(chunk.filter(chunk["query_id"].is_null()))
            if len(requests := chunk.filter(chunk["query_id"].is_valid())):
                vector_block = vector_block or _VectorBlock.of(
                    pa.concat_tables(buffered_rows)
                )
                yield _top_k_requested(requests, vector_block, k)


def _top_k_requested(
    requests: pa.Table, vector_block: _VectorBlock, k: int
) -> pa.RecordBatch:
    (query_matrix, matrix), results = vector_block.facing(requests), []
    id_lists = Ragged.of_lists(requests["ids"].combine_chunks())
    for query_id, query, candidate_ids in zip(
        requests["query_id"].to_numpy(), query_matrix, id_lists
    ):
        scores = (
            matrix[np.searchsorted(vector_block.ids, candidate_ids)] @ query
        ).astype(np.int64)
        top_idx = np.lexsort((candidate_ids, ~scores))[:k]
        results.append(
            (np.full(len(top_idx), query_id), candidate_ids[top_idx], scores[top_idx])
        )
    return _to_score_batch(results)


def _block_id(id_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_blocks)).cast("int")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


@dataclass(frozen=True)
class _VectorBlock:
    """Vectors sorted by id, stored as integer and double matrices, with their largest absolute component."""

    ids: np.ndarray
    integers: np.ndarray
    doubles: np.ndarray
    largest: int

    @classmethod
    def of(cls, rows: pa.Table) -> _VectorBlock:
        rows = rows.sort_by("vec_id")
        matrix = _to_matrix(rows["vector"])
        return cls(
            rows["vec_id"].to_numpy(),
            matrix,
            matrix.astype(float),
            int(np.abs(matrix).max(initial=0)),
        )

    def facing(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the query matrix and this block's matrix in the fastest dtype that keeps their product exact."""
        query_matrix = _to_matrix(queries["query"])[:, : self.integers.shape[1]]
        width = query_matrix.shape[1]
        bound = width * self.largest * int(np.abs(query_matrix).max(initial=0))
        if bound < 2**53:
            return query_matrix.astype(float), self.doubles[:, :width]
        return (
            query_matrix.astype(np.int64 if bound < 2**63 else object),
            self.integers[:, :width],
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = Ragged.of_lists(vectors.combine_chunks())
    matrix = np.zeros((len(rows), rows.lengths.max(initial=0)), np.int64)
    matrix[rows.row_numbers(), concat_ranges(0, rows.lengths)] = rows.values
    return matrix


def _to_score_batch(
    results: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.hstack([np.stack(result) for result in results])),
        names=["query_id", "vec_id", "score"],
    )
