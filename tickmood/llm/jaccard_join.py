"""Near-duplicate detection using an exact Jaccard self-join on word shingles, with PPJoin+ filters.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). With shingles sorted
by ascending frequency, two sets that meet the threshold share a shingle within a short prefix of each. Sets are
joined on prefix shingles, pruned by the length, positional and suffix filters, and each pair is verified once.

The join has two passes to avoid comparing all pairs in a near-duplicate cluster. The first pairs each set only
with the leader of each of its prefix shingles, which connects most of a cluster. The second joins sets that are
still in different components. Only pairs that are already connected are skipped, so the components are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tickmood.llm.arrays import Ragged, concat_ranges, slices
from tickmood.llm.components import connected_components
from tickmood.llm.frames import select_id_and_text
from tickmood.llm.shingle_order import rank_shingles
from tickmood.operators.lookup import broadcast_if_small, lookup, salted_join
from tickmood.workspace import checkpoint_dataframe

BUCKET_BYTES = 8 << 20
_SKETCH_COLUMNS = [f"parity_{word}" for word in range(8)]
_POSTINGS_PER_LANE = 1024


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``, using integer
    arithmetic. Shingles are word n-grams over the full text, with ASCII letters lowercased, and are compared by hash.
    A text shorter than ``shingle_words`` is a single shingle. Null or blank texts have no shingles and are never
    linked. Rows with a null id are never linked either, and get a null component. Rows that share an id are treated
    as one document with the union of their links. Other columns are ignored, and empty input gives an empty result.

    Each task holds ``bucket_bytes`` of text and needs about 15 times that in memory. Larger buckets send fewer messages.
    """
    index = _PrefixIndex.of(
        select_id_and_text(docs, id_col, text_col),
        shingle_words,
        threshold,
        bucket_bytes,
    )
    leader_pairs = checkpoint_dataframe(_leader_pairs(index))
    components = connected_components(
        index.copies().union(_verified(leader_pairs, index).drop("similarity"))
    )
    remaining_pairs = _unconnected_pairs(index, components).join(
        leader_pairs, ["one", "other"], "left_anti"
    )
    components = connected_components(
        components.union(
            _verified(checkpoint_dataframe(remaining_pairs), index).drop("similarity")
        )
    )
    return _with_component(index.ranked.select("doc_id", "n_shingles"), components)


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, using the same rules as :func:`jaccard_components`.

    Documents with identical sets are represented by their minimum id. The first DataFrame has ``one``, ``other``
    and ``similarity`` for linked representatives. The second maps each row's ``doc_id`` to its ``representative``.
    Near-duplicate clusters produce many links, so prefer :func:`jaccard_components` when components are sufficient.
    """
    index = _PrefixIndex.of(
        select_id_and_text(docs, id_col, text_col),
        shingle_words,
        threshold,
        bucket_bytes,
    )
    duplicate_groups = connected_components(index.copies())
    members = _with_component(index.ranked.select("doc_id"), duplicate_groups).toDF(
        "doc_id", "representative"
    )
    return (
        _verified(
            checkpoint_dataframe(_unconnected_pairs(index, duplicate_groups)), index
        ),
        members,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the minimum-id document per component (see :func:`jaccard_components`) and all null-id rows, unchanged."""
    components = jaccard_components(
        docs, shingle_words, threshold, id_col=id_col, text_col=text_col
    )
    duplicate_ids = checkpoint_dataframe(
        components.where("doc_id != component_id").select(
            col("doc_id").alias("dropped_id")
        )
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs[id_col] == duplicate_ids["dropped_id"],
        "left_anti",
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """Self-join index: ranked rows, distinct shingle sets, prefix postings, block count and similarity threshold."""

    ranked: DataFrame
    sets: DataFrame
    postings: DataFrame
    blocks: int
    least: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int, threshold: float, bucket_bytes: int
    ) -> _PrefixIndex:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        min_similarity = Fraction(threshold).limit_denominator(1_000_000)
        ranked = rank_shingles(docs, shingle_words, min_similarity, bucket_bytes)
        sets = _distinct_sets(ranked)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        set_bytes = sets.agg(F.sum(length("shared"))).first()[0] or 0
        n_blocks = max(-(-set_bytes // (2 * bucket_bytes)), math.isqrt(2 * parallelism))
        return cls(
            ranked,
            sets,
            checkpoint_dataframe(_prefix_postings(sets, min_similarity)),
            n_blocks,
            min_similarity,
        )

    def copies(self) -> DataFrame:
        """Return links that connect documents with identical shingle sets."""
        duplicate_sets = checkpoint_dataframe(
            self.sets.where("n_holders > 1").select(
                "set_key", col("doc_id").alias("least_id")
            )
        )
        members = lookup(
            self.ranked.select("doc_id", "twin", "set_key"), duplicate_sets, ["set_key"]
        )
        return members.select("doc_id", coalesce("twin", "least_id"))


def _distinct_sets(ranked: DataFrame) -> DataFrame:
    """Deduplicate candidate sets, keeping the minimum ``doc_id``. Each set has at most one input row per bucket."""
    sets = (
        ranked.where("set_key IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_holders"),
            first("shared").alias("shared"),
        )
    )
    return checkpoint_dataframe(
        sets.withColumn("set_id", monotonically_increasing_id())
    )


def _prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return one row per set and shared prefix ``token``, with its ``position`` and the shared token ``before`` it."""

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shared"):
            shared = Ragged.of_bytes(batch["shared"], np.int64)
            sizes = batch["n_shingles"].to_numpy()
            min_overlap = -(-sizes * least.numerator // least.denominator)
            prefix_lengths = shared.lengths - min_overlap + 1
            row_indices = np.repeat(np.arange(len(shared)), prefix_lengths)
            prefix_indices = concat_ranges(0, prefix_lengths)
            flat_indices = shared.offsets[row_indices] + prefix_indices
            yield (
                batch.drop_columns("shared")
                .take(row_indices)
                .append_column("token", pa.array(shared.values[flat_indices]))
                .append_column(
                    "before",
                    pa.array(shared.values[flat_indices - 1], mask=prefix_indices == 0),
                )
                .append_column(
                    "position",
                    pa.array((sizes - shared.lengths)[row_indices] + prefix_indices),
                )
            )

    schema = "set_id long, doc_id long, n_shingles long, token long, before long, position long"
    return sets.select("set_id", "doc_id", "n_shingles", "shared").mapInArrow(
        explode_prefixes, schema
    )


def _suffix_sketches(sets: DataFrame) -> DataFrame:
    """Sketch each set's shared suffix by hashing it into 512 bins and storing the parity of each bin's count.

    If a bin's parity differs between two sets, it contains a shingle that is in only one of them.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shared"):
            shared = Ragged.of_bytes(batch["shared"], np.int64)
            parities = np.zeros((len(_SKETCH_COLUMNS), len(shared)), np.int64)
            word_indices = (shared.values >> 6) % len(_SKETCH_COLUMNS)
            np.bitwise_xor.at(
                parities.ravel(),
                word_indices * len(shared) + shared.row_numbers(),
                1 << (shared.values & 63),
            )
            columns = {
                "set_id": batch["set_id"],
                "n_shared": shared.lengths,
                **dict(zip(_SKETCH_COLUMNS, parities)),
            }
            yield pa.record_batch(columns)

    schema = ", ".join(
        f"{name} long" for name in ["set_id", "n_shared", *_SKETCH_COLUMNS]
    )
    return sets.select("set_id", "shared").mapInArrow(build_sketches, schema)


def _meets_threshold(overlap: Column, least: Fraction) -> Column:
    """Check whether sets ``x`` and ``y`` would meet the threshold ``least`` with ``overlap`` shingles in common."""
    return (
        overlap * (least.numerator + least.denominator)
        >= expr("x.n_shingles + y.n_shingles") * least.numerator
    )


def _passes_length_and_position_filters(least: Fraction) -> Column:
    length_bound = expr("least(x.n_shingles, y.n_shingles)")
    position_bound = expr("least(x.n_shingles - x.position, y.n_shingles - y.position)")
    return _meets_threshold(length_bound, least) & _meets_threshold(
        position_bound, least
    )


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "least(x.set_id, y.set_id) AS one", "greatest(x.set_id, y.set_id) AS other"
    ).distinct()


def _leader_pairs(index: _PrefixIndex) -> DataFrame:
    """Pair each set with each prefix token's leader: the set with the fewest rarer shingles, and so the most typical."""
    postings = index.postings
    min_similarity = index.least
    leaders = postings.groupBy("token").agg(
        F.min(struct("position", "doc_id", "set_id", "n_shingles")).alias("y")
    )
    probes = postings.select(
        "token", struct("position", "set_id", "n_shingles").alias("x")
    )
    joined = salted_join(probes, leaders, ["token"], "inner")
    return _distinct_pairs(
        joined.where(
            expr("x.set_id != y.set_id")
            & _passes_length_and_position_filters(min_similarity)
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _unconnected_pairs(index: _PrefixIndex, components: DataFrame) -> DataFrame:
    """Return candidate pairs from different components that share a prefix token and pass the filters.

    At least one set in each pair is outside the token's largest component, so only those postings are joined
    against the full list. Both sides are salted (the ``*_lane`` columns) to spread skewed tokens across tasks.
    """
    postings = _with_component(index.postings, components)
    min_similarity = index.least
    token_stats = (
        postings.groupBy("token", "component_id")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("n_all"),
            F.max(struct("count", "component_id")).alias("largest"),
        )
        .selectExpr(
            "token",
            "n_all",
            "n_all - largest.count AS n_outside",
            "largest.component_id AS largest",
        )
    )
    candidate_postings = salted_join(
        postings,
        checkpoint_dataframe(token_stats.where("n_outside > 0")),
        ["token"],
        "inner",
    )
    candidate_postings = checkpoint_dataframe(
        candidate_postings.join(_suffix_sketches(index.sets), "set_id")
    )

    def add_salt_columns(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_salts, n_other_salts = (
            ceil(col(f"n_{side}") / _POSTINGS_PER_LANE)
            for side in (this_side, other_side)
        )
        df = df.withColumn(f"{this_side}_lane", pmod(xxhash64("set_id"), n_salts))
        return df.withColumn(
            f"{other_side}_lane", explode(sequence(lit(0), n_other_salts - 1))
        )

    probes = add_salt_columns(
        candidate_postings.where("component_id != largest"), "outside", "all"
    ).alias("x")
    joined = probes.join(
        add_salt_columns(candidate_postings, "all", "outside").alias("y"),
        ["token", "outside_lane", "all_lane"],
    )
    is_canonical_order = expr(
        "y.component_id = y.largest OR x.component_id < y.component_id"
    )
    # Skip pairs that also share the previous token, since they are already joined on it.
    is_first_match = expr("coalesce(x.before != y.before, true)")
    hamming_distance = sum(
        expr(f"bit_count(x.{name} ^ y.{name})") for name in _SKETCH_COLUMNS
    )
    suffix_bound = shiftright(expr("x.n_shared + y.n_shared") - hamming_distance, 1)
    filtered = joined.where(
        is_first_match
        & is_canonical_order
        & _passes_length_and_position_filters(min_similarity)
        & _meets_threshold(suffix_bound, min_similarity)
    )
    return _distinct_pairs(filtered)


def _verified(pairs: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Return the document ids (smaller first) and similarity of the candidate pairs that meet the threshold.

    Sets are hash-partitioned into blocks, and each pair is assigned to the tile for its two blocks. A set is shuffled
    once to each tile that needs it, however many pairs it appears in, and no tile holds more than two blocks.
    """
    sets = index.sets
    min_similarity = index.least
    n_blocks = index.blocks
    left_block, right_block = (
        pmod(xxhash64(column), lit(n_blocks)) for column in ("one", "other")
    )
    pairs = pairs.withColumn(
        "tile",
        F.least(left_block, right_block) * n_blocks + greatest(left_block, right_block),
    )
    tile_assignments = pairs.selectExpr(
        "tile AS wanted_in", "explode(array(one, other)) AS set_id"
    ).distinct()
    replicated_sets = sets.drop("set_key", "n_holders").join(tile_assignments, "set_id")

    def verify_tile(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        shared = Ragged.of_bytes(tile_sets["shared"].combine_chunks(), np.int64)
        sizes = tile_sets["n_shingles"].to_numpy()
        doc_ids = tile_sets["doc_id"].to_numpy()
        x, y = (
            pc.index_in(tile_pairs[column], tile_sets["set_id"]).to_numpy()
            for column in ("one", "other")
        )
        min_overlap = -(
            -(sizes[x] + sizes[y])
            * min_similarity.numerator
            // (min_similarity.numerator + min_similarity.denominator)
        )
        overlap = np.array(
            [
                count_overlap(shared[i], shared[j], required)
                for i, j, required in zip(x, y, min_overlap)
            ],
            np.int64,
        )
        pair_ids = np.sort([doc_ids[x], doc_ids[y]], axis=0)
        similarity = overlap / (sizes[x] + sizes[y] - overlap)
        return pa.table(
            {"one": pair_ids[0], "other": pair_ids[1], "similarity": similarity}
        ).filter(overlap >= min_overlap)

    tiles = pairs.groupBy("tile").cogroup(replicated_sets.groupBy("wanted_in"))
    return tiles.applyInArrow(verify_tile, "one long, other long, similarity double")


def count_overlap(x: np.ndarray, y: np.ndarray, min_overlap: int) -> int:
    """Count the tokens common to two sorted, non-empty arrays, returning 0 early if ``min_overlap`` is ruled out.

    The suffix filter runs first: both arrays are split at the same pivots with decreasing strides, and the overlap
    in each segment is bounded by its shorter side.
    """
    for stride in (256, 16):
        if len(x) > 4 * stride:
            x_segment_sizes = np.diff(
                np.arange(stride, len(x), stride), prepend=0, append=len(x)
            )
            y_segment_sizes = np.diff(
                np.searchsorted(y, x[stride::stride]), prepend=0, append=len(y)
            )
            if np.minimum(x_segment_sizes, y_segment_sizes).sum() < min_overlap:
                return 0
    return np.count_nonzero(y.take(np.searchsorted(y, x), mode="clip") == x)
