"""Drop, replace or encode document tokens using a word lookup table."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
)

from tickmood.operators.lookup import fits_broadcast, salted_join
from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class LookupStep:
    """A token lookup, lowercased if ``any_case`` is set, and the action to apply with the matched ``column``.

    ``drop`` removes the token if the column is true. ``replace`` substitutes the column's value for the token.
    ``encode`` does the same and removes out-of-vocabulary tokens; it must be the last step.
    """

    action: Literal["drop", "replace", "encode"]
    column: str
    any_case: bool = False

    def on_columns(self, token: Column, value: Column) -> Column:
        """Apply the action to a token given its lookup value. A null result removes the token."""
        if self.action == "drop":
            return when(~coalesce(value, lit(False)), token)
        return coalesce(value, token) if self.action == "replace" else value

    def on_arrays(self, tokens: pa.Array, values: pa.Array) -> pa.Array:
        """Apply the action to Arrow arrays, with the same semantics as :meth:`on_columns`."""
        if self.action == "drop":
            return pc.if_else(values.fill_null(False), None, tokens)
        return pc.coalesce(values, tokens) if self.action == "replace" else values


class Dictionary:
    """A lookup table with one row per ``word`` and no nulls, such as a lexicon or a word index.

    A table within the broadcast limit is sent to every task and applied to Arrow batches, so no text is
    shuffled. This runs outside the JVM because Spark's map lookups are linear scans. A larger table is
    joined to the exploded tokens, with frequent words salted.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @functools.cached_property
    def _small_table(self) -> pa.Table | None:
        return self.entries.toArrow() if fits_broadcast(self.entries) else None

    def rewrite(
        self, documents: DataFrame, id_col: str, *steps: LookupStep
    ) -> DataFrame:
        """Apply the steps to the ``tokens`` of each document, identified by ``id_col``.

        Adds ``n_unlisted``, the number of remaining tokens unmatched by the last step. Exact duplicate rows are allowed.
        """
        if self._small_table is None:
            return self._rewrite_by_joins(documents, id_col, steps)
        required_cols = {"word", *(step.column for step in steps)}
        entries = {
            name: self._small_table[name].combine_chunks() for name in required_cols
        }
        token_type = (
            "string"
            if steps[-1].action == "drop"
            else dict(self.entries.dtypes)[steps[-1].column]
        )

        @arrow_udf(f"struct<tokens: array<{token_type}>, n_unlisted: int>")
        def rewrite(token_lists: pa.Array) -> pa.Array:
            return _rewrite_batch(token_lists, entries, steps)

        passthrough_cols = [name for name in documents.columns if name != "tokens"]
        return documents.withColumn("tokens", rewrite("tokens")).select(
            *passthrough_cols, "tokens.*"
        )

    def _rewrite_by_joins(
        self, documents: DataFrame, id_col: str, steps: Sequence[LookupStep]
    ) -> DataFrame:
        tokens = documents.dropDuplicates([id_col]).select(
            id_col, posexplode("tokens").alias("pos", "token")
        )
        for step in steps:
            keyed = tokens.withColumn(
                "word", lower("token") if step.any_case else col("token")
            )
            joined = salted_join(
                keyed,
                self.entries.select("word", col(step.column).alias("value")),
                ["word"],
                "left",
            )
            mapped = step.on_columns(col("token"), col("value")).alias("token")
            tokens = joined.select(
                id_col, "pos", mapped, isnull("value").alias("unlisted")
            ).dropna(subset="token")
        token_lists = tokens.groupBy(id_col).agg(
            sort_array(collect_list(struct("pos", "token")))["token"].alias("tokens"),
            count_if("unlisted").cast("int").alias("n_unlisted"),
        )
        rewritten = documents.drop("tokens").join(token_lists, id_col, "left")
        return rewritten.withColumn("tokens", coalesce("tokens", array())).fillna(
            0, "n_unlisted"
        )


def _rewrite_batch(
    token_lists: pa.Array, entries: dict[str, pa.Array], steps: Sequence[LookupStep]
) -> pa.Array:
    """Apply the steps once per distinct token in a batch, then rebuild the token lists from the results."""
    encoded = token_lists.flatten().dictionary_encode()
    mapped = encoded.dictionary
    for step in steps:
        keys = mapped
        if step.any_case:
            # Arrow's lowercasing does not handle Unicode special cases, such as the final sigma.
            keys = pa.array(
                [token and token.lower() for token in mapped.to_pylist()], mapped.type
            )
        entry_indices = pc.index_in(keys, entries["word"])
        mapped = step.on_arrays(mapped, entries[step.column].take(entry_indices))
    codes = encoded.indices.to_numpy()
    keep_mask = np.asarray(mapped.is_valid())[codes]
    unmatched_mask = np.asarray(entry_indices.is_null())[codes]
    offsets = np.cumsum(np.append(0, token_lists.value_lengths().fill_null(0)))

    def cumsum_at_offsets(mask: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(0, mask), dtype=np.int32)[offsets]

    tokens = pa.ListArray.from_arrays(
        cumsum_at_offsets(keep_mask), mapped.take(codes[keep_mask])
    )
    n_unlisted = np.diff(cumsum_at_offsets(keep_mask & unmatched_mask))
    return pa.StructArray.from_arrays([tokens, n_unlisted], ["tokens", "n_unlisted"])
