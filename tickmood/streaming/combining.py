"""Map-side pre-aggregation of streaming rows before they are shuffled to per-symbol state.

A stateful function receives all rows for a key in one task. Pre-aggregation limits that to a few rows per Arrow batch,
even for a hot symbol. A regular aggregation cannot be used because it would be stateful itself in a streaming query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``. The output schema defaults to the input schema."""
    return df.mapInArrow(
        lambda batches: (
            output_batch
            for batch in batches
            for output_batch in func(pa.table(batch)).to_batches()
        ),
        schema or df.schema,
    )


def get_last_rows_per_key(
    table: pa.Table,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int = 1,
    summed: Sequence[str] = (),
) -> pa.Table:
    """Return the last ``n_rows`` per key by ``order_cols``, with ``summed`` columns totaled over all the key's rows."""
    if not len(table):
        return table
    table = table.sort_by(
        [(name, "ascending") for name in [*key_cols, *order_cols]],
        null_placement="at_start",
    )
    key_changed = np.any(
        [pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in key_cols],
        axis=0,
    )
    group_starts = np.flatnonzero(np.append(True, key_changed))
    group_sizes = np.diff(group_starts, append=len(table))
    group_ids = np.repeat(np.arange(len(group_starts)), group_sizes)
    tail_indices = np.flatnonzero(
        (group_starts + group_sizes)[group_ids] - np.arange(len(table)) <= n_rows
    )
    totals = {
        name: np.add.reduceat(table[name].to_numpy(), group_starts)[
            group_ids[tail_indices]
        ]
        for name in summed
    }
    return pa.table(
        {
            name: totals[name] if name in totals else table[name].take(tail_indices)
            for name in table.column_names
        }
    )
