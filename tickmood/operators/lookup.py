"""Many-to-one lookup joins that handle tables of any size and skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.tickmood.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_MIN_HOT_KEY_SHARE = 1e-4
MAX_PUSHDOWN_KEYS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast limit, using its measured JSON size, not an estimate."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    ((size_bytes,),) = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()
    return size_bytes <= limit_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size allows, to avoid shuffling the other side of a join."""
    return broadcast(df) if fits_broadcast(df) else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that match the single column of ``keys``, which should be cheap to recompute.

    A small key set is pushed down to the scan, where Parquet's Bloom filters and page indexes skip non-matching data.
    A larger set is broadcast, so ``df`` is shuffled only if the keys also exceed the broadcast limit.
    """
    (key_col,), non_null_keys = keys.columns, keys.dropna()
    if (
        len(key_rows := non_null_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect())
        <= MAX_PUSHDOWN_KEYS
    ):
        return df.where(col(key_col).isin([value for (value,) in key_rows]))
    return df.join(broadcast_if_small(non_null_keys), key_col, "left_semi").select(
        *df.columns
    )


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "left",
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup_df``, which has at most one row per join key; ``how`` is ``left`` or ``inner``.

    The lookup table is measured first, so checkpoint it if it is expensive to compute. Within the limit it is
    broadcast and the facts are not shuffled. Otherwise both sides are shuffled, with hot keys salted.
    Pass ``can_broadcast`` to skip the measurement if the table's size, or a bound on it, is already known.
    """
    if fits_broadcast(lookup_df) if can_broadcast is None else can_broadcast:
        return facts.join(broadcast(lookup_df), join_keys, how)
    return salted_join(facts, lookup_df, join_keys, how)


def salted_join(
    facts: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across the shuffle partitions, replicating their lookup rows for each salt.

    A row's salt is a hash of its values and partition id, so it is deterministic across task retries, and identical
    rows from different partitions are still spread out.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = xxhash64(*join_keys)
    (hot_keys,) = (
        facts.select(key.alias("key"))
        .freqItems(["key"], max(0.5 / n_partitions, _MIN_HOT_KEY_SHARE))
        .first()
    )
    n_salts = when(key.isin(hot_keys), n_partitions).otherwise(1)
    salted = facts.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *facts.columns), n_salts)
    )
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
