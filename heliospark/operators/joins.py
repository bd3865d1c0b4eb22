"""Many-to-one joins that tolerate hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_BYTES = 64 * 2**20


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using null-safe equality.

    Spark broadcasts the table if it is small enough. Otherwise AQE's skew join handling splits a
    hot key over many tasks, but only if both sides come directly from a shuffle. A table that
    was just grouped by the join key would skip that shuffle and disable skew handling. The
    null-safe comparison hashes keys differently from a groupBy, which preserves the shuffle.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def estimate_key_bytes(key: str) -> Column:
    """Return an aggregate estimating a string column's size in a join hash table, in bytes."""
    return F.coalesce(F.sum(F.octet_length(key) + 32), F.lit(0))


def broadcast_if_small(keys_df: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast the keys if they fit the size threshold; larger key sets use a shuffle join.

    Without the hint, Spark would estimate their size from the wide source rows and always shuffle.
    """
    return F.broadcast(keys_df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else keys_df
