"""Helpers for joining parcels to lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

# Session config key for the broadcast threshold, in bytes on disk.
BROADCAST_LIMIT = "spark.laneledger.broadcastLimit"
_DEFAULT_BROADCAST_LIMIT = 16 * 2**20

# Compressed files can hold very many rows, so also check the row count unless the table is tiny.
_TINY_BYTES = 2**20
_MAX_BROADCAST_ROWS = 2_000_000

# Maximum number of tasks that the rows of a single join key are spread across.
_NUM_SALTS = 1024


def broadcast_if_small(
    df: DataFrame, bounded_by: Sequence[DataFrame] = ()
) -> DataFrame:
    """Add a broadcast hint if ``df`` is known to be within ``BROADCAST_LIMIT``.

    If it is larger or its size is unknown, fall back to a shuffle join, where adaptive query
    execution handles skewed keys.

    Args:
        df: The DataFrame to be joined.
        bounded_by: Tables whose combined size is an upper bound for ``df`` and is measured
            instead. Spark estimates an aggregate of the parcels to be as large as the parcels,
            even if it has at most one row per lookup row.
    """
    return broadcast(df) if _is_broadcastable(df, bounded_by) else df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    bounded_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join ``left``, which may have skewed keys, to ``right``, which grows with the data.

    Broadcasts ``right`` if it is small. Otherwise salts ``left`` by hashing its ``spread_by``
    column, and replicates ``right`` only for the salts that occur for each key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        bounded_by: See ``broadcast_if_small``.
    """
    if _is_broadcastable(right, bounded_by):
        return left.join(broadcast(right), list(keys), how)
    salted = left.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    replicated = salted.select(*keys, "_salt").distinct().join(right, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_counts(df: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the non-key columns of ``counts`` to ``df``, using 0 for unmatched keys."""
    count_cols = [name for name in counts.columns if name not in keys]
    filled = (coalesce(name, lit(0)).alias(name) for name in count_cols)
    return df.join(counts, list(keys), "left").select(*df.columns, *filled)


def size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a table on disk."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_broadcastable(df: DataFrame, bounded_by: Sequence[DataFrame]) -> bool:
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )
    tables = bounded_by or [df]
    size = sum(map(size_in_bytes, tables))
    if size > limit:
        return False
    return (
        size <= _TINY_BYTES
        or sum(table.count() for table in tables) <= _MAX_BROADCAST_ROWS
    )
