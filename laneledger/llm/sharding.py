"""Training shards in a reproducible random order, using a two-pass external shuffle.

The first pass distributes the records into small buckets by a seeded hash. The second shuffles
each bucket in memory with Fisher-Yates. Concatenating the buckets gives a uniformly random
permutation of the table (Rao 1961, Sandelius 1962), which is split into shards of equal length.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    reverse,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from laneledger.llm.frames import let, stored
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.numbering import number_rows
from laneledger.sinks.tables import read_with_schema

_RECORD_OVERHEAD = 16
_BUCKETS_PER_SECTION = 4096


def record_size() -> Column:
    """Return a record's size in bytes: the UTF-8 length of ``text`` plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _RECORD_OVERHEAD


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to ``path/shard=<n>`` and read it back.

    Reading a shard's files in filename order yields its rows in ``slot`` order. ``path`` must not
    already exist.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled.write.partitionBy("shard").parquet(path, compression="zstd")
    return read_with_schema(docs.sparkSession, path, shuffled.schema)


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_rows: int = 256,
    bucket_bytes: int = 2**22,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it. Shard sizes differ by at most one row.

    The order depends on the ids, the bucket count and the seed, not on the input partitioning.
    Every row is assigned, including those with a null or duplicate id or a null text. All columns
    are preserved, except that an existing ``shard`` or ``slot`` is replaced. Empty input gives
    empty output.

    Args:
        bucket_rows: Maximum average number of rows per bucket.
        bucket_bytes: Maximum average bytes per bucket, which is the effective limit for long texts.
    """
    if min(n_shards, bucket_rows, bucket_bytes) < 1:
        raise ValueError(
            "The number of shards and the size of a bucket must be positive"
        )
    n_rows, n_bytes = docs.agg(count("*"), F.sum(record_size())).first()
    n_buckets = max(1, ceil(n_rows / bucket_rows), ceil((n_bytes or 0) / bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), "id", "copy"), lit(n_buckets))
    bucketed = _number_duplicate_ids(docs).withColumn("bucket", bucket)
    offsets = stored(_compute_bucket_offsets(bucketed.groupBy("bucket").count()))

    buckets = (
        bucketed.repartitionByRange("bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("id", "copy", "record")).alias("held"))
        .join(broadcast_if_small(offsets), "bucket")
    )
    # The order of collect_list is nondeterministic, so sort by id before shuffling.
    sort_keys = transform(
        "held", lambda row, i: struct(row["id"], row["copy"], i.alias("at"))
    )
    permutation = fisher_yates(
        sort_array(sort_keys)["at"], xxhash64(lit(seed), "bucket")
    )
    shuffled = buckets.select(
        "held", "offset", posexplode(permutation).alias("rank", "at")
    ).select(
        col("held")[col("at")]["record"].alias("record"),
        (col("offset") + col("rank")).alias("position"),
    )
    total = max(n_rows, 1)
    shard_expr = f"(position * {n_shards} DIV {total})"
    data_columns = (
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    )
    return shuffled.select(
        *(col("record")[name].alias(name) for name in data_columns),
        expr(shard_expr).cast("int").alias("shard"),
        expr(
            f"position - ({shard_expr} * {total} + {n_shards - 1}) DIV {n_shards}"
        ).alias("slot"),
    )


def fisher_yates(items: Column, seed: Column) -> Column:
    """Shuffle an array by swapping each item, last to first, with a random one at or before it."""

    def swap(acc: Column, i: Column) -> Column:
        def swap_with(j: Column) -> Column:
            return transform(
                acc,
                lambda item, index: when(index == i, acc[j])
                .when(index == j, acc[i])
                .otherwise(item),
            )

        return let(pmod(xxhash64(seed, i), i + 1).cast("int"), swap_with)

    def shuffle(array: Column) -> Column:
        return aggregate(reverse(transform(array, lambda _, i: i)), array, swap)

    return let(items, shuffle)


def _number_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Number the rows that share an id, so that duplicates also spread across all buckets."""
    records = docs.select(xxhash64("doc_id").alias("id"), struct("*").alias("record"))
    duplicate_ids = stored(
        records.groupBy("id").count().filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return records.withColumn("copy", lit(1).cast("long"))
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates = records.join(duplicate_ids, "id", "left_semi")
    duplicates = stored(duplicates.withColumn("serial", monotonically_increasing_id()))
    numbered = number_rows(
        duplicates, ["id"], [xxhash64(to_json("record")), "serial"], "copy"
    )
    unique = records.join(duplicate_ids, "id", "left_anti").withColumn(
        "copy", lit(1).cast("long")
    )
    return unique.unionByName(numbered.drop("serial"))


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Compute each bucket's row offset with a two-level prefix sum, so no task sees all buckets."""
    counts = counts.withColumn("section", expr(f"bucket DIV {_BUCKETS_PER_SECTION}"))
    sections = counts.groupBy("section").agg(F.sum("count").alias("count"))
    section_offset = F.sum("count").over(Window.orderBy("section")) - col("count")
    local_offset = F.sum("count").over(
        Window.partitionBy("section").orderBy("bucket")
    ) - col("count")
    return counts.join(
        sections.select("section", section_offset.alias("before")), "section"
    ).select("bucket", (col("before") + local_offset).alias("offset"))
