"""Write the priced parcels as CSV files partitioned by region."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    format_string,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from laneledger.errors import ControlTotalError
from laneledger.functions.charges import is_surcharged
from laneledger.functions.numbers import (
    AMOUNT_TOTAL_TYPE,
    BASE_TOTAL_TYPE,
    integer_divide,
    sum_or_zero,
)
from laneledger.functions.routing import bucket_names, assign_bucket, concat_lane_key
from laneledger.functions.tiers import RATE_COLUMNS
from laneledger.operators.joins import broadcast_if_small
from laneledger.operators.lanes import RATE_TEXT_COLUMNS
from laneledger.operators.numbering import number_rows
from laneledger.operators.portions import in_numbered_tasks, in_portions
from laneledger.operators.reshaping import stack
from laneledger.plans.billing.headings import get_header_overrides
from laneledger.plans.billing.pricing import load_priced_shipments
from laneledger.sinks.csv_files import write_folders
from laneledger.terms import STANDARD_POLICY, BillingPolicy
from laneledger.workspace import materialize, resolve_output_path

_INPUT_ORDER = ("row_id", "rate_used")


def export_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Price all shipments, write them as CSV files by region, and return the control totals."""
    priced = load_priced_shipments(spark, data_dir, policy)
    exported = write_export(
        priced, resolve_output_path(spark, output_dir, "export"), ["row_id"], policy
    )
    return control_totals(exported, policy)


def write_export(
    priced: DataFrame, path: str, input_order: Sequence[str], policy: BillingPolicy
) -> DataFrame:
    """Overwrite the export at ``path`` and return the rows read back from the files.

    Each file is sorted with surcharged returns first, then by ``input_order``.
    """
    order = [is_surcharged().desc(), *input_order]
    rows = build_export_rows(priced, policy)
    if policy.few_files:
        return _write_export(
            rows.hint("rebalance", "bucket"), path, ["bucket"], order, policy
        )
    with in_portions(rows, ["bucket"], policy.rows_per_file) as partitioned:
        return _write_export(partitioned, path, ["bucket"], order, policy)


def control_totals(exported: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Total the rows, charges and files from ``write_export`` per bucket, including empty ones."""
    file_stats = exported.groupBy("bucket", "_metadata.file_name").agg(
        count("*").alias("rows"),
        count_if(is_surcharged()).alias("surcharged"),
        F.sum("base_charge").alias("base"),
        F.sum("return_charge").alias("returned"),
    )
    return (
        stack([file_stats, get_all_buckets(exported.sparkSession, policy)])
        .groupBy("bucket")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("surcharged").alias("surcharged_rows"),
            sum_or_zero("base", BASE_TOTAL_TYPE).alias("base_total"),
            sum_or_zero("returned", AMOUNT_TOTAL_TYPE).alias("return_total"),
            count("rows").alias("file_count"),
            coalesce(F.max("rows"), lit(0)).alias("largest_file_rows"),
        )
    )


def require_complete_export(totals: DataFrame, priced_count: int) -> None:
    """Raise ``ControlTotalError`` if the exported row count differs from the priced row count."""
    exported_count = totals.agg(F.sum("row_count")).first()[0]
    if exported_count != priced_count:
        raise ControlTotalError(
            f"{priced_count} rows were priced, but {exported_count} exported"
        )


def build_export_rows(priced: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Project priced rows to finance's export schema and assign each a ``bucket``.

    The six rates keep their original text from the sheet. The region mapping and the tier report
    both have a ``volume_region``, disambiguated by the suffixes ``_x`` and ``_y``. With finance
    headers enabled, the rounded weight swaps position with the extract's raw weight.
    """
    if policy.finance_headings:
        weight_swap = {"weight": "billed_weight", "billed_weight": "weight"}
        priced = priced.select(
            *(weight_swap.get(name, name) for name in priced.columns)
        )
    renames = {"volume_region": "volume_region_x", "tier_region": "volume_region_y"}
    return (
        priced.drop("has_lane", *RATE_COLUMNS)
        .withColumnsRenamed(renames | dict(zip(RATE_TEXT_COLUMNS, RATE_COLUMNS)))
        .withColumns({"lane_key": concat_lane_key(), "bucket": assign_bucket(policy)})
    )


def get_all_buckets(spark: SparkSession, policy: BillingPolicy) -> DataFrame:
    """Return one row per ``bucket``, so that reports can include empty buckets."""
    return spark.tvf.explode(lit(bucket_names(policy))).toDF("bucket")


def assign_chunks(
    spark: SparkSession, data_dir: str, *, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Assign each export row its exact position and numbered file within its bucket."""
    priced = load_priced_shipments(spark, data_dir, policy)
    chunks = assign_chunk_numbers(
        build_export_rows(priced, policy), policy, carry=["row_id"]
    )
    file_name = chunk_file_name()
    return chunks.select(
        "bucket", "row_position", "row_id", "surcharged", "chunk_no", file_name
    )


def chunk_file_name() -> Column:
    """The ``file_name`` by which finance knows a chunk, as in ``Bali/Bali_1.csv``."""
    return format_string("%s/%s_%d.csv", "bucket", "bucket", "chunk_no").alias(
        "file_name"
    )


def export_in_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write each bucket as numbered files, all full except the last, and return a file listing.

    Unlike ``export_billing``, this sorts all rows, so file assignment is deterministic. The
    listing has each file's ``file_name`` and its dedicated ``folder`` under ``output_dir``.
    """
    rows = build_export_rows(load_priced_shipments(spark, data_dir, policy), policy)
    chunk_keys = ["bucket", "chunk_no"]
    path = resolve_output_path(spark, output_dir, "chunked_export")
    with whole_chunks(rows, compute_chunk_boundaries(rows, policy), policy) as chunks:
        exported = _write_export(chunks, path, chunk_keys, _chunk_order(), policy)
    partition_dir = format_string(
        "chunked_export/bucket=%s/chunk_no=%d", *chunk_keys
    ).alias("folder")
    return exported.groupBy(*chunk_keys, chunk_file_name(), partition_dir).agg(
        count("*").alias("row_count"),
        count_if("surcharged").alias("surcharged_rows"),
        F.min("row_position").alias("first_position"),
    )


def assign_chunk_numbers(
    rows: DataFrame, policy: BillingPolicy, carry: Sequence[str]
) -> DataFrame:
    """Number the export rows in each bucket, surcharged returns first, and assign ``chunk_no``.

    Args:
        carry: Columns to pass through. Must include ``row_id``, which defines the input order.
            If included, ``rate_used`` breaks ties between rows of the same parcel.
    """
    routed = rows.select("bucket", is_surcharged().alias("surcharged"), *carry)
    numbered = number_rows(routed, ["bucket"], _chunk_order(carry), "row_position")
    return numbered.withColumn("chunk_no", _chunk_no_at(col("row_position"), policy))


def compute_chunk_boundaries(rows: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Return one materialized row per export chunk, computed by numbering only the sort keys.

    ``count`` is the chunk's row count and ``start`` is its first sort key. Sort keys can tie, so
    ``tied_from`` is the position of the first row with that key, which may be in an earlier chunk.
    """
    numbered = assign_chunk_numbers(rows, policy, carry=_INPUT_ORDER).withColumn(
        "start", _sort_key()
    )
    is_chunk_start = (col("row_position") - 1) % policy.rows_per_file == 0
    chunk_starts = materialize(
        numbered.filter(is_chunk_start).select("bucket", "chunk_no", "start")
    )
    ties = numbered.join(
        broadcast_if_small(chunk_starts), ["bucket", "start"], "left_semi"
    )
    ties = ties.groupBy("bucket", "start").agg(F.min("row_position").alias("tied_from"))
    chunk_sizes = numbered.groupBy("bucket", "chunk_no").count()
    return materialize(
        chunk_starts.join(ties, ["bucket", "start"]).join(
            chunk_sizes, ["bucket", "chunk_no"]
        )
    )


@contextmanager
def whole_chunks(
    rows: DataFrame, chunks: DataFrame, policy: BillingPolicy
) -> Iterator[DataFrame]:
    """Yield the rows with one sorted partition per chunk from ``compute_chunk_boundaries``.

    The partitioning holds only inside the ``with`` block. The columns match those of
    ``assign_chunk_numbers`` with every column passed through, but without its shuffle.
    """
    num_partitions = max(chunks.count(), 1)
    carry = rows.drop("bucket").columns
    routed = rows.select("bucket", is_surcharged().alias("surcharged"), *carry)
    chunked = _with_chunk_no(routed, chunks, num_partitions, policy)
    partition_id = col("_before") + col("chunk_no") - 1
    order = ["bucket", "chunk_no", *_chunk_order()]
    with in_numbered_tasks(chunked, partition_id, num_partitions, order) as sorted_rows:
        # The lower 33 bits of this id hold the row index within the partition.
        position_in_chunk = monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
        position = (col("chunk_no") - 1) * policy.rows_per_file + position_in_chunk
        yield sorted_rows.select(
            *routed.columns, position.alias("row_position"), "chunk_no"
        )


def _with_chunk_no(
    routed: DataFrame, chunks: DataFrame, max_chunks: int, policy: BillingPolicy
) -> DataFrame:
    """Add ``chunk_no`` and the offset ``_before``, the number of chunks in preceding buckets."""
    chunk_count = size("_starts")
    boundaries = (
        chunks.groupBy("bucket")
        .agg(
            sort_array(collect_list("start")).alias("_starts"),
            sort_array(collect_list("tied_from")).alias("_tied_from"),
        )
        .withColumn(
            "_before", F.sum(chunk_count).over(Window.orderBy("bucket")) - chunk_count
        )
    )

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = try_element_at("_starts", index + step) <= _sort_key()
        return when(can_advance, index + step).otherwise(index)

    # Binary search for the last chunk whose start key is at or before the row's sort key.
    steps = lit([2**power for power in reversed(range(max_chunks.bit_length()))])
    chunked = routed.join(broadcast_if_small(materialize(boundaries)), "bucket")
    chunk_no = col("chunk_no")
    chunked = chunked.withColumn("chunk_no", aggregate(steps, lit(1), advance_search))
    output_cols = [*routed.columns, "_before"]
    if chunks.filter(_chunk_no_at(col("tied_from"), policy) < chunk_no).isEmpty():
        return chunked.select(*output_cols, chunk_no.cast("long"))

    # When tied sort keys span a chunk boundary, assign those rows to chunks by row number.
    tied_from = element_at("_tied_from", chunk_no)
    is_tied = element_at("_starts", chunk_no) == _sort_key()
    spans_boundary = is_tied & (_chunk_no_at(tied_from, policy) < chunk_no)
    tie_window = Window.partitionBy("bucket", "_first").orderBy(*_INPUT_ORDER)
    tied_chunk_no = _chunk_no_at(
        col("_first") + row_number().over(tie_window) - 1, policy
    )
    tied_rows = (
        chunked.filter(spans_boundary)
        .select(*output_cols, tied_from.alias("_first"))
        .select(*output_cols, tied_chunk_no)
    )
    return (
        chunked.filter(~spans_boundary)
        .select(*output_cols, chunk_no.cast("long"))
        .union(tied_rows)
    )


def _chunk_order(available_cols: Sequence[str] = _INPUT_ORDER) -> list[Column | str]:
    return [
        desc("surcharged"),
        *(name for name in _INPUT_ORDER if name in available_cols),
    ]


def _sort_key() -> Column:
    """Return a composite sort key whose ascending order matches ``_chunk_order``."""
    return struct((~col("surcharged")).alias("plain"), *_INPUT_ORDER)


def _chunk_no_at(position: Column, policy: BillingPolicy) -> Column:
    return integer_divide(position - 1, policy.rows_per_file) + 1


def _write_export(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
    policy: BillingPolicy,
) -> DataFrame:
    return write_folders(
        rows,
        path,
        partition_by=partition_cols,
        order=order,
        rows_per_file=policy.rows_per_file,
        headings=get_header_overrides(policy),
    )
