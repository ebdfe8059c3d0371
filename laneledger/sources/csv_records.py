"""Assemble physical CSV lines into records, processing each file's splits in parallel.

A quoted cell may contain a line break, so a task that starts mid-file cannot tell whether its
first line begins a record. Each split is therefore evaluated for both initial quote states.
A prefix scan over the results, one small row per split, then resolves the actual state.

A line with an unclosed quote starts a multiline record only if a later line closes it validly.
Otherwise it is a single-line record, so a stray quote corrupts one record, not the rest of the file.

Results for the two states are stored in two-element arrays: index 0 for a split that starts
outside a quoted cell, and index 1 for one that starts inside.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from laneledger.functions.csv_cells import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    has_valid_quotes,
    strip_carriage_return,
)
from laneledger.operators.joins import broadcast_if_small
from laneledger.workspace import materialize

_SPLIT_KEYS = ["path", "split"]


def records_from_splits(physical_lines: DataFrame, file_name: Column) -> DataFrame:
    """Assemble lines into records with columns ``file_name``, ``line_no`` and ``line_text``.

    Args:
        physical_lines: A text scan with columns ``path``, ``file_size``, ``split`` and ``text``.
        file_name: An expression that derives the file name from ``path``.
    """
    lines = materialize(_track_quote_state(physical_lines))
    start_states = broadcast_if_small(
        materialize(_compute_split_start_states(lines, file_name))
    )
    start_state = col("case")
    is_open = col("open_after")[start_state] & coalesce("closes_ahead", "closes_later")
    line_no = col("earlier_records") + _running_record_count() + is_open.cast("int")
    bom = when(col("serial") == col("marked_serial"), BYTE_ORDER_MARK).otherwise("")
    numbered_lines = lines.join(start_states, _SPLIT_KEYS).withColumns(
        {"line_no": line_no, "text": concat(bom, "text")}
    )

    is_multiline = is_open | (col("open_before")[start_state] & isnotnull("closes"))
    sorted_lines = sort_array(collect_list(struct("split", "serial", "text")))
    multiline_records = (
        numbered_lines.filter(is_multiline)
        .groupBy("file_name", "line_no")
        .agg(array_join(sorted_lines["text"], "\n").alias("line_text"))
    )
    single_line_records = numbered_lines.filter(~is_multiline).withColumnRenamed(
        "text", "line_text"
    )
    records = single_line_records.select(*multiline_records.columns).union(
        multiline_records
    )
    return records.withColumn("line_text", strip_carriage_return(col("line_text")))


def _track_quote_state(physical_lines: DataFrame) -> DataFrame:
    """Compute the quote state before and after each line, and a running record count per split.

    ``closes`` is whether a line validly closes an open quoted cell, or null if it leaves one open.
    A cell not resolved within its split is assumed to continue; its lines count as ``undecided``.
    """
    text = strip_carriage_return(col("text"))
    continuation_text = concat(lit('"'), text)
    resolves_quote = text.contains('"') & ~ends_inside_quotes(continuation_text)
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    starts_multiline = col("opens") & coalesce("closes_ahead", lit(True))
    lines = (
        physical_lines.withColumn("serial", monotonically_increasing_id())
        .withColumn("opens", ends_inside_quotes(text))
        .withColumn("closes", when(resolves_quote, has_valid_quotes(continuation_text)))
        .withColumn("closes_ahead", _next_non_null("closes", _SPLIT_KEYS, "serial"))
        .withColumn("leaves_open", array(starts_multiline, isnull("closes")))
    )
    is_open = col("open_after")
    is_undecided = isnull("closes_ahead")
    record_counts = _for_both_quote_states(
        lambda state: count_if(~is_open[state]).over(split_window)
    )
    undecided_counts = _for_both_quote_states(
        lambda state: count_if(is_open[state] & is_undecided).over(split_window)
    )
    return _with_open_after(lines, split_window).select(
        *physical_lines.columns,
        "serial",
        "closes",
        "closes_ahead",
        coalesce(lag("open_after").over(split_window), lit([False, True])).alias(
            "open_before"
        ),
        "open_after",
        record_counts.alias("ended"),
        undecided_counts.alias("undecided"),
    )


def _compute_split_start_states(lines: DataFrame, file_name: Column) -> DataFrame:
    """Compute each split's initial quote state (``case``) and record offset.

    ``closes_later`` is whether a later split validly closes a quoted cell left open by this one.
    """
    last_value_aliases = {
        "open_after": "open_at_end",
        "ended": "ended",
        "undecided": "undecided",
    }
    splits = (
        lines.groupBy(*_SPLIT_KEYS, "file_size")
        .agg(
            *(
                max_by(name, "serial").alias(alias)
                for name, alias in last_value_aliases.items()
            ),
            min_by("closes", when(isnotnull("closes"), col("serial"))).alias("closes"),
            F.min("serial").alias("first_serial"),
            F.sum(octet_length("text") + 1).alias("bytes"),
        )
        .withColumn(
            "closes_later", _next_non_null("closes", ["path"], "split").eqNullSafe(True)
        )
        .withColumn(
            "leaves_open",
            _for_both_quote_states(
                lambda state: col("open_at_end")[state] & col("closes_later")
            ),
        )
    )
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split")
    record_offset = (
        F.sum(_running_record_count()).over(ordered_window) - _running_record_count()
    )
    # Spark strips the BOM. Detect it as 3 missing bytes, or 2 if there is no trailing newline.
    has_bom = (col("file_size") - F.sum("bytes").over(file_window)).isin(2, 3)
    bom_line_id = when(has_bom & (col("split") == 0), col("first_serial")).alias(
        "marked_serial"
    )
    return (
        _with_open_after(splits, ordered_window)
        .withColumn(
            "case",
            lag(col("open_after")[0], default=False).over(ordered_window).cast("int"),
        )
        .select(
            *_SPLIT_KEYS,
            "case",
            "closes_later",
            bom_line_id,
            record_offset.alias("earlier_records"),
        )
        .withColumn("file_name", file_name)
    )


def _running_record_count() -> Column:
    start_state = col("case")
    standalone_count = when(col("closes_later"), 0).otherwise(
        col("undecided")[start_state]
    )
    return col("ended")[start_state] + standalone_count


def _next_non_null(column: str, partition_by: Sequence[str], order_by: str) -> Column:
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}"
    return expr(f"lead({column}) IGNORE NULLS OVER ({window})")


def _with_open_after(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``open_after`` using a prefix scan of the ``leaves_open`` transitions over ``window``.

    Each transition resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    The result is the last reset value (or the initial state), flipped once per subsequent toggle.
    """
    from_outside = col("leaves_open")[0]
    from_inside = col("leaves_open")[1]
    toggle_count = col("reversals")
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("int") - toggle_count
    )
    last_reset_offset = last(reset_offset, ignorenulls=True).over(window)
    open_after = _for_both_quote_states(
        lambda state: (coalesce(last_reset_offset, lit(state)) + toggle_count) % 2 == 1
    )
    with_toggle_count = transitions.withColumn(
        "reversals", count_if(from_outside & ~from_inside).over(window)
    )
    return with_toggle_count.withColumn("open_after", open_after)


def _for_both_quote_states(build_expr: Callable[[int], Column]) -> Column:
    return array(build_expr(0), build_expr(1))
