"""Quality filtering: reject texts that are statistical outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from laneledger.llm.covariance import (
    chi_squared_quantile,
    fit_mcd,
    snap_to_grid,
    squared_distance,
)
from laneledger.llm.frames import WORD_PATTERN, let, map_ngrams, spaced, stored
from laneledger.operators.joins import broadcast_if_small

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WIDTH = 8
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each statistic, transformed to be roughly symmetric, and the spread always treated as normal.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_non_letters / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_doubled_words / n_words)": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        least_words: Minimum word count. Shorter texts are always rejected. At least 1.
        most_repeat_percent: Maximum percentage of words in repeated passages.
        tail: Fraction of a normally distributed group that would be rejected.
        least_peers: Minimum texts per language and source. Smaller groups use the language's fit.
    """

    least_words: int = 20
    most_repeat_percent: int = 30
    tail: float = 1e-4
    least_peers: int = 30


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Score each text by its robust Mahalanobis distance within its ``lang`` and ``source``.

    Returns ``doc_id``, the text's counts, ``base_failed``, ``kept`` and ``distance``. Texts that
    fail the word count or repetition check, including null and empty ones, have a null distance
    and are excluded from the fit. A null language or source forms its own group. Duplicate rows
    are all counted and get the same result, and texts are never truncated. Empty input gives
    empty output, and other columns are ignored regardless of their names.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``."""
    rejected = stored(
        _apply_quality_rules(docs, rules)
        .filter(~col("kept"))
        .select("row_key")
        .distinct()
    )
    return docs.join(
        broadcast_if_small(rejected), _row_key() == rejected["row_key"], "left_anti"
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.least_words, 1)) | too_repetitive
    features = array(*(snap_to_grid(expr(statistic)) for statistic in _STATISTICS))
    doc_stats = stored(_add_text_counts(docs)).withColumns(
        {"base_failed": base_failed, "point": when(~base_failed, features)}
    )
    groups = explode(array("peers", "language")).alias("group")
    fits = fit_mcd(
        doc_stats.filter(~base_failed).select(groups, "point"),
        list(_STATISTICS.values()),
    )

    fit = struct("centre", "precision")
    peer_fits = fits.filter(col("members") >= rules.least_peers)
    peer_fits = peer_fits.select(col("group").alias("peers"), fit.alias("of_peers"))
    language_fits = fits.select(
        col("group").alias("language"), fit.alias("of_language")
    )
    max_distance = chi_squared_quantile(len(_STATISTICS), rules.tail) ** 0.5
    return (
        doc_stats.join(broadcast_if_small(peer_fits), "peers", "left")
        .join(broadcast_if_small(language_fits), "language", "left")
        .withColumn("fit", coalesce("of_peers", "of_language"))
        .select(*doc_stats.columns, "fit.*")
        .withColumn("distance", sqrt(squared_distance(len(_STATISTICS))))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text", isnull("lang"), "lang", "source")


def _add_text_counts(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        _row_key().alias("row_key"),
        xxhash64(lit("peers"), isnull("lang"), "lang", "source").alias("peers"),
        xxhash64(lit("language"), "lang").alias("language"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Stripping lowercase letters removes most prose, which speeds up the regex counts below.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "").alias("rest"),
    )
    n_capitals = regexp_count("rest", lit(r"\p{L}"))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("rest", lit(_SYMBOL_PATTERN)),
        "n_capitals": n_capitals,
        "n_non_letters": length("rest") - n_capitals,
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_doubled_words": let(col("words"), _count_doubled_words),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    return tokenized.withColumns(counts).drop("words", "lines", "rest")


def _count_doubled_words(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check short-circuits most texts."""
    all_distinct = let(
        map_ngrams(words, _REPEAT_WIDTH, xxhash64),
        lambda hashes: size(array_distinct(hashes)) == size(hashes),
    )
    ngrams = transform(
        map_ngrams(words, _REPEAT_WIDTH, spaced),
        lambda ngram, i: struct(ngram.alias("window"), i.alias("at")),
    )
    starts = let(sort_array(ngrams), _find_repeat_starts)
    return when(all_distinct, 0).otherwise(let(starts, _count_covered_words))


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_entry = get(ordered, i - 1)
        next_entry = get(ordered, i + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WIDTH))
    )
    return aggregate(covered_counts, lit(0), lambda acc, count: acc + count)
