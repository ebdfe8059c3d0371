"""Statistical tests of whether a token was drawn at random from an encoding's alphabet."""

from __future__ import annotations

from math import factorial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    cbrt,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    floor,
    greatest,
    lit,
    log,
    log10,
    log2,
    position,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    substr,
    transform,
    try_divide,
    when,
)

from laneledger.llm.frames import let, stored
from laneledger.operators.joins import broadcast_if_small

# Common key encodings, smallest alphabet first. A token gets the first that has all its symbols.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "upper_base36": digits + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/_-",
}

# Used for letters-only tokens, since words would pass too easily in a single-case encoding.
_LETTERS_ONLY_ENCODING = "base62"
_SYMBOL_CLASSES = [digits, ascii_uppercase, ascii_lowercase, "+/_-"]

_MIN_P_VALUE = 1e-30
_LEVELS_PER_DECADE = 64


def score_randomness(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s inferred ``encoding`` and a ``p_value`` for randomness in that encoding.

    Four tests are combined by Fisher's method: chi-squared goodness-of-fit tests of the symbol
    and symbol class frequencies; a runs test on the alphabet's lower and upper halves; and a
    serial correlation test of adjacent symbols. Tokens must have at least two symbols, all from
    the ``mixed`` alphabet.
    """
    token = col("token")
    alphabet = col("alphabet")
    encoding = when(token.rlike("^[A-Za-z]+$"), _LETTERS_ONLY_ENCODING)
    for name, symbols in ALPHABETS.items():
        encoding = encoding.when(token.rlike(f"^[{symbols}]+$"), name)
    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    values = transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)

    def compute_p_value(symbol_values: Column) -> Column:
        alphabet_size = F.length(alphabet).cast("double")
        return _combine_p_values(
            _symbol_test(token, symbol_values, alphabet),
            _class_test(token, alphabet),
            _runs_test(symbol_values, alphabet_size),
            _serial_test(symbol_values, alphabet_size),
        )

    return (
        tokens.withColumn("encoding", encoding)
        .withColumn("alphabet", alphabets[col("encoding")])
        .withColumn("p_value", let(values, compute_p_value))
        .drop("alphabet")
    )


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep the rows of a materialized table whose ``p_value`` does not reject randomness.

    A discovery is a token dropped as non-random, so the rate bounds the expected fraction of real
    keys among the dropped tokens. The tests gain power with ``length``, so the Benjamini-Hochberg
    procedure is applied separately per ``encoding`` and power-of-two length bucket, over the whole
    table. It uses a histogram of p-values, rounded up into narrow bins, instead of sorting rows.
    """
    strata = ["encoding", "length_class"]
    binned = scored_tokens.withColumns(
        {
            "length_class": floor(log2("length")),
            "level": ceil(log10("p_value") * _LEVELS_PER_DECADE),
        }
    )
    window = Window.partitionBy(*strata)
    ecdf = F.sum("count").over(window.orderBy("level")) / F.sum("count").over(window)
    is_significant = (
        F.pow(10, col("level") / _LEVELS_PER_DECADE) <= false_discovery_rate * ecdf
    )
    cutoffs = stored(
        binned.groupBy(*strata, "level")
        .count()
        .withColumn("cleared", when(is_significant, col("level")))
        .groupBy(*strata)
        .agg(F.max("cleared").alias("cleared"))
    )
    with_cutoffs = binned.join(broadcast_if_small(cutoffs), strata)
    return with_cutoffs.filter("cleared IS NULL OR level > cleared").select(
        *scored_tokens.columns
    )


def _symbol_test(token: Column, values: Column, alphabet: Column) -> Column:
    length = size(values).cast("double")
    alphabet_size = F.length(alphabet)
    counts = transform(
        array_distinct(values),
        lambda value: length
        - F.length(replace(token, substr(alphabet, value + 1, lit(1)))),
    )
    sum_squares = aggregate(counts, lit(0.0), lambda acc, count: acc + count * count)
    return _chi_squared_tail(
        sum_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_test(token: Column, alphabet: Column) -> Column:
    statistic, n_classes = lit(0.0), lit(0)
    for symbols in _SYMBOL_CLASSES:
        pattern = lit(f"[{symbols}]")
        expected = (
            regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        term = try_divide((regexp_count(token, pattern) - expected) ** 2, expected)
        statistic += coalesce(term, lit(0.0))
        n_classes += alphabet.rlike(f"[{symbols}]").cast("int")
    return _chi_squared_tail(statistic, greatest(n_classes - 1, lit(1)))


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Test that each symbol after the first starts a new run with probability 0.5."""
    return _autocorrelation_test(
        transform(values, lambda value: signum(value - (alphabet_size - 1) / 2))
    )


def _serial_test(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    return _autocorrelation_test(
        transform(values, lambda value: (value - mean) / stddev)
    )


def _autocorrelation_test(standardised: Column) -> Column:
    """Return the two-sided p-value of the lag-1 autocorrelation, assuming independent scores."""

    def z_score(scores: Column) -> Column:
        n_pairs = size(scores) - 1
        products = transform(
            F.slice(scores, 1, n_pairs), lambda score, i: score * scores[i + 1]
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x) / sqrt(n_pairs)

    return 2 * _normal_tail(F.abs(let(standardised, z_score)))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper tail probability with the Wilson-Hilferty cube root transform."""

    def z_score(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)

    return _normal_tail(let(degrees_of_freedom, z_score))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the upper tail with Page's logistic formula (1977). The error is below 0.0002."""
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z + 0.070566 * z * z * z)))


def _combine_p_values(*p_values: Column) -> Column:
    def tail_probability(half_chi2: Column) -> Column:
        return exp(-half_chi2) * sum(
            half_chi2**n / factorial(n) for n in range(len(p_values))
        )

    neg_log_sum = -sum(
        log(greatest(p_value, lit(_MIN_P_VALUE))) for p_value in p_values
    )
    return greatest(let(neg_log_sum, tail_probability), lit(_MIN_P_VALUE))
