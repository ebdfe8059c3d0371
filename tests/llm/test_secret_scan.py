"""Test secret scanning. All keys and passwords are fake and grant no access."""

import re
from random import Random

import pytest
from laneledger.llm.randomness import ALPHABETS, filter_random_tokens, score_randomness
from tests.llm.support import to_multiset

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def expected_secret_spans(text):
    matches = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def random_encoded_string(encoding, length, seed):
    return "".join(Random(seed).choices(ALPHABETS[encoding], k=length))


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_random_token_p_values_are_approximately_uniform(spark, encoding):
    tokens_df = spark.createDataFrame(
        [(random_encoded_string(encoding, 400, n),) for n in range(1000)], ["token"]
    )
    scored_rows = score_randomness(tokens_df).collect()
    assert {row.encoding for row in scored_rows} == {encoding}
    for alpha in (0.05, 0.5):
        rejection_rate = sum(row.p_value < alpha for row in scored_rows) / len(
            scored_rows
        )
        assert rejection_rate == pytest.approx(alpha, abs=0.06)


def test_p_values_are_compared_among_tokens_of_similar_length(spark):
    short_tokens = [(20, 0.004), *9 * [(20, 0.9)]]
    long_tokens = [(100, 0.004), *9 * [(100, 1e-9)]]
    rows = [("hex", *row) for row in short_tokens + long_tokens]
    scored_df = spark.createDataFrame(
        rows, "encoding string, length int, p_value double"
    )
    assert to_multiset(
        filter_random_tokens(scored_df, 0.01).drop("encoding")
    ) == to_multiset(short_tokens)
