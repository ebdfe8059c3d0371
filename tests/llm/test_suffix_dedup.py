"""Test suffix arrays against a naive sort, and substring dedup against a sliding-window scan."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm.suffix_array import build_suffix_arrays
from laneledger.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
)


def expected_deduplicated_rows(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is None, doc[0])
    ):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            duplicate_mask[start : start + length] |= (
                data[start : start + length] in seen
            )
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), duplicate_mask.item)
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            remaining_bytes,
        )
    return to_multiset(results[row[:2]] for row in rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 3, 256]), max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_sort(sequences):
    symbols, expected = [], []
    for sequence in sequences:
        suffixes = sorted(
            (sequence[start:], start) for start in range(len(sequence) + 1)
        )
        expected += [len(symbols) + start for _, start in suffixes]
        symbols += [*sequence, 0]
    assert build_suffix_arrays(np.array(symbols, np.uint16)).tolist() == expected


def test_removes_exactly_the_duplicate_bytes(spark, either_scale):
    passage = generate_text("passage", 60, "cc")
    long_text = generate_text("long", 50_000)
    texts = [
        f"{generate_text(n, 20)}{passage[n % 7 :]}{generate_text(-n, 20)}"
        for n in range(1, 90)
    ]
    texts += [
        make_near_duplicate(generate_text(n % 5, 200, "bb"), 4, n) for n in range(30)
    ]
    texts += [generate_text("edge", 40)[:size] for size in (101, 100, 99)]
    texts += [
        "a" * 500,
        "ab" * 300,
        long_text[262_000:262_400],
        3 * generate_text("thrice", 30),
    ]
    Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (3, texts[3]),
        *make_edge_case_rows(),
        (9999, long_text[9:]),
    ]
    assert to_multiset(
        remove_duplicate_substrings(create_documents_df(spark, rows))
    ) == expected_deduplicated_rows(rows, 100)


@pytest.mark.parametrize("length", [1, 3, 14])
def test_custom_min_length_on_two_letter_alphabet(spark, length):
    rows = [(n, "".join(Random(n).choices("ab", k=n))) for n in range(80)]
    assert to_multiset(
        remove_duplicate_substrings(create_documents_df(spark, rows), length)
    ) == expected_deduplicated_rows(rows, length)


def test_matches_reference_on_sample_data(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert to_multiset(
        remove_duplicate_substrings(docs_df)
    ) == expected_deduplicated_rows(docs_df.collect(), 100)
