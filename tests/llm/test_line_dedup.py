"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from laneledger.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from laneledger.llm.shingles import MinHashBands
from tests.llm.support import (
    to_multiset,
    brute_force_components,
    create_documents_df,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    split_words,
)


def make_corpus():
    rng = Random(0)
    chain_text = generate_text("chain", 200)
    line_pool = [
        make_near_duplicate(generate_text("family", 25), n % 5, n) for n in range(80)
    ]
    line_pool += [chain_text[start : start + 150] for start in range(0, 300, 9)] + [
        "",
        " ",
        "ok",
        "ok",
        "é🌸",
    ]
    texts = [
        "\n".join([*rng.sample(line_pool, 3), generate_text(n, 15), "a common end"])
        for n in range(70)
    ]
    return [
        *enumerate(texts),
        (70, "ok\n\nok"),
        (None, texts[0]),
        (5, texts[5]),
        *make_edge_case_rows(),
    ]


def expected_deduplicated_rows(rows):
    docs = sorted(
        {row[:2] for row in rows if row[1]}, key=lambda doc: (doc[0] is None, doc)
    )
    line_records = [
        (doc, line_no, line)
        for doc in docs
        for line_no, line in enumerate(doc[1].split("\n"))
        if split_words(line)
    ]
    components, _ = brute_force_components(
        [get_shingles(line) for _, _, line in line_records], 80
    )
    for doc_id, text, *_ in rows:
        duplicates = {
            line_no: (
                line_records[min(component)][0][0],
                line_records[min(component)][1],
            )
            for i, ((doc, line_no, _), component) in enumerate(
                zip(line_records, components, strict=True)
            )
            if doc == (doc_id, text) and min(component) < i
        }
        remaining_lines = (
            line
            for i, line in enumerate((text or "").split("\n"))
            if i not in duplicates
        )
        yield doc_id, text and "\n".join(remaining_lines), [
            (i, *original) for i, original in duplicates.items()
        ]


def test_keeps_first_line_of_each_component(spark, either_scale):
    assert to_multiset(
        find_duplicate_lines(create_documents_df(spark, make_corpus()))
    ) == to_multiset(expected_deduplicated_rows(make_corpus()))


def test_drops_only_documents_left_blank_by_deduplication(spark):
    first, second = generate_text(1), generate_text(2)
    rows = [
        (1, first),
        (2, f"{first}!\n "),
        (3, f"{second}\n{first}"),
        (4, None),
        (5, "\n"),
    ]
    expected = [rows[0], (3, second), *rows[3:]]
    result_df = drop_duplicate_lines(create_documents_df(spark, rows))
    assert to_multiset(result_df.drop("n_chars")) == to_multiset(
        create_documents_df(spark, expected).drop("n_chars")
    )


@pytest.mark.parametrize("words", [4, 12, 100])
def test_minhash_estimates_jaccard_and_lsh_bands_have_high_recall(words):
    lines = [generate_text(n, words).ljust(14, "x") for n in range(3000)]
    pairs = [(line, line[: len(line) - (len(line) - 4) // 5]) for line in lines]
    similarity = np.mean(
        [len(get_shingles(b)) / len(get_shingles(a)) for a, b in pairs]
    )

    def compare_bands(num_bands, rows_per_band):
        band_hashes = (
            MinHashBands(5, num_bands, rows_per_band)(pa.array(texts))[0]
            for texts in zip(*pairs)
        )
        return np.equal(*band_hashes).reshape(-1, num_bands)

    assert compare_bands(128, 1).mean() == pytest.approx(similarity, abs=0.01)
    assert compare_bands(21, 6).any(axis=1).mean() > 0.99
