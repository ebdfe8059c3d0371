"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import re

from laneledger.llm.decontamination import drop_contaminated, detect_contamination
from laneledger.llm.queries import benchmark_leaks
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    run_library_sql,
)

BENCHMARK_ITEMS = [
    (n, generate_text(("item", n), num_words))
    for n, num_words in enumerate([3, 5, 8, 24, 44, 300])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[3],
    (6, None),
    (7, " ?! "),
    (8, BENCHMARK_ITEMS[4][1]),
]


def expected_contamination(text):
    def tokenize(value):
        return re.findall(r"[^\W_]+", (value or "").lower())

    matches = {}
    for item_id, item in BENCHMARK_ITEMS:
        if item_shingles := get_shingles(tokenize(item)):
            containment = len(
                item_shingles
                & get_shingles(tokenize(text), min(5, len(tokenize(item))))
            ) / len(item_shingles)
            matches |= {item_id: containment} if containment >= 0.75 else {}
    return bool(matches), sorted(matches), max(matches.values(), default=0.0)


def make_corpus():
    excerpts = [
        " ".join(BENCHMARK_ITEMS[4][1].split()[:num_words])
        for num_words in range(30, 45)
    ]
    excerpts += [
        " ".join(BENCHMARK_ITEMS[5][1].split()[:num_words])
        for num_words in (225, 226, 227)
    ]
    excerpts += [item.upper().replace(" ", ",\n") for _, item in BENCHMARK_ITEMS[:6]]
    rows = [
        (n, f"{generate_text(n)} {excerpt} {generate_text(-n, 400)}")
        for n, excerpt in enumerate(excerpts)
    ]
    return (
        rows
        + [rows[-1], (None, BENCHMARK_ITEMS[0][1]), (9007, BENCHMARK_ITEMS[2][1])]
        + make_edge_case_rows()
    )


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_detects_exactly_the_items_at_or_above_threshold(spark, either_scale):
    result_df = detect_contamination(
        create_documents_df(spark, make_corpus()), make_benchmark_df(spark)
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], *expected_contamination(row[1])) for row in make_corpus()
    )
    assert not result_df.filter("containment = 0.75").isEmpty()


def test_keeps_clean_rows_with_all_columns(spark):
    clean_rows = [row for row in make_corpus() if not expected_contamination(row[1])[0]]
    result_df = drop_contaminated(
        create_documents_df(spark, make_corpus()), make_benchmark_df(spark)
    )
    assert to_multiset(result_df) == to_multiset(create_documents_df(spark, clean_rows))


def test_empty_benchmark_drops_no_rows(spark):
    assert drop_contaminated(
        create_documents_df(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())


def test_benchmark_leaks_matches_sql_spec(spark, sample_dir):
    assert to_multiset(benchmark_leaks(spark, sample_dir)) == run_library_sql(
        "benchmark_leaks", sample_dir
    )
