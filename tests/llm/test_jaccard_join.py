"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import string
from fractions import Fraction
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from laneledger.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from laneledger.llm.queries import similarity_components
from laneledger.llm.shingles import word_shingle_sets
from laneledger.llm.voronoi import JaccardSpace, LocalJoin
from tests.llm.support import (
    to_multiset,
    brute_force_components,
    create_documents_df,
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    run_library_sql,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sets_of(rows):
    return [
        get_shingles(split_words((row[1] or "").translate(ASCII_LOWERCASE_TABLE)))
        for row in rows
    ]


def make_corpus():
    """Build loose and tight clusters, a long chain, exact duplicates and pairs at the threshold."""
    chain_words = generate_text("chain", 800).split()
    short_words = generate_text("short", 8).split()
    texts = [
        make_near_duplicate(generate_text("loose", 120), 1 + n % 4, n)
        for n in range(50)
    ]
    texts += [make_near_duplicate(generate_text("tight", 300), 1, n) for n in range(40)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 690, 13)]
    texts += 40 * [generate_text("loose", 120)] + [generate_text("loose", 120).upper()]
    texts += [" ".join(short_words[:num_words]) for num_words in range(1, 9)] + [
        "Éa b",
        "éa b",
        "éA\nB",
    ]
    texts += [
        f"{generate_text('common', 50)} {generate_text(n, 12)}" for n in range(40)
    ]
    Random(0).shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *make_edge_case_rows()]


def test_components_and_degrees_match_brute_force(spark, either_scale):
    rows = make_corpus()
    shingle_sets = sets_of(rows)
    components, degrees = brute_force_components(shingle_sets, 75)
    min_doc_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    expected = zip(
        [row[0] for row in rows],
        map(len, shingle_sets),
        min_doc_ids,
        degrees,
        strict=True,
    )
    assert to_multiset(
        cluster_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(expected)


def test_keeps_one_row_per_component(spark):
    rows = make_corpus()
    components = {
        frozenset(component)
        for component in brute_force_components(sets_of(rows), 75)[0]
    }
    expected = [rows[min(component)] for component in components]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(create_documents_df(spark, expected))


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_local_join_finds_each_edge_once_for_any_region_shape(percent, count_links):
    space = JaccardSpace(
        partial(word_shingle_sets, width=1), Fraction(percent, 100), count_links
    )
    for seed in range(25):
        rng = Random(seed)
        starts = [rng.randrange(1 + 8 * seed) for _ in range(rng.randint(2, 150))]
        token_sets = [
            frozenset(range(start, start + rng.randint(20, 30))) for start in starts
        ]
        keys = np.arange(len(token_sets))
        texts = [" ".join(map(str, tokens)) for tokens in token_sets]
        local_join = LocalJoin(
            pa.record_batch({"key": keys, "copies": keys**0, "text": texts}), space
        )
        local_join.join(keys, 0 * keys, 0)
        result = local_join.findings()
        roots = keys.copy()
        n_links = 0 * keys
        roots[result["key"]], n_links[result["key"]] = result["root"], result["n_links"]
        components, degrees = brute_force_components(token_sets, percent)
        assert roots.tolist() == list(map(min, components))
        assert not count_links or n_links.tolist() == degrees


def test_similarity_components_matches_sql_spec(spark, sample_dir):
    expected = run_library_sql("similarity_components", sample_dir)
    assert to_multiset(similarity_components(spark, sample_dir)) == expected
