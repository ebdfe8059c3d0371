"""Test the byte network's gradients and its accuracy on held-out text."""

import numpy as np
import pytest

from laneledger.llm.byte_network import ByteNetwork
from laneledger.llm.language_id import (
    LanguageSettings,
    identify_languages,
    train_language_model,
)
from laneledger.llm.queries import predicted_languages
from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 4, seed=0)
    network.weights = [param.astype(float) for param in network.weights]
    windows = rng.integers(20, size=(8, 16), dtype=np.uint8)
    classes = np.arange(8) % 3

    def compute_loss():
        return -np.log(network.predict(windows)[range(8), classes]).mean()

    for param, grad in zip(
        network.weights, network.gradients(windows, classes), strict=True
    ):
        loss_before = compute_loss()
        param += 1e-7 * grad
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (grad**2).sum(), rel=1e-3
        )


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(spark):
    train_rows = [
        (n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(60)
    ]
    train_df = create_documents_df(spark, train_rows + make_edge_case_rows())
    model = train_language_model(
        train_df, LanguageSettings(steps=150, most_windows=600)
    )
    rows = [(n, generate_text("new", 12, lang)) for n, lang in enumerate(SYLLABLES)]
    rows += [
        (3, f"{generate_text(1, 300, 'aa')} {generate_text(2, 900, 'bb')}"),
        (4, "12 + 3"),
        *make_edge_case_rows(),
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert to_multiset([row.doc_id] for row in predictions) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[n].lang_pred for n in (0, 1, 2, 3, 9005)] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "aa",
    ]
    assert 0.6 < by_id[3].score < 0.9 < by_id[9005].score
    assert {by_id[n][1:] for n in (4, 9000, 9001, 9002)} == {("und", 0.0)}


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("bb", ("bb", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, lang, expected):
    docs_df = create_documents_df(spark, [(1, "text", lang)])
    assert identify_languages(docs_df, train_language_model(docs_df)).collect() == [
        (1, *expected)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
