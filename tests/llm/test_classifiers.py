"""Test language identification and toxicity scoring on held-out texts, and the toxicity nearest-neighbour index."""

from collections import Counter

import numpy as np
import pytest

from skyledger.llm import plans
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.block_max import NO_NEIGHBOUR, BlockMaxIndex, SparseVectors
from skyledger.llm.calibration import Sigmoid
from skyledger.llm.language_id import LanguageIdentifier
from skyledger.llm.tables import sample_per_label
from skyledger.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    SCHEMAS,
    collect_by_id,
    make_documents_df,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import data_dir, make_df, collect_dicts, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages: related languages share most of their alphabet.
ALPHABETS = {
    "da": "abcdeø",
    "sv": "abcdeö",
    "nb": "abcdeå",
    "es": "lmnopñ",
    "pt-BR": "lmnopã",
    "qq": "жзиклм",
}
# Made-up insults.
INSULTS = ["grumblewart", "snarfhead", "blatherskunk", "zzyzx"]


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms,
        matrix[rows, terms],
        lengths_to_offsets(np.bincount(rows, minlength=len(matrix))),
    )


def test_block_max_index_finds_exact_neighbours_with_ties():
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.integers(1, 4, (n, 60)) * (rng.random((n, 60)) < 0.04) / 4
        for n in (700, 300)
    )
    neighbours, dot_products = BlockMaxIndex(to_sparse_vectors(vectors), 60).search(
        to_sparse_vectors(queries), 30
    )
    exact_products = queries @ vectors.T
    top_k = np.argsort(-exact_products, axis=1, kind="stable")[:, :30]
    assert (dot_products == np.take_along_axis(exact_products, top_k, 1)).all()
    assert (neighbours == np.where(dot_products > 0, top_k, NO_NEIGHBOUR)).all()


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=20_000)
    fitted = Sigmoid.fit(
        scores, rng.random(20_000) < Sigmoid(2, -1)(scores), np.ones(20_000)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)


def test_sample_per_label_caps_size_and_keeps_all_rare_label_rows(spark):
    df = make_df(
        spark,
        "label string, key long",
        [("rare" if key < 7 else "common", key) for key in range(5000)],
    )
    sizes = Counter(collect_tuples(sample_per_label(df, 50), "label", "population"))
    assert (
        len(sizes) == 2 and sizes["rare", 7] == 7 and 49 <= sizes["common", 4993] <= 50
    )


def test_language_id_distinguishes_related_languages_using_full_text(spark):
    examples = [
        (n, random_text((n, lang), 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    examples += [(0, None, "fr"), (0, "123", "it"), (0, "no label", None), examples[0]]
    model = LanguageIdentifier.fit(
        make_documents_df(spark, examples, LABELLED_SCHEMA), texts_per_language=25
    )
    held_out = [random_text("unseen", 25, alphabet) for alphabet in ALPHABETS.values()]
    rows = with_edge_case_rows(
        [
            *held_out,
            f"{random_text(1, 5000, ALPHABETS['da'])} {random_text(2, 60_000, ALPHABETS['es'])}",
        ]
    )
    predictions = collect_dicts(model.predict(make_documents_df(spark, rows)))
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    predictions_by_id = {row["doc_id"]: row for row in predictions}
    assert [predictions_by_id[doc_id]["lang_pred"] for doc_id in range(7)] == [
        *ALPHABETS,
        "es",
    ]
    assert [predictions_by_id[doc_id]["family"] for doc_id in (0, 4, 5)] == [
        "germanic",
        "romance",
        "qq",
    ]
    for doc_id, text in rows:
        assert 0 <= predictions_by_id[doc_id]["score"] <= 1
        assert predictions_by_id[doc_id]["lang_pred"] in (
            ALPHABETS if any(map(str.isalpha, text or "")) else ["und"]
        )


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([(1, "hello", "en")], ("en", 1.0))]
)
def test_language_id_handles_zero_or_one_training_language(spark, examples, expected):
    model = LanguageIdentifier.fit(make_documents_df(spark, examples, LABELLED_SCHEMA))
    assert collect_tuples(
        model.predict(make_documents_df(spark, [(1, "text")])), "lang_pred", "score"
    ) == [expected]
    assert model.predict(make_documents_df(spark, [])).count() == 0


def test_language_id_accuracy_on_held_out_documents(spark):
    predictions = collect_by_id(plans.document_languages(spark, data_dir("sf0.01")))
    held_out = [
        row
        for row in load_sample_rows("documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        len(held_out) > 200
        and np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_detects_toxic_texts_and_returns_evidence(spark):
    examples = [
        (
            doc_id,
            random_text(doc_id, 50) + f" {INSULTS[doc_id % 4]}!" * (doc_id % 5 == 0),
        )
        for doc_id in range(300)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (300, 0),
    ]
    docs = make_documents_df(spark, [*examples, examples[0], (300, None)])
    model = ToxicityModel.fit(
        docs, make_df(spark, SCHEMAS["labels"], labels), examples_per_label=150
    )
    rows = with_edge_case_rows(
        [
            "You GRUMBLEWART.",
            "such snarfheads",
            f"{random_text('long', 80_000)} zzyzx",
            random_text("new", 99),
        ]
    )
    scores = collect_dicts(model.score(make_documents_df(spark, rows)))
    assert Counter(row["doc_id"] for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        assert (
            0.9 < row["score"] < 1
            if row["doc_id"] in (0, 1, 2)
            else 0 < row["score"] < 0.05
        )
        assert bool(row["evidence"]) == (row["doc_id"] in (0, 1, 2))
        assert all(
            example["toxic"] and example["doc_id"] % 5 == 0
            for example in row["evidence"]
        )


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark):
    # Synthetic data: every word of the duplicated text is more significant than any insult.
    duplicated_text = random_text("copied", 1200)
    examples = [
        (
            doc_id,
            random_text(doc_id, 50) + f" {INSULTS[doc_id % 4]}!" * (doc_id % 5 == 0),
        )
        for doc_id in range(600)
    ]
    examples += [
        (doc_id, f"{duplicated_text} copy{doc_id}") for doc_id in range(600, 900)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 600)) for doc_id, _ in examples]
    model = ToxicityModel.fit(
        make_documents_df(spark, examples), make_df(spark, SCHEMAS["labels"], labels)
    )
    toxic = [
        *(f"{random_text(insult, 50)} {insult}" for insult in INSULTS),
        f"{duplicated_text} once more",
    ]
    clean = [
        random_text("new", 99),
        f"{random_text('other', 99)} {random_text('copied', 5)}",
    ]
    filtered_df = model.keep_below(
        make_documents_df(spark, enumerate(toxic + clean)), plans.TOXICITY_THRESHOLD
    )
    assert collect_tuples(filtered_df, "doc_id") == [(5,), (6,)]
    assert len(model.space.terms) > 2048


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a")], []), ([(1, "a")], [(1, 0)])]
)
def test_toxicity_is_zero_without_toxic_training_examples(spark, rows, labels):
    docs = make_documents_df(spark, rows)
    scores = ToxicityModel.fit(docs, make_df(spark, SCHEMAS["labels"], labels)).score(
        docs
    )
    assert collect_tuples(scores) == [(doc_id, 0.0, []) for doc_id, _ in rows]


def test_toxicity_precision_recall_and_calibration_on_held_out_documents(spark):
    predictions = collect_by_id(plans.toxicity_scores(spark, data_dir("sf0.1")))
    held_out = [
        row | predictions[row["doc_id"]]
        for row in load_sample_rows("labels", "sf0.1")
        if predictions[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred, scores = (
        np.array([row[name] for row in held_out])
        for name in ("toxic", "predicted", "score")
    )
    assert y_true @ y_pred > 0.9 * max(y_true.sum(), y_pred.sum())
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
