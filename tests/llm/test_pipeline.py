"""Test that each corpus pipeline stage affects only the rows it targets."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm import stages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_documents_df,
    random_text,
    load_sample_rows,
    write_tables,
)
from tests.support import data_dir, collect_tuples

# The insult and the credential are synthetic test values.
INSULT = "grumblewart"
SECRET = "9f3c1be07a5d48e2b6c90d17f4a8e35b"
TEXTS = {
    **{
        doc_id: random_text(doc_id, 60) + f" {INSULT}" * (doc_id < 12)
        for doc_id in range(80)
    },
    100: f"{random_text(100, 30_000)} {INSULT}",
    101: random_text(20, 60),
    102: random_text(20, 64),
    103: f"{random_text(103, 30_000)} {random_text('item', 10)}",
    104: f"{random_text(104, 30_000)} token = {SECRET}",
    **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    None: "a row without an id",
}
ROWS = [
    (doc_id, text, None, None, text and len(text) or None)
    for doc_id, text in [*TEXTS.items(), (30, TEXTS[30])]
]
TOXIC = {*range(12), 100}
COPIES = {101, 102}
CONTAMINATED = {103}
# Besides the credential, the long runs of "a" and "b" in the last edge-case text are detected as hex keys.
REDACTED_TEXTS = {
    doc_id: re.sub("[0-9a-f]{24,}", "[REDACTED]", TEXTS[doc_id])
    for doc_id in (104, 199 + len(EDGE_CASE_TEXTS))
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    labels = [(doc_id, int(doc_id < 12)) for doc_id in range(80)]
    benchmark = [(1, random_text("item", 25))]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=ROWS,
        labels=labels,
        benchmark=benchmark,
    )


def apply(spark, stage, input_dir):
    docs_df = make_documents_df(spark, ROWS, SCHEMAS["documents"])
    result_df = stage(spark, docs_df, input_dir)
    assert result_df.dtypes == docs_df.dtypes
    return Counter(collect_tuples(result_df, *docs_df.columns[:5]))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [(stages.drop_toxic, TOXIC), (stages.drop_contaminated, CONTAMINATED)],
)
def test_filter_stage_drops_only_flagged_documents(spark, tables, stage, dropped):
    assert apply(spark, stage, tables) == Counter(
        row for row in ROWS if row[0] not in dropped
    )


def test_deduplication_keeps_one_row_per_group(spark, tables):
    assert apply(spark, stages.drop_near_duplicates, tables) == Counter(
        {row for row in ROWS if row[0] not in COPIES}
    )


def test_masking_changes_only_texts_with_secrets(spark, tables):
    expected = [
        (
            (row[0], text, None, None, len(text))
            if (text := REDACTED_TEXTS.get(row[0]))
            else row
        )
        for row in ROWS
    ]
    assert apply(spark, stages.mask_secrets, tables) == Counter(expected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, tables, stage):
    assert (
        stage(spark, make_documents_df(spark, [], SCHEMAS["documents"]), tables).count()
        == 0
    )


def test_pipeline_encodes_documents_that_pass_all_stages(spark, tables):
    retained_texts = {
        doc_id: text or ""
        for doc_id, text in TEXTS.items()
        if doc_id not in TOXIC | COPIES | CONTAMINATED
    }
    encoded_df = corpus_pipeline.run(spark, tables)
    assert Counter(collect_tuples(encoded_df, "doc_id", "text")) == Counter(
        (retained_texts | REDACTED_TEXTS).items()
    )


def test_pipeline_retains_most_sample_documents(spark):
    encoded_df = corpus_pipeline.run(spark, data_dir("sf0.01"))
    assert 0.7 < encoded_df.count() / len(load_sample_rows("documents")) < 0.9
