"""Test sharded trie scoring against a Counter-based reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from skyledger.llm import plans
from skyledger.llm.elias_fano import (
    MISSING,
    EliasFano,
    encode_level,
    serialize_levels,
    deserialize_levels,
)
from skyledger.llm.language_model import LanguageModel, train
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    load_sample_rows,
    with_edge_case_rows,
)
from tests.support import data_dir, collect_dicts, collect_tuples

BOUNDARY_TOKEN = b""


def tokens(text):
    return [*(text or "").encode().lower().split(), BOUNDARY_TOKEN]


def trigrams(text):
    words = tokens(text)
    return zip([None, BOUNDARY_TOKEN, *words], [BOUNDARY_TOKEN, *words], words)


class ReferenceModel:
    """Counter-based smoothed trigram model. If `rounded` is set, stored factors are quantized as in the trie."""

    def __init__(self, texts, rounded):
        self.triples = Counter(trigram for text in texts for trigram in trigrams(text))
        self.pairs, self.words = Counter(), Counter()
        for (_, prev, word), count in self.triples.items():
            self.pairs[prev, word] += count
            self.words[word] += count
        self.total = self.words.total()
        self.stored = (
            (lambda factor: 10 ** (round(16 * math.log10(factor)) / 16))
            if rounded
            else lambda factor: factor
        )

    def unigram(self, word):
        return (self.words[word] + 1) / (self.total + len(self.words) + 1)

    def probability(self, prev2, prev, word):
        prior_weight = 4 * (1 + self.words[prev]) ** 0.75
        bigram_prob = (self.pairs[prev, word] + prior_weight * self.unigram(word)) / (
            self.words[prev] + prior_weight
        )
        prob = self.stored(bigram_prob) if self.pairs[prev, word] else bigram_prob
        if prev2 is None:
            return prob
        prior_weight = (
            4 * (1 + self.words[prev2] * self.words[prev] / self.total) ** 0.75
        )
        lift = 1 + self.triples[prev2, prev, word] / (prior_weight * bigram_prob)
        return (
            prob
            * self.stored(lift)
            * self.stored(prior_weight / (self.pairs[prev2, prev] + prior_weight))
        )

    def check(self, row, text):
        words = tokens(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(words),
            sum(word in self.words for word in words),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(self.unigram(word)) for word in words), rel=1e-10
        )
        expected = sum(
            math.log10(self.probability(*trigram)) for trigram in trigrams(text)
        )
        assert row["score"] == pytest.approx(expected, abs=1e-6 * len(words))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**62) | st.integers(0, 50)),
    st.lists(st.integers(0, 2**62) | st.integers(0, 60)),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(np.frombuffer(EliasFano.encode(values), np.uint8))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_trie_level_lookup_returns_node_index_or_missing():
    nodes = sorted(
        random.Random(1).sample(
            [(parent, word) for parent in range(40) for word in range(1, 9)], 60
        )
    )
    serialized = serialize_levels([encode_level(40, *np.array(nodes).T, np.arange(60))])
    (level,) = deserialize_levels(np.frombuffer(serialized, np.uint8))
    queries = [(parent, word) for parent in range(40) for word in range(20)]
    expected = [nodes.index(node) if node in nodes else MISSING for node in queries]
    assert level.children(*np.array(queries).T).tolist() == expected


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b a", ""], rounded=False)
    for context in [
        (None, BOUNDARY_TOKEN),
        (BOUNDARY_TOKEN, b"a"),
        (b"a", b"b"),
        (b"c", b"new"),
    ]:
        assert sum(
            model.probability(*context, word) for word in [*model.words, b"new"]
        ) == pytest.approx(1)


def test_scores_match_reference_with_many_shards_and_skewed_bigram(spark, tmp_path):
    texts = [" of the ".join(random_text(seed, 30, "ab").split()) for seed in range(40)]
    rows = with_edge_case_rows([*texts, random_text("long", 20_000, "abc"), "Of THE"])
    model_dir = f"{tmp_path}/model"
    is_training = col("doc_id") % 3 != 2
    model, scores_df = train(
        make_documents_df(spark, rows), is_training, model_dir, shard_tokens=1000
    )
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3 != 2],
        rounded=True,
    )
    assert len(model.shards.hot_pairs) and model.shards.n_shards > 20
    assert Counter(row["doc_id"] for row in collect_dicts(scores_df)) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in collect_dicts(scores_df):
        reference.check(row, dict(rows)[row["doc_id"]])
    unseen_texts = {1: "never seen of the aba", 2: texts[0], 3: None}
    for doc_id, row in collect_by_id(
        LanguageModel.load(spark, model_dir).score(
            make_documents_df(spark, unseen_texts.items())
        )
    ).items():
        reference.check(row, unseen_texts[doc_id])


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_all_tokens_are_unknown_without_training_rows(spark, tmp_path, rows):
    _, scores_df = train(
        make_documents_df(spark, rows), lit(False), f"{tmp_path}/model"
    )
    assert collect_tuples(scores_df) == [
        (doc_id, False, len(tokens(text)), 0, 0.0, 0.0) for doc_id, text in rows
    ]


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        rounded=True,
    )
    scores = collect_by_id(plans.trigram_scores(spark, data_dir("sf0.01")))
    for doc_id, text in texts.items():
        assert (scores[doc_id]["held_out"], scores[doc_id]["train_tokens"]) == (
            doc_id in held_out_ids,
            reference.total,
        )
        reference.check(scores[doc_id], text)
    assert sum(scores[doc_id]["score"] for doc_id in held_out_ids) > sum(
        scores[doc_id]["base_score"] for doc_id in held_out_ids
    )
