"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs). An SVM that only separates two
related languages can concentrate its weights on their differences. Each SVM is trained in its own task on a
bounded sample; prediction is a single narrow transformation over the full texts.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from skyledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_ragged,
    concat_ranges,
    row_sums,
    run_offsets,
    sliding_integers,
)
from skyledger.llm.calibration import Sigmoid
from skyledger.llm.tables import (
    ScratchSpace,
    broadcast_if_small,
    repartition_if_small,
    sample_per_label,
    select_texts,
)
from skyledger.llm.tasks import Columns, map_groups, map_slices
from skyledger.llm.words import SPACE, build_translation_table, wrap_texts, text_bytes

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}
FEATURE_BITS = 16
NGRAM_BYTES = (2, 3, 4)
# Limits the size of the broadcast model; each classifier takes 256 KiB.
MAX_CLASSIFIERS = 1024
# Training texts are augmented with excerpts of these word counts so the classifiers handle short texts.
EXCERPT_WORDS = (1, 3, 10, 30)
_PENALTY, _EPOCHS, _CALIBRATION_FOLDS = 1.0, 8, 5
_LETTERS_ONLY = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


@dataclass(frozen=True)
class Features:
    """Sparse unit vectors holding the square roots of each text's relative hashed byte n-gram frequencies."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract features from at most 65,535 texts, ignoring case, digits and ASCII punctuation."""
        data, offsets = text_bytes(wrap_texts(pc.utf8_lower(texts), " ", "   "))
        data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY) + b"   ", np.uint8)
        word_mask = (data[:-3] != SPACE) | (data[1:-2] != SPACE)
        four_grams = sliding_integers(data, 4)[word_mask]
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
        )[word_mask]
        ngram_hashes = (
            (four_grams & (1 << 8 * size) - 1) * np.uint32(0x9E3779B1)
            >> 32 - FEATURE_BITS
            for size in NGRAM_BYTES
        )
        keys = np.concatenate([rows | hashes for hashes in ngram_hashes])
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(runs).astype(np.float32)
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        )
        frequencies = counts / np.repeat(
            np.diff(runs[offsets]).astype(np.float32), np.diff(offsets)
        )
        return cls(
            (keys & (1 << FEATURE_BITS) - 1).astype(np.intp),
            np.sqrt(frequencies),
            offsets,
        )

    def take(self, rows: np.ndarray) -> "Features":
        """Select the vectors at the given row indices."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return Features(
            self.columns[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with a dense weight vector."""
        return row_sums(weights[self.columns] * self.values, self.offsets)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Candidate classes with SVM weights and calibration for each pair, in order; a pair's first class is positive."""

    candidates: list[str]
    machines: list[tuple[np.ndarray, Sigmoid]]

    def decide(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and its pairwise-coupled probability, which also breaks ties."""
        shape = len(features.offsets) - 1, len(self.candidates)
        votes = np.zeros(shape)
        odds_against = np.zeros(shape)
        for (first, second), (weights, sigmoid) in zip(
            combinations(range(shape[1]), 2), self.machines
        ):
            positive_prob = sigmoid(features.dot(weights)).clip(1e-12, 1 - 1e-12)
            for class_id, class_prob in (
                (first, positive_prob),
                (second, 1 - positive_prob),
            ):
                votes[:, class_id] += class_prob > 0.5
                odds_against[:, class_id] += (1 - class_prob) / class_prob
        probabilities = 1 / (1 + odds_against)
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        predictions = (votes + probabilities).argmax(axis=1)
        return predictions, probabilities[np.arange(shape[0]), predictions]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        texts_per_language: int = 1000,
        families: Mapping[str, str] = FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on at most `texts_per_language` distinct texts per `lang`, sampled by hash from the full input.

        Rows with a null `lang` or no letters in `text` are dropped, and duplicate rows count once.
        """
        spark = examples.sparkSession
        scratch = ScratchSpace(examples.sparkSession, "languages")
        labelled = examples.select(
            col("lang").cast("string").alias("label"), col("text").cast("string")
        )
        labelled = (
            labelled.dropna()
            .filter(col("text").rlike(r"\p{L}"))
            .withColumn("key", xxhash64("text"))
        )
        sampled_keys = scratch.write(
            sample_per_label(
                labelled.select("label", "key").distinct(), texts_per_language
            )
        )
        labels = [
            row.label
            for row in sampled_keys.select("label").distinct().take(MAX_CLASSIFIERS + 2)
        ]
        labels_by_family = _group_by_family(labels, families)
        class_groups = [
            list(labels_by_family.values()),
            *([[label] for label in family] for family in labels_by_family.values()),
        ]
        class_pairs = [
            pair for classes in class_groups for pair in combinations(classes, 2)
        ]
        if len(class_pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"These languages need more than {MAX_CLASSIFIERS} machines; group them into families."
            )

        assignments = [
            (n, label, label in first)
            for n, (first, second) in enumerate(class_pairs)
            for label in first + second
        ]
        assignments = spark.createDataFrame(
            assignments, "machine int, label string, positive boolean"
        ).coalesce(1)
        sample = labelled.join(
            broadcast_if_small(sampled_keys), ["label", "key"], "left_semi"
        ).distinct()
        schema = "label string, key long, excerpt int, columns array<int>, values array<float>"
        training_data = map_slices(sample, _build_training_examples, schema).join(
            broadcast(assignments), "label"
        )
        trained = map_groups(
            training_data,
            "machine",
            _train_classifier,
            "machine int, weights binary, slope double, intercept double",
        )
        svms = iter(
            (np.frombuffer(row.weights, np.float32), Sigmoid(row.slope, row.intercept))
            for row in sorted(trained.collect())
        )
        scratch.drop(sampled_keys)

        def build_classifier(candidates: list[str]) -> OneVsOneClassifier:
            return OneVsOneClassifier(
                candidates, [next(svms) for _ in combinations(candidates, 2)]
            )

        return cls(
            build_classifier(list(labels_by_family)),
            [build_classifier(family) for family in labels_by_family.values()],
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` (its probability) and `family` per row, predicted from `text` only.

        Texts are never truncated, and duplicate rows and null IDs are preserved. The prediction is `und` with
        score 0 if the text is null or has no letters, or if the model had no training data. Ties are broken
        alphabetically. Empty input yields an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_slices(
            repartition_if_small(select_texts(docs)),
            lambda batch: {"doc_id": batch["doc_id"]}
            | broadcast_model.value.identify(batch["text"]),
            "doc_id long, lang_pred string, score double, family string",
            max_bytes=1 << 17,
        )

    def identify(self, texts: pa.Array) -> Columns:
        """Return the predicted language, score and family for a batch of texts."""
        labels, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = Features.of(texts)
            family_ids, family_probs = self.families.decide(features)
            has_letters = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            for family_id in np.unique(family_ids[has_letters]):
                rows = np.flatnonzero(has_letters & (family_ids == family_id))
                classifier = self.languages[family_id]
                language_ids, language_probs = classifier.decide(features.take(rows))
                labels[rows], scores[rows] = (
                    np.array(classifier.candidates, object)[language_ids],
                    family_probs[rows] * language_probs,
                )
                families[rows] = self.families.candidates[family_id]
        return {"lang_pred": labels, "score": scores, "family": families}


def _group_by_family(
    labels: list[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group labels by language family using the primary subtag, e.g. `pt` for `pt-BR`."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    labels_by_family = {}
    for label in sorted(labels):
        code = re.split("[-_]", label.lower())[0]
        labels_by_family.setdefault(family_by_code.get(code, code), []).append(label)
    return labels_by_family


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    """Extract features for each text and its excerpts."""
    texts = []
    for text, key in zip(batch["text"].to_pylist(), batch["key"].to_pylist()):
        words = text.split()
        starts = (key // size % max(len(words) - size + 1, 1) for size in EXCERPT_WORDS)
        texts += [
            text,
            *(
                " ".join(words[start : start + size])
                for start, size in zip(starts, EXCERPT_WORDS)
            ),
        ]
    features = Features.of(pa.array(texts, pa.string()))
    source_rows, excerpt_ids = np.divmod(np.arange(len(texts)), 1 + len(EXCERPT_WORDS))
    return {
        "label": batch["label"].take(source_rows),
        "key": batch["key"].take(source_rows),
        "excerpt": excerpt_ids,
        "columns": to_list_array(features.columns, features.offsets),
        "values": to_list_array(features.values, features.offsets),
    }


def _train_classifier(lessons: pa.RecordBatch) -> Columns:
    """Train one SVM on all examples, calibrating on a holdout set when both splits contain both classes."""
    features = Features(to_ragged(lessons["columns"])[0], *to_ragged(lessons["values"]))
    is_positive = lessons["positive"].to_numpy(zero_copy_only=False)
    rows = pc.sort_indices(
        lessons, [(name, "ascending") for name in ("key", "excerpt", "label")]
    ).to_numpy()
    is_holdout = lessons["key"].to_numpy()[rows] % _CALIBRATION_FOLDS == 0
    weights = _fit_linear_svm(features, is_positive, rows)
    if (
        len(set(is_positive[rows[is_holdout]]))
        == len(set(is_positive[rows[~is_holdout]]))
        == 2
    ):
        rows, calibration_weights = rows[is_holdout], _fit_linear_svm(
            features, is_positive, rows[~is_holdout]
        )
    else:
        calibration_weights = weights
    sigmoid = Sigmoid.fit(
        features.take(rows).dot(calibration_weights),
        is_positive[rows],
        np.ones(len(rows)),
    )
    return {
        "machine": lessons["machine"][:1],
        "weights": [weights.tobytes()],
        "slope": [sigmoid.slope],
        "intercept": [sigmoid.intercept],
    }


def _fit_linear_svm(
    features: Features, is_positive: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Minimize the squared hinge loss over the given rows by dual coordinate descent (Hsieh et al. 2008)."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(is_positive)
    offsets = features.offsets.tolist()
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    diagonal = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(rows).tolist():
            entries = slice(offsets[row], offsets[row + 1])
            columns = features.columns[entries]
            values = features.values[entries]
            gradient = (
                signs[row] * float(weights[columns] @ values)
                - 1
                + diagonal * duals[row]
            )
            if step := max(-gradient / (1 + diagonal), -duals[row]):
                duals[row] += step
                weights[columns] += step * signs[row] * values
    return weights
