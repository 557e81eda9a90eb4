"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels exist only for whole documents. Training therefore concatenates passages of labelled documents into code-switched
sequences, where each word inherits its document's label, and jointly learns feature and transition weights from them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep import defaults
from tabprep.functions.sql import quote
from tabprep.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_starts,
)
from tabprep.llm.columns import Columns, append_arrow_columns, sanitize_utf8
from tabprep.llm.crf import forward_backward
from tabprep.llm.word_features import (
    HASHED_FEATURES,
    WordSequences,
    Lexicons,
    word_features,
)
from tabprep.llm.words import WordSpans

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Size of the slice that a task labels at a time, measured as text bytes times number of languages.
SLICE_CELLS = 8 << 20
PASSAGES_PER_CHAIN = 4
CHAINS_PER_STEP = 64


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the CRF.

    Attributes:
        sample_documents: Maximum number of labelled rows to sample, split evenly across languages.
        sample_chars: Maximum characters per sampled row. Longer texts are cropped at a random offset.
        lexicon_min_texts: Minimum document frequency in a language's sample for a word to enter its lexicon.
        passage_words: Maximum words per passage in a training sequence. Larger values bias the model towards fewer
            language switches.
        steps: Number of gradient steps, each on newly generated sequences.
        learning_rate: AdaGrad step size.
        shrinkage: L2 penalty on the weights of the features that are active in a step.
    """

    sample_documents: int = 4000
    sample_chars: int = 2000
    lexicon_min_texts: int = 2
    passage_words: int = 40
    steps: int = 120
    learning_rate: float = 0.2
    shrinkage: float = 0.05
    seed: int = defaults.SEED


@dataclass(frozen=True)
class LanguageCRF:
    """A fitted CRF model. Its size is bounded by the training sample and the number of languages.

    Attributes:
        languages: Sorted language labels.
        lexicons: Common words of each language.
        weights: Feature weights, one row per language.
        transitions: Transition weights for each pair of adjacent labels.
    """

    languages: tuple[str, ...]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray

    def infer(
        self, sequences: WordSequences, features: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :func:`~tabprep.llm.crf.forward_backward` on the sequences, given the features of their word forms."""
        form_ids, feature_ids = features
        scores = np.array(
            [
                np.bincount(form_ids, weights[feature_ids], len(sequences.forms))
                for weights in self.weights
            ]
        )
        potentials = np.exp(scores - scores.max(axis=0)).T.copy()
        return forward_backward(
            potentials, sequences.items, sequences.offsets, np.exp(self.transitions)
        )


def fit_languages(
    df: DataFrame,
    text: str = "text",
    label: str = "lang",
    row_id: str = "doc_id",
    training: TrainingSettings = TrainingSettings(),
) -> LanguageCRF:
    """Fit a CRF on a bounded sample of the labelled rows whose text contains at least one letter.

    Rows are sampled by a hash of id and text, so the sample does not depend on partitioning. If no row qualifies,
    the model's only label is :data:`UNDETERMINED`.
    """
    sample = _draw_sample(df, text, label, row_id, training)
    sequences = WordSequences.of(WordSpans.split(sample["text"].combine_chunks()))
    has_words = np.diff(sequences.offsets) > 0
    sequences = sequences._replace(
        offsets=lengths_to_offsets(np.diff(sequences.offsets)[has_words])
    )
    languages, labels = np.unique(
        sample["label"].to_numpy()[has_words], return_inverse=True
    )
    languages = tuple(languages) or (UNDETERMINED,)
    model = LanguageCRF(
        languages,
        Lexicons.collect(sequences, labels, len(languages), training.lexicon_min_texts),
        np.zeros((len(languages), HASHED_FEATURES + len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if len(languages) > 1:
        _maximize_likelihood(model, sequences, labels, training)
    return model


def identify_languages(
    df: DataFrame, model: LanguageCRF, text: str = "text"
) -> DataFrame:
    """Label every word that contains a letter and append per-text predictions, in one scan with no shuffle.

    - ``lang_pred``: the language with the largest expected fraction of words. Ties go to the first in sorted order.
    - ``score``: that fraction.
    - ``lang_spans``: runs of consecutive words with the same most probable language, as ``lang``, ``start`` and
      ``end``, with offsets in code points.

    A text that is null or has no letters gets :data:`UNDETERMINED`, a score of 0 and no spans.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_slice(texts: pa.Array) -> Columns:
        words = WordSpans.split(texts)
        sequences = WordSequences.of(words)
        marginals, _ = model.infer(
            sequences, word_features(sequences.forms, model.lexicons)
        )
        n_words = np.diff(sequences.offsets)
        lang_fractions = (
            list_sums(marginals, sequences.offsets) / np.maximum(n_words, 1)[:, None]
        )
        return {
            "lang_pred": label_names.take(
                np.where(
                    n_words > 0, lang_fractions.argmax(axis=1), len(model.languages)
                )
            ),
            "score": lang_fractions.max(axis=1).round(9)
            * (model.languages != (UNDETERMINED,)),
            "lang_spans": _build_language_spans(
                words, sequences, marginals.argmax(axis=1), label_names
            ),
        }

    schema = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"
    return append_arrow_columns(
        df,
        [sanitize_utf8(text)],
        predict_slice,
        schema,
        SLICE_CELLS // max(len(model.languages), 4),
    )


def _build_language_spans(
    words: WordSpans,
    sequences: WordSequences,
    labels: np.ndarray,
    label_names: pa.Array,
) -> pa.ListArray:
    text_indices = list_parent_indices(sequences.offsets)
    first_words = run_starts(text_indices, labels)
    last_words = np.append(first_words, len(labels))[1:] - 1
    text_starts = words.code_points_before(words.bounds[text_indices[first_words]])
    starts = (
        words.code_points_before(words.starts[sequences.positions[first_words]])
        - text_starts
    )
    ends = (
        words.code_points_before(words.ends[sequences.positions[last_words]])
        - text_starts
    )
    spans = pa.StructArray.from_arrays(
        [label_names.take(labels[first_words]), starts, ends], ["lang", "start", "end"]
    )
    return list_array(spans, np.searchsorted(first_words, sequences.offsets))


def _draw_sample(
    df: DataFrame, text: str, label: str, row_id: str, training: TrainingSettings
) -> pa.Table:
    labelled = df.select(
        F.col(quote(label)).cast("string").alias("label"),
        F.col(quote(text)).alias("text"),
        (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(training.seed), quote(row_id), quote(text)), 11
            )
            / 2**53
        ).alias("draw"),
    ).dropna()
    label_counts = labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    count_by_label = F.create_map(
        *(F.lit(value) for row in label_counts for value in row)
    ).cast("map<string, bigint>")
    start = 1 + F.floor(
        F.pmod(
            F.xxhash64("draw"),
            F.greatest(F.length("text") - training.sample_chars, F.lit(1)),
        )
    )
    excerpt = F.substr(
        sanitize_utf8("text"), start.cast("int"), F.lit(training.sample_chars)
    )
    return (
        labelled.withColumn("rank", F.col("draw") * count_by_label[F.col("label")])
        .filter(
            F.col("rank")
            < math.ceil(training.sample_documents / max(len(label_counts), 1))
        )
        .select("rank", "label", excerpt.alias("text"))
        .orderBy("rank", "label")
        .limit(training.sample_documents)
        .toArrow()
    )


def _maximize_likelihood(
    model: LanguageCRF,
    texts: WordSequences,
    labels: np.ndarray,
    training: TrainingSettings,
) -> None:
    """Update the weights in place with AdaGrad, using observed minus expected feature counts on synthetic sequences."""
    rng = np.random.default_rng(training.seed)
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for _ in range(training.steps):
        sequences, word_labels = _build_training_chains(
            texts, labels, training.passage_words, rng
        )
        form_ids, feature_ids = features = word_features(
            sequences.forms, model.lexicons
        )
        marginals, expected_transitions = model.infer(sequences, features)

        observed = np.eye(len(model.languages))[word_labels]
        active_features, inverse_indices = np.unique(feature_ids, return_inverse=True)
        errors_by_form = (
            np.bincount(sequences.items, errors) for errors in (observed - marginals).T
        )
        gradient = np.array(
            [
                np.bincount(inverse_indices, errors[form_ids])
                for errors in errors_by_form
            ]
        )
        gradient -= training.shrinkage * model.weights[:, active_features]
        weight_grad_sq_sum[:, active_features] += gradient**2
        model.weights[:, active_features] += (
            training.learning_rate
            * gradient
            / np.sqrt(weight_grad_sq_sum[:, active_features])
        )

        next_positions = np.delete(np.arange(len(word_labels)), sequences.offsets[:-1])
        gradient = (
            observed[next_positions - 1].T @ observed[next_positions]
            - expected_transitions
        )
        transition_grad_sq_sum += gradient**2
        model.transitions[:] += gradient / np.sqrt(transition_grad_sq_sum)


def _build_training_chains(
    texts: WordSequences,
    labels: np.ndarray,
    max_passage_words: int,
    rng: np.random.Generator,
) -> tuple[WordSequences, np.ndarray]:
    """Return sequences of random passages, sampled uniformly across languages, and the label of each word."""
    sample_weights = 1 / np.bincount(labels)[labels]
    text_indices = rng.choice(
        len(labels),
        CHAINS_PER_STEP * PASSAGES_PER_CHAIN,
        p=sample_weights / sample_weights.sum(),
    )
    text_lengths = np.diff(texts.offsets)[text_indices]
    lengths = np.minimum(
        rng.integers(1, max_passage_words + 1, len(text_indices)), text_lengths
    )
    positions = ranges(
        texts.offsets[text_indices] + rng.integers(text_lengths - lengths + 1), lengths
    )
    form_ids, items = np.unique(texts.items[positions], return_inverse=True)
    sequences = WordSequences(
        texts.forms.take(form_ids),
        items,
        lengths_to_offsets(lengths)[::PASSAGES_PER_CHAIN],
        positions,
    )
    return sequences, np.repeat(labels[text_indices], lengths)
