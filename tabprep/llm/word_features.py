"""Word-level features for language identification: affixes, character n-grams and lexicon membership."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabprep.llm.arrays import (
    factorize,
    find_sorted,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)
from tabprep.llm.words import RollingHash, WordSpans, hash_spans

GRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
HASHED_FEATURES = 1 << 18


class WordSequences(NamedTuple):
    """Texts as dictionary-encoded word sequences, excluding words without letters.

    Attributes:
        forms: The distinct words, lowercased and stripped of leading and trailing non-letters.
        items: Each word's index in ``forms``.
        offsets: The offsets of the texts in ``items``.
        positions: Each word's index among all words, including those without letters.
    """

    forms: pa.Array
    items: np.ndarray
    offsets: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, words: WordSpans) -> WordSequences:
        """Build normalized word sequences from word spans."""
        codes, unique_hashes = factorize(words.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        forms = pc.utf8_lower(words.strings(unique_indices))
        has_non_alpha = pc.invert(pc.utf8_is_alpha(forms))
        trimmed = pc.replace_substring_regex(
            forms.filter(has_non_alpha), r"^\PL+|[^\pL\pM]+$", ""
        )
        forms = pc.replace_with_mask(forms, has_non_alpha, trimmed)
        has_letter = pc.binary_length(forms).to_numpy() > 0
        form_ids = np.full(len(unique_hashes), -1, np.int32)
        form_ids[has_letter], forms = factorize(forms.filter(has_letter))
        positions = np.flatnonzero(has_letter[codes])
        return cls(
            forms,
            form_ids[codes[positions]],
            np.searchsorted(positions, words.offsets),
            positions,
        )


class Lexicons(NamedTuple):
    """Common words per language, stored as sorted hashes and a word-by-language membership matrix."""

    hashes: np.ndarray
    listed: np.ndarray

    @classmethod
    def collect(
        cls,
        sequences: WordSequences,
        labels: np.ndarray,
        n_labels: int,
        min_doc_freq: int,
    ) -> Lexicons:
        """Build each language's lexicon from the words in at least ``min_doc_freq`` of its labelled texts."""
        n_forms = len(sequences.forms)
        text_ids, form_ids = np.divmod(
            np.unique(
                list_parent_indices(sequences.offsets) * n_forms + sequences.items
            ),
            n_forms,
        )
        doc_freq = np.zeros((n_forms, n_labels), np.int32)
        np.add.at(doc_freq, (form_ids, labels[text_ids]), 1)
        hashes = _hash_forms(sequences.forms)
        is_frequent = doc_freq >= min_doc_freq
        frequent_ids = np.flatnonzero(is_frequent.any(axis=1))
        frequent_ids = frequent_ids[np.argsort(hashes[frequent_ids])]
        return cls(hashes[frequent_ids], is_frequent[frequent_ids])


def word_features(forms: pa.Array, lexicons: Lexicons) -> tuple[np.ndarray, np.ndarray]:
    """Extract sparse features as parallel arrays of word indices and feature indices.

    Affixes and n-grams are hashed into :data:`HASHED_FEATURES` buckets, followed by one feature per lexicon.
    """
    lengths = pc.utf8_length(forms).to_numpy()
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer(
        flat_bytes(forms)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    hasher = RollingHash(mix64(code_points))
    features = []
    for n in GRAM_LENGTHS:
        n_grams = np.maximum(lengths - n + 1, 0)
        features.append(
            (
                list_parent_indices(lengths_to_offsets(n_grams)),
                hasher.windows(ranges(offsets[:-1], n_grams), n),
            )
        )
    for n in AFFIX_LENGTHS:
        word_indices = np.flatnonzero(lengths >= n)
        features.append(
            (word_indices, mix64(hasher.windows(offsets[word_indices], n) + 1))
        )
        features.append(
            (word_indices, mix64(hasher.windows(offsets[word_indices + 1] - n, n) + 2))
        )
    features = [
        (word_indices, (hashes & HASHED_FEATURES - 1).view(np.int64))
        for word_indices, hashes in features
    ]

    lexicon_indices = find_sorted(lexicons.hashes, _hash_forms(forms))
    matched = np.flatnonzero(lexicon_indices >= 0)
    word_indices, languages = np.nonzero(lexicons.listed[lexicon_indices[matched]])
    features.append((matched[word_indices], HASHED_FEATURES + languages))
    return tuple(np.concatenate(column) for column in zip(*features))


def _hash_forms(forms: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(forms)
    return hash_spans(data, offsets[:-1], offsets[1:])
