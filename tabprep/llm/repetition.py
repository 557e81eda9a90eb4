"""Text quality filters based on repetition coverage: the fraction of a text in repeated n-grams and duplicate lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.arrays import (
    factorize,
    list_sums,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
)
from tabprep.llm.columns import Columns, append_arrow_columns, sanitize_utf8
from tabprep.llm.words import RollingHash, WordSpans, hash_spans

# Markup and decorative characters, which are rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in repeated trigrams.
        max_gram_coverage: Maximum fraction of characters in repeated n-grams, keyed by n-gram length. Short
            phrases recur in any prose, so the threshold decreases as the length increases.
        max_line_coverage: Maximum fraction of characters in lines that duplicate an earlier line.
        max_symbols_per_word: Maximum ratio of :data:`SYMBOLS` to words. Catches decorative characters repeated
            between or inside words, which word n-grams do not detect.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_gram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.6, 3: 0.5, 5: 0.4, 7: 0.35, 10: 0.3}
    )
    max_line_coverage: float = 0.2
    max_symbols_per_word: float = 0.25


def measure_repetition(
    df: DataFrame, text: str = "text", lengths: Iterable[int] = (2, 3, 5, 7, 10)
) -> DataFrame:
    """Append count and repetition coverage metrics for each text, in a single scan without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank duplicates of an earlier line. ``line_coverage``: their fraction of ``word_chars``.
    - ``n_repeat_words``: words in trigrams that occur at least twice, including the first occurrence.
    - ``coverage_<n>`` for each length: the fraction of ``word_chars`` in repeated n-grams, counted the same way.

    Matching is case-sensitive. All metrics are 0 for null, empty or blank text.
    """
    lengths = sorted({*lengths, REPEAT_WINDOW})
    coverage_cols = ["line_coverage", *(f"coverage_{n}" for n in lengths)]
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNTS),
            *(f"{name} double" for name in coverage_cols),
        ]
    )
    return append_arrow_columns(
        df,
        [sanitize_utf8(text)],
        lambda texts: _measure_repetition_batch(texts, lengths),
        schema,
    )


def apply_quality_rules(
    df: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Append the :func:`measure_repetition` metrics and the quality check results.

    ``base_failed`` is true if the text is too short or mostly repeated words, which includes null or empty text.
    ``failed_rule`` names the first violated rule, and ``kept`` is true if all rules pass. A value equal to its
    threshold passes.
    """
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    violations: dict[str, Column] = {
        "too_short": too_short,
        "repeat_words": too_repetitive,
        "line_coverage": F.col("line_coverage") > rules.max_line_coverage,
        **{
            f"coverage_{n}": F.col(f"coverage_{n}") > limit
            for n, limit in rules.max_gram_coverage.items()
        },
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words"),
    }
    failed_rule = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    result_cols = {
        "base_failed": too_short | too_repetitive,
        "kept": failed_rule.isNull(),
        "failed_rule": failed_rule,
    }
    return measure_repetition(df, text, rules.max_gram_coverage).withColumns(
        result_cols
    )


def _measure_repetition_batch(texts: pa.Array, lengths: list[int]) -> Columns:
    words = WordSpans.split(texts)
    word_lengths = words.code_points_before(words.ends) - words.code_points_before(
        words.starts
    )
    word_chars = list_sums(word_lengths, words.offsets)
    denominator = np.maximum(word_chars, 1)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[words.data]
    )
    n_dup_lines, dup_line_chars = _count_duplicate_lines(words, word_lengths)
    metrics = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.bounds)),
        "n_dup_lines": n_dup_lines,
        "line_coverage": dup_line_chars / denominator,
    }
    for n, repeated_positions in zip(
        lengths, _find_repeated_word_positions(words, lengths)
    ):
        offsets = np.searchsorted(repeated_positions, words.offsets)
        metrics[f"coverage_{n}"] = (
            list_sums(word_lengths[repeated_positions], offsets) / denominator
        )
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.diff(offsets)
    return metrics


def _find_repeated_word_positions(
    words: WordSpans, lengths: list[int]
) -> Iterator[np.ndarray]:
    """Yield, for each length, the positions of words in n-grams that repeat within the same text.

    ``lengths`` must be ascending: an n-gram repeats only if its prefix does, so each pass prunes the candidates.
    """
    rolling_hash = RollingHash(words.hashes())
    text_indices = list_parent_indices(words.offsets)
    starts = np.arange(len(text_indices))
    for n in lengths:
        starts = starts[starts + n <= words.offsets[text_indices[starts] + 1]]
        codes, _ = factorize(
            rolling_hash.windows(starts, n) + mix64(text_indices[starts])
        )
        starts = starts[np.bincount(codes)[codes] > 1]
        is_covered = np.zeros(len(text_indices), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        yield np.flatnonzero(is_covered)


def _count_duplicate_lines(
    words: WordSpans, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines that duplicate an earlier line, and of their word characters."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.bounds[1:], newlines]))
    char_offsets = lengths_to_offsets(word_lengths)
    line_chars = (
        char_offsets[np.searchsorted(words.starts, ends)]
        - char_offsets[np.searchsorted(words.starts, starts)]
    )
    starts, ends, line_chars = (
        values[line_chars > 0] for values in (starts, ends, line_chars)
    )
    offsets = np.searchsorted(starts, words.bounds)
    is_duplicate = np.ones(len(starts), np.int64)
    is_duplicate[
        np.unique(
            hash_spans(words.data, starts, ends) + mix64(list_parent_indices(offsets)),
            return_index=True,
        )[1]
    ] = 0
    return list_sums(is_duplicate, offsets), list_sums(
        is_duplicate * line_chars, offsets
    )
