"""Test repetition coverage against brute-force n-gram counts, and quality rules at their thresholds."""

import random

import pytest

from tabprep.llm import queries
from tabprep.llm.repetition import QualityRules, apply_quality_rules, measure_repetition
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def assert_repetition_metrics(rows) -> None:
    for row in rows:
        expected = brute_force.repetition_metrics(row.text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_repetition_quality_results_on_sample_dataset(spark, small_dir):
    documents_df = queries.read_documents(spark, small_dir).select("doc_id", "text")
    rows = (
        queries.repetition_quality_results(spark, small_dir)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert_repetition_metrics(rows)
    assert len(rows) == documents_df.count() and sum(
        row.kept for row in rows
    ) > 0.7 * len(rows)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_handles_edge_case_rows_and_highly_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a", "é", "abcdefghi", " ", " ", "\n", "\r", "|"], k=n))
        for n in range(300)
    ]
    rows = measure_repetition(
        make_edge_case_documents(spark).union(make_documents(spark, repetitive_texts))
    ).collect()
    assert len(rows) == make_edge_case_documents(spark).count() + len(repetitive_texts)
    assert_repetition_metrics(rows)


def test_detects_repeats_across_text_longer_than_slice_size(spark):
    passage = generate_text(5, 40)
    texts = [
        generate_text(4, 9),
        f"{passage} {' '.join(f'w{n}' for n in range(400_000))} {passage}",
        generate_text(6, 9),
    ]
    assert [
        row.n_repeat_words
        for row in measure_repetition(make_documents(spark, texts)).collect()
    ] == [0, 80, 0]


def test_quality_rules_enforce_thresholds(spark):
    phrase = generate_text(7, 20)
    line = "abcdefghij" * 30
    expected = {
        None: "too_short",
        generate_text(8, 49): "too_short",
        generate_text(8, 50): None,
        f"{phrase} {generate_text(9, 39)} {phrase}": "repeat_words",
        f"{line}\n{generate_text(9, 50)}\n{line}": "line_coverage",
        f"{phrase} {generate_text(9, 85)} {phrase}": "coverage_10",
        f"{phrase} {generate_text(9, 200)} {phrase}": None,
        generate_text(9, 60) + "#" * 15: None,
        generate_text(9, 60) + "#" * 16: "symbols",
    }
    df = make_documents(spark, expected)
    assert {
        row.text: row.failed_rule for row in apply_quality_rules(df).collect()
    } == expected
    lenient_rules = QualityRules(
        0, 100, {20: 1.0}, max_line_coverage=1.0, max_symbols_per_word=1.0
    )
    assert all(
        row.kept for row in apply_quality_rules(df, rules=lenient_rules).collect()
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, ["a b"]))
    )
    assert_only_results_replace_columns(result_df, ["n_words", "KEPT"])
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
