"""Test CRF inference against exhaustive enumeration, and language ID on held-out and code-switched texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import queries
from tabprep.llm.arrays import lengths_to_offsets
from tabprep.llm.crf import forward_backward
from tabprep.llm.language import TrainingSettings, fit_languages, identify_languages
from tests.llm.made_up_texts import (
    SYLLABLES,
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def corpus(spark):
    langs = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 5
    return make_documents(
        spark, [generate_text(n, 60, lang) for n, lang in enumerate(langs)], langs=langs
    )


@pytest.fixture(scope="module")
def field(corpus):
    return fit_languages(corpus, training=TrainingSettings(sample_documents=45))


def test_marginals_and_transition_counts_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    potentials = np.exp(rng.normal(size=(5, 3)))
    transitions = np.exp(rng.normal(size=(3, 3)))
    offsets = lengths_to_offsets(np.array([2, 0, 5, 1, 5, 3]))
    items = rng.integers(5, size=offsets[-1])
    marginals = np.zeros((len(items), 3))
    pair_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        sequence = items[start:end]
        weights = [
            potentials[sequence, path].prod() * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, weight in zip(paths, weights):
            marginals[np.arange(start, end), path] += weight / sum(weights)
            np.add.at(pair_counts, (path[:-1], path[1:]), weight / sum(weights))
    for actual, expected in zip(
        forward_backward(potentials, items, offsets, transitions),
        (marginals, pair_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_detects_code_switch_boundaries(spark, field):
    segments = {
        "bb": generate_text(1000, 30, "bb"),
        "cc": generate_text(1001, 15, "cc"),
        "aa": generate_text(1002, 5, "aa"),
    }
    row = identify_languages(
        make_documents(spark, ["\U0001f600 " + " 42\n".join(segments.values())]), field
    ).first()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.lang_spans
    ] == list(segments.items())
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.6, abs=0.03))


def test_learned_transitions_disambiguate_word_shared_by_all_languages(spark, field):
    assert (field.transitions.argmax(axis=1) == np.arange(3)).all()
    texts = [
        f"{generate_text(1000, 3, lang)} enen {generate_text(1001, 3, lang)}"
        for lang in SYLLABLES
    ]
    rows = identify_languages(make_documents(spark, texts), field).collect()
    assert [[span.lang for span in row.lang_spans] for row in rows] == [
        [lang] for lang in SYLLABLES
    ]


def test_training_sample_is_independent_of_partitioning(corpus, field):
    refit_model = fit_languages(
        corpus.repartition(5), training=TrainingSettings(sample_documents=45)
    )
    np.testing.assert_array_equal(refit_model.weights, field.weights)


def test_held_out_accuracy_on_sample_dataset(spark, small_dir):
    result_df = queries.language_predictions(spark, small_dir).join(
        queries.read_documents(spark, small_dir), "doc_id"
    )
    held_out = result_df.filter("held_out").collect()
    assert (
        len(held_out) == result_df.filter("crc32(string(doc_id)) % 4 = 2").count() > 20
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.95


def test_handles_edge_case_rows(spark, corpus):
    df = with_conflicting_columns(make_edge_case_documents(spark))
    result_df = identify_languages(
        df,
        fit_languages(
            df.unionByName(corpus, True), training=TrainingSettings(steps=10)
        ),
    )
    assert_only_results_replace_columns(result_df, ["score"])
    rows = result_df.collect()
    assert len(rows) == df.count() and {row.lang_pred for row in rows[-2:]} == {"aa"}
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", 0 < row.score <= 1, bool(row.lang_spans)) == (
            has_letter,
        ) * 3


def test_handles_empty_unlabelled_and_single_language_training_data(spark):
    df = make_documents(spark, ["word", "12"])
    unlabelled_df = df.withColumn("lang", F.lit(None).cast("string"))
    for train_df, expected in (
        (df.limit(0), ("und", 0)),
        (unlabelled_df, ("und", 0)),
        (df, ("aa", 1)),
    ):
        model = fit_languages(train_df)
        assert identify_languages(df, model).select("lang_pred", "score").collect() == [
            expected,
            ("und", 0),
        ]
    assert identify_languages(make_documents(spark, []), model).collect() == []
