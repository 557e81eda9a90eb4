"""Test bottom-k sketches against exact metrics computed from the full shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from tabprep.llm.fingerprints import BottomK, sketch_to_hex, fingerprint
from tests.helpers import physical_plan
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def collect_sketch_estimates(spark, pairs, family=BottomK()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(family.sketch(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        family.resemblance(a, b), family.containment(a, b), family.distinct_shingles(a)
    ).collect()


def compute_exact_metrics(text_a, text_b):
    a, b = (brute_force.shingles(text, lower=False) for text in (text_a, text_b))
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_small_sets(spark):
    text = generate_text(0, 100)
    pairs = [
        (text, replace_words(text, {7, 50})),
        (text, text.replace(" ", "\n ")),
        ("a b", "a b"),
        ("a b", "ab"),
        ("a", "A"),
    ]
    pairs += [(None, " "), ("", text), (text, None), ("x " * 500, "x x x x x")]
    assert collect_sketch_estimates(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (
            f"{generate_text(n, 300 * n)} {generate_text(20, 1000)}",
            f"{generate_text(n, 300 * n)} {generate_text(21, 2000)}",
        )
        for n in range(10)
    ]
    for pair, (resemblance, containment, n_distinct) in zip(
        pairs, collect_sketch_estimates(spark, pairs, BottomK(k=512))
    ):
        expected = compute_exact_metrics(*pair)
        assert (resemblance, containment) == pytest.approx(expected[:2], abs=0.08)
        assert n_distinct == pytest.approx(expected[2], rel=0.15)


def test_containment_is_null_for_extreme_size_imbalance(spark):
    assert collect_sketch_estimates(
        spark, [("a b c d e", generate_text(0, 20_000))], BottomK(k=4)
    )[0][:2] == (0, None)


def test_sketch_is_independent_of_chunk_size(spark):
    unchunked_df = fingerprint(
        make_edge_case_documents(spark), family=BottomK(part_shingles=10**6)
    )
    result_df = fingerprint(
        unchunked_df, output="in_parts", family=BottomK(part_shingles=37)
    ).withColumn("hex", sketch_to_hex("sketch"))
    for row in result_df.collect():
        assert row.sketch == row.in_parts == sorted(set(row.sketch))
        assert len(row.sketch) == min(
            len(brute_force.shingles(row.text, lower=False)), 128
        )
        assert row.hex == "".join(f"{value % 2**64:016x}" for value in row.sketch)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(1, 3000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 2996, 100)]
    sketches_df = fingerprint(
        make_documents(
            spark, [*chunks, " ".join(words), None], [None] * len(chunks) + [1, 2]
        )
    )
    merged = dict(BottomK().merge_groups(sketches_df, ["doc_id"]).collect())
    assert merged[None] == merged[1] and len(merged[1]) == 128 and merged[2] == []


def test_merge_groups_preaggregates_large_sketches_by_salted_key(spark):
    family = BottomK(k=2048)
    sketches_df = fingerprint(
        make_documents(spark, [generate_text(n, 1000) for n in range(30)]),
        family=family,
    )
    merged_df = family.merge_groups(sketches_df, ["lang"])
    assert re.search(r"hashpartitioning\(key#\d+, lane#", physical_plan(merged_df))
    assert (
        merged_df.first().sketch
        == sorted({value for row in sketches_df.collect() for value in row.sketch})[
            :2048
        ]
    )


def test_avoids_python_udfs_and_shuffles_and_handles_conflicting_columns_and_empty_input(
    spark,
):
    plan = physical_plan(fingerprint(spark.range(3).selectExpr("string(id) AS text")))
    assert "Python" not in plan and "Exchange" not in plan
    assert_only_results_replace_columns(
        fingerprint(with_conflicting_columns(make_documents(spark, ["a"]))), ["sketch"]
    )
    assert (
        BottomK()
        .merge_groups(fingerprint(make_documents(spark, [])), ["source"])
        .collect()
        == []
    )
