"""Test the distributed suffix tree against an in-memory reference and check its probability invariants."""

import random
import zlib

import numpy as np
import pytest

from tabprep.llm import arrays, grams, queries, suffix_tree
from tabprep.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.helpers import assert_shuffle_files_go
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# The token after "x y" depends on the token before it, so predicting it needs a context of depth 3.
PHRASES = ("a x y b", "c x y d", "A x y b", "e", "f", "g", "h")


def generate_phrase_text(seed: int) -> str:
    return " ".join(
        [
            *random.Random(seed).choices(PHRASES, k=seed % 30),
            generate_text(seed, seed % 3),
        ]
    )


def assert_scores(rows, texts: dict, reference: brute_force.SuffixTree) -> None:
    for row in rows:
        expected = reference.score(texts[row[0]])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_scores_match_reference_on_sample_documents(spark, small_dir):
    texts = {
        row.doc_id: row.text
        for row in queries.read_documents(spark, small_dir).collect()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = brute_force.SuffixTree(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.suffix_tree_scores(spark, small_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    assert {row.train_tokens for row in rows} == {reference.n_tokens}
    assert_scores(rows, texts, reference)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_deep_context_scores_match_across_broadcast_limits_with_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(grams, "MAX_FILTER_WORDS", 2)
    monkeypatch.setattr(grams, "BUFFERED_TOKENS", 1)
    monkeypatch.setattr(grams, "CODEBOOK_BYTES", 40)
    train_texts = [generate_phrase_text(seed) for seed in range(300)]
    texts = dict(
        enumerate(
            [
                "a x y b",
                "a x y d",
                *(generate_phrase_text(seed) for seed in range(290, 330)),
            ]
        )
    )
    reference = brute_force.SuffixTree(train_texts, min_count=4)
    assert ("a", "x", "y") in reference.nodes and ("e", "f") not in reference.nodes
    for state in reference.nodes:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.words, "unseen"]
        ) == pytest.approx(1)

    tree = fit_suffix_tree(
        make_documents(spark, train_texts), settings=TreeSettings(min_count=4)
    )
    for broadcast_bytes in 0, 400, 10**6:
        monkeypatch.setattr(suffix_tree, "BROADCAST_BYTES", broadcast_bytes)
        rows = (
            tree.score(make_documents(spark, texts.values()))
            .orderBy("doc_id")
            .collect()
        )
        assert len(rows) == len(texts) and rows[0].score > rows[1].score + 2
        assert_scores(rows, texts, reference)


def test_divergence_criterion_applies_to_contexts_seen_only_twice(spark):
    train_texts = [*["north star"] * 2, *["south the"] * 2, *["the " * 20] * 50]
    texts = dict(enumerate(["north star", "north", "south"]))
    reference = brute_force.SuffixTree(train_texts, min_count=2)
    assert ("north",) in reference.nodes
    tree = fit_suffix_tree(make_documents(spark, train_texts))
    rows = tree.score(make_documents(spark, texts.values())).orderBy("doc_id").collect()
    assert rows[0].score > rows[0].base_score + 2
    assert_scores(rows, texts, reference)


def test_fit_and_batched_scoring_clean_up_large_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(suffix_tree, "JOINED_KEYS_PER_TOKEN", 1, raising=False)
    texts = [
        " ".join(map(str, random.Random(seed).choices(range(20_000), k=200)))
        for seed in range(200)
    ] * 2
    df = make_documents(spark, texts)
    with assert_shuffle_files_go(spark, all_but_bytes=100_000):
        rows = fit_suffix_tree(df).score(df).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert_scores(rows, dict(enumerate(texts)), brute_force.SuffixTree(texts))


def test_stored_row_count_does_not_scale_with_shuffle_partitions(spark, monkeypatch):
    store, stored = suffix_tree.store_and_release, []
    monkeypatch.setattr(
        suffix_tree,
        "store_and_release",
        lambda df: stored.append(store(df)) or stored[-1],
    )
    texts = [
        " ".join(map(str, random.Random(seed).choices(range(100), k=100)))
        for seed in range(50)
    ] * 2
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        tree = fit_suffix_tree(
            make_documents(spark, texts), settings=TreeSettings(max_depth=1)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert max(table.n_rows for table in stored) < 500
    assert tree.steps.filter("known = 1").selectExpr(
        "count(*)", "sum(count)"
    ).first() == (101, 101 * 100)


def test_lookup_results_stay_batched_when_groups_are_split(spark, monkeypatch):
    texts = [
        " ".join(map(str, random.Random(seed).choices(range(30), k=20)))
        for seed in range(3000)
    ]
    tree = fit_suffix_tree(
        make_documents(spark, texts[:20] * 9), settings=TreeSettings(max_depth=1)
    )
    original_join, sizes = suffix_tree.meet, []

    def join_spy(requests_df, *args):
        sizes.append(
            (
                requests_df.select("group").distinct().count(),
                original_join(requests_df, *args).count(),
            )
        )
        return original_join(requests_df, *args)

    for name, value in dict(
        BROADCAST_BYTES=0, JOINED_KEYS_PER_TOKEN=9, KEYS_PER_GROUP=10_000, meet=join_spy
    ).items():
        monkeypatch.setattr(suffix_tree, name, value)
    rows = tree.score(make_documents(spark, texts)).collect()
    ((n_groups, n_result_rows),) = sizes
    assert n_result_rows < len(rows) == len(texts) and n_groups > tree.n_groups
    assert_scores(
        rows,
        dict(enumerate(texts)),
        brute_force.SuffixTree(texts[:20] * 9, max_depth=1),
    )


@pytest.mark.parametrize("known", [[], [5], [2**64 - 1, 3, 2, 0, 2**63 + 1, 2**63]])
def test_hash_sort_and_lookup_distinguish_low_order_bits(known):
    hashes, order = arrays.sort_hashes(np.array(known, np.uint64))
    assert hashes.tolist() == [known[i] for i in order] == sorted(known)
    lookup_keys = [0, 1, 2, 3, 5, 2**63, 2**63 + 1, 2**64 - 2, 2**64 - 1]
    indices = arrays.HashIndex(hashes).find(np.array(lookup_keys, np.uint64))
    assert indices.tolist() == [
        sorted(known).index(key) if key in known else -1 for key in lookup_keys
    ]


def test_edge_case_documents(spark):
    df = with_conflicting_columns(make_edge_case_documents(spark)).selectExpr(
        "text AS original", "*"
    )
    texts = [row.text for row in df.collect()]
    scored_df = fit_suffix_tree(
        df, settings=TreeSettings(max_depth=2, min_count=2)
    ).score(df)
    assert_only_results_replace_columns(scored_df, ["score", "n_tokens"])
    rows = scored_df.collect()
    assert len(rows) == len(texts)
    assert_scores(
        rows,
        dict(zip(texts, texts)),
        brute_force.SuffixTree(texts, max_depth=2, min_count=2),
    )


def test_empty_tables(spark):
    tree = fit_suffix_tree(make_documents(spark, []))
    assert tree.score(make_documents(spark, [])).collect() == []
    assert tree.score(make_documents(spark, ["a b"]).select("text")).collect() == [
        (3, 0, 0, 0, 0)
    ]
