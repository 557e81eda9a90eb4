"""Test near-duplicate clustering against an all-pairs comparison on every code path."""

import os
import random

import duckdb
import pyarrow as pa
import pytest

from tabprep.llm import components, confirmation, near_duplicates, queries, queries_sql
from tabprep.llm.minhash import MinHash
from tabprep.llm.near_duplicates import find_near_duplicates
from tests.helpers import assert_same_table
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)


def make_near_duplicate_texts() -> list[str]:
    """Generate pairs at and just below the threshold; chain, star and dense clusters; and texts sharing a passage."""
    words = generate_text(1, 400).split()
    base = generate_text(2, 104)
    passage = generate_text(3, 84)
    texts = [
        generate_text(seed, n) for seed in range(10, 30) for n in (104, 79 - seed % 2)
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 300, 12)]
    texts += [base, *(replace_words(base, {n, n + 45}) for n in range(5, 50, 2))]
    texts += [replace_words(generate_text(4, 200), {n}) for n in range(40)] + [
        generate_text(4, 200).upper()
    ] * 30
    texts += [f"{passage} {generate_text(100 + n, 8 + n % 25)}" for n in range(60)]
    random.Random(0).shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts) -> None:
    expected = brute_force.near_duplicate_components(dict(enumerate(texts)))
    assert sorted(
        find_near_duplicates(make_documents(spark, texts)).components().collect()
    ) == [
        (
            doc_id,
            len(brute_force.shingles(text)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]


def test_components_match_sql_reference_on_sample_dataset(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{dataset_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries_sql.NEAR_DUPLICATE_COMPONENTS
        ).to_arrow_table()
    assert_same_table(queries.near_duplicate_components(spark, dataset_dir), expected)


def test_edge_case_clusters_match_brute_force(spark):
    assert_matches_brute_force(spark, make_near_duplicate_texts())


def test_oversized_buckets_tiling_and_regrouping_preserve_connectivity(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 6)
    monkeypatch.setattr(confirmation, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(confirmation, "MAX_TILED_BLOCKS", 4)
    assert_matches_brute_force(spark, make_near_duplicate_texts())


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    for prefix_length in 5, 54, 79, 104:
        texts = pa.array(
            [
                generate_text(seed, n)
                for seed in range(200)
                for n in (104, prefix_length)
            ]
        )
        signatures = minhash.pack(minhash.minima(*minhash.shingle_sets(texts)))
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert signatures.nbytes == 400 * 128 * bits / 8
        assert estimates.mean() == pytest.approx((prefix_length - 4) / 100, abs=0.02)
        assert prefix_length < 79 or estimates.min() > minhash.least_estimate() > 0.3


def test_graph_contraction_finds_connected_components(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 150)
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, n) for n in range(200, 300)]
        + [(7, 7), (1, 0)]
    )
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(130)]
    actual = dict(
        components.connected_components(
            spark.createDataFrame(edges, components.LINK_SCHEMA)
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert brute_force.components(actual, actual.items()) == expected


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_handles_edge_case_rows_without_broadcasts(spark):
    duplicate_ids_df = make_documents(
        spark,
        [
            generate_text(3, 69),
            generate_text(3, 68),
            generate_text(5, 50),
            generate_text(2, 60),
        ],
        [99, 100, 99, None],
    )
    df = with_conflicting_columns(
        make_edge_case_documents(spark).union(duplicate_ids_df)
    )
    result = find_near_duplicates(df)
    rows = result.components().collect()
    assert len(rows) == df.count() and {
        row.n_shingles for row in rows if row.doc_id in (0, 1, 2)
    } == {0}
    assert {(row.doc_id, row.component_id) for row in rows if not row.kept} == {
        (4, 3),
        (12, 11),
        (100, 99),
    }
    deduplicated_df = result.deduplicated()
    assert_only_results_replace_columns(deduplicated_df)
    ids = sorted(
        -1 if row.doc_id is None else row.doc_id for row in deduplicated_df.collect()
    )
    assert deduplicated_df.columns == df.columns and ids == [
        -1,
        -1,
        0,
        1,
        2,
        3,
        *range(5, 12),
        99,
        99,
    ]


def test_handles_empty_input(spark):
    result = find_near_duplicates(make_documents(spark, []))
    assert result.components().collect() == result.deduplicated().collect() == []
