"""Test bucket boundaries against exhaustive search and verify batch invariants."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabprep.llm import numbering, queries
from tabprep.llm.packing import collate, optimal_boundaries, pack
from tabprep.llm.tokens import load_encoding, vocabulary_path
from tests.helpers import assert_same_table
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    with_conflicting_columns,
)


def padded_size(histogram, boundaries) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def assert_batch_invariants(pdf, batch_tokens: int) -> None:
    batches = pdf.groupby("batch_id")
    assert (
        list(batches.groups) == list(range(batches.ngroups))
        and (batches.padded_length.nunique() == 1).all()
    )
    assert batches.batch_row.agg(
        lambda indices: sorted(indices) == list(range(len(indices)))
    ).all()
    assert (pdf.length <= pdf.padded_length).all() and (
        batches.padded_length.sum() <= batch_tokens
    ).all()
    has_capacity = (
        batches.padded_length.sum() + batches.padded_length.first() <= batch_tokens
    )
    assert not batches.bucket.first()[has_capacity].duplicated().any()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 1, 2, 7, 10**17]), max_size=10
    ),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)
    lengths = sorted(histogram)
    candidates = (
        inner + tuple(lengths[-1:])
        for n in range(n_buckets)
        for inner in combinations(lengths[:-1], n)
    )
    assert len(boundaries) <= n_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_length_bucket_batches_on_sample_dataset(spark, small_dir):
    packed_pdf = queries.length_bucket_batches(spark, small_dir).toPandas()
    assert_batch_invariants(packed_pdf, 65536)
    encoding = load_encoding(vocabulary_path(queries.BYTE_PAIR_VOCABULARY))
    documents = queries.read_documents(spark, small_dir).collect()
    lengths = {
        row.doc_id: len(encoding.encode_ordinary(row.text)) + 1 for row in documents
    }
    assert dict(packed_pdf.groupby("doc_id").length.sum()) == lengths
    histogram = Counter(packed_pdf.length)
    assert packed_pdf.padded_length.sum() == padded_size(
        histogram, optimal_boundaries(histogram, 32)
    )


def test_batches_contain_each_token_once_regardless_of_partitioning(spark):
    df = spark.range(300).selectExpr(
        "id AS doc_id", "sequence(id * 1000, id * 1000 + id * id % 97) AS ids"
    )
    df = df.withColumn("n_tokens", F.size("ids"))
    packed_df, repacked_df = (
        pack(input_df, tokens="ids", max_length=32, batch_tokens=200)
        for input_df in (df, df.repartition(3))
    )
    assert_same_table(packed_df.drop("ids"), repacked_df.drop("ids"))
    assert_batch_invariants(packed_df.toPandas(), 200)
    actual_tokens = []
    for batch in collate(packed_df, "ids", pad_id=-1).collect():
        for ids, length in zip(batch.input_ids, batch.lengths):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            actual_tokens += ids[:length]
    assert sorted(actual_tokens) == sorted(
        token for row in df.collect() for token in row.ids
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 8),
        (None, 8),
        (4, 9),
        (5, 5000),
        (6, 3),
        (6, 3),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, "doc_id long, n int"))
    packed_df = pack(df, length="n", max_length=8, n_buckets=2, batch_tokens=16)
    assert_only_results_replace_columns(packed_df, ["part", "Length"])
    assert_batch_invariants(packed_df.toPandas(), 16)
    assert packed_df.agg(F.count("*"), F.sum("length")).first() == (9 + 625, 5031)
    assert pack(df.limit(0), length="n").collect() == []
    with pytest.raises(ValueError, match="max_length"):
        pack(df, length="n", max_length=9, batch_tokens=8)


@pytest.mark.usefixtures("uncoalesced_shuffles")
def test_row_numbering_distributes_duplicate_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(numbering, "HARMLESS_LANE_ROWS", 10)
    stored = numbering.store_with_serial_ids(
        spark.range(6000).selectExpr("0 AS bucket", "IF(id % 3 > 0, 7, id) AS id")
    )
    result_pdf = (
        numbering.number_rows_within_groups(stored.table, "bucket", ["id"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(result_pdf.position) == list(range(6000))
        and result_pdf.task.value_counts().max() < 3000
    )
