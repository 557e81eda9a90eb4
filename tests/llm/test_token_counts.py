"""Test initial and incrementally updated token counts against full-text encoding."""

import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabprep.llm.queries import BYTE_PAIR_VOCABULARY
from tabprep.llm.token_trees import (
    TokenCountedText,
    SegmentTree,
    apply_edits,
    build_trees,
)
from tabprep.llm.tokens import (
    count_batch_tokens,
    count_tokens,
    load_encoding,
    vocabulary_path,
)
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "7",
    ".",
    ",",
    "語",
    "。",
    "!",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
# The originally published pre-tokenizer pattern for GPT-2 style vocabularies.
REFERENCE_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(vocabulary_path(BYTE_PAIR_VOCABULARY))


def with_edits(df, *edits):
    structs = (F.struct(*map(F.lit, edit)) if edit else F.lit(None) for edit in edits)
    return df.withColumn("edits", F.array(*structs).cast(EDITS_SCHEMA))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY))
def test_batch_token_counts_match_full_text_encoding(encoding, texts):
    counts = count_batch_tokens(encoding, pa.array(texts, pa.string()))
    assert counts.tolist() == [len(encoding.encode_ordinary(text)) for text in texts]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 12), EDGE_CASE_TEXT_STRATEGY),
        max_size=12,
    ),
    st.integers(1, 8),
)
def test_token_count_is_correct_after_each_edit(encoding, edits, leaf_chars):
    def count(text):
        return len(encoding.encode_ordinary(text))

    document, text = (
        TokenCountedText("", SegmentTree.over([]), SegmentTree.over([])),
        "",
    )
    for start, length, replacement in edits:
        document.replace(start, length, replacement, count, leaf_chars)
        text = text[:start] + replacement + text[start + length :]
        assert (document.text, document.chars.total(), document.tokens.total()) == (
            text,
            len(text),
            count(text),
        )
        assert document.tokens.nodes == SegmentTree.over(document.tokens.leaves()).nodes


def test_whitespace_splitting_matches_reference_pattern(encoding):
    ranks = {
        token: encoding.encode_single_token(token)
        for token in encoding.token_byte_values()
    }
    reference = tiktoken.Encoding(
        "published",
        pat_str=REFERENCE_PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    lengths = 1, 2, 3, 4095, 4096, 4097, 4098, 8192, 8193
    for whitespace, length, suffix in product(
        (" ", "\n", " ", "\n "), lengths, ("", "word", " word")
    ):
        text = f"a{whitespace * length}{suffix}"
        assert encoding.encode_ordinary(text) == reference.encode_ordinary(text)


def test_handles_over_a_million_consecutive_newlines(spark, encoding):
    df = make_documents(spark, ["a" + "\n" * 1_200_001 + "b"])
    trees_df = build_trees(df, encoding)
    # Newlines are encoded in pairs, except for the last one.
    assert (
        count_tokens(df, encoding).first().n_tokens
        == trees_df.first().n_tokens
        == 600_003
    )
    assert (
        apply_edits(with_edits(trees_df, (100, 2, "")), encoding).first().n_tokens
        == 600_002
    )


def test_stored_trees_are_updated_incrementally(spark, encoding, tmp_path):
    text, rng = generate_text(0, 30_000), random.Random(0)
    df = build_trees(make_documents(spark, [text]), encoding)
    for version in range(2):
        edits = [
            (rng.randrange(len(text) - 500), rng.randrange(30), generate_text(n, n % 4))
            for n in range(10)
        ]
        apply_edits(with_edits(df, *edits), encoding).write.parquet(
            str(tmp_path / str(version))
        )
        df = spark.read.parquet(str(tmp_path / str(version)))
        for start, length, replacement in edits:
            text = text[:start] + replacement + text[start + length :]
        row = df.first()
        assert (row.text, row.n_tokens) == (text, len(encoding.encode_ordinary(text)))
        assert row.encoded_chars < len(text) / 50


def test_edge_case_documents_and_edits(spark, encoding):
    trees_df = build_trees(
        with_conflicting_columns(make_edge_case_documents(spark)), encoding
    ).withColumn("before", F.col("text"))
    edits = (
        None,
        (None, 3, "skipped"),
        (-2, 3, None),
        (10**12, None, " end"),
        (0, -5, "<|endoftext|>"),
    )
    edited_df = apply_edits(with_edits(trees_df, *edits), encoding)
    assert_only_results_replace_columns(edited_df, ["n_tokens"])
    rows = edited_df.collect()
    assert [row.text for row in rows] == [
        f"<|endoftext|>{(row.before or '')[1:]} end" for row in rows
    ]
    for row in (
        *rows,
        *trees_df.collect(),
        *count_tokens(make_edge_case_documents(spark), encoding).collect(),
    ):
        assert row.n_tokens == len(encoding.encode_ordinary(row.text or ""))


def test_null_trees_null_edits_and_empty_table(spark, encoding):
    df = make_documents(spark, [None, "three more words"])
    dtypes = {
        "char_tree": "array<int>",
        "token_tree": "array<int>",
        "edits": EDITS_SCHEMA,
    }
    edited_df = apply_edits(
        df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
        ),
        encoding,
    )
    assert edited_df.select("text", "n_tokens").collect() == [
        (None, 0),
        ("three more words", 3),
    ]
    assert (
        apply_edits(
            with_edits(build_trees(make_documents(spark, []), encoding), (0, 0, "a")),
            encoding,
        ).collect()
        == []
    )
