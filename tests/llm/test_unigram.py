"""Test the trie and Viterbi search against brute force and SentencePiece, and check that round trips are lossless."""

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tabprep.llm import queries, unigram
from tabprep.llm.arrays import list_array
from tabprep.llm.tokens import vocabulary_path
from tabprep.llm.trie import DoubleArrayTrie
from tabprep.llm.unigram import BYTE_PIECES, UnigramModel
from tests.llm.made_up_texts import (
    assert_only_results_replace_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Appended to a model file, this overrides its trainer settings with "model_type: UNIGRAM".
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(vocabulary_path(queries.PIECE_VOCABULARY))


def encode_to_ids(model, texts):
    return list_array(*model.encode(pa.array(texts, pa.string()))).to_pylist()


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.binary(min_size=1, max_size=4), unique=True), st.binary(max_size=8))
def test_trie_matches_brute_force_search(keys, noise):
    data = noise + b"".join(keys)
    trie = DoubleArrayTrie.build({key: index for index, key in enumerate(keys)})
    matches = trie.matches(
        np.frombuffer(data, np.uint8),
        np.arange(len(data)),
        np.full(len(data), len(data)),
    )
    actual = {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    }
    offsets = range(len(data))
    assert actual == {
        (pos, len(key), i)
        for i, key in enumerate(keys)
        for pos in offsets
        if data.startswith(key, pos)
    }


def test_viterbi_finds_optimal_segmentation():
    rng = random.Random(0)
    pieces = sorted(
        {"".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(60)} - {"é"}
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    model = UnigramModel.compile(
        [*pieces, *BYTE_PIECES], [*scores.values(), *[0] * 256]
    )

    @cache
    def segment(text):
        candidates = [
            (scores[piece], [pieces.index(piece)], len(piece))
            for piece in pieces
            if text.startswith(piece)
        ]
        if text[:1] not in ("", *scores):
            candidates.append(
                (
                    min(scores.values()) - 10,
                    [len(pieces) + byte for byte in text[0].encode()],
                    1,
                )
            )
        return max(
            (
                (score + segment(text[n:])[0], ids + segment(text[n:])[1])
                for score, ids, n in candidates
            ),
            default=(0, []),
        )

    texts = ["".join(rng.choices("aabbé  z\U0001f600", k=n)) for n in range(1, 60)]
    expected = [segment("▁" + text.replace(" ", "▁"))[1] for text in texts]
    assert list(map(sorted, encode_to_ids(model, texts))) == list(map(sorted, expected))
    assert model.decode(pa.array(encode_to_ids(model, texts))) == texts


def test_tie_break_prefers_longer_last_piece():
    model = UnigramModel.compile(
        ["▁", "a", "aa", *BYTE_PIECES], [-1, -1, -1.5, *[0] * 256]
    )
    assert encode_to_ids(model, ["aaa"]) == [[0, 1, 2]]
    with pytest.raises(ValueError, match="byte pieces"):
        UnigramModel.compile(["a"], [-1])


@pytest.mark.parametrize("part_size", [1, 7, 100])
def test_ids_are_independent_of_lattice_chunk_size(model, monkeypatch, part_size):
    texts = [
        " " * 500,
        "-" * 333 + "=" * 77,
        "ab" * 200,
        "語é\U0001f9ea" * 30,
        "",
        generate_text(0, 50, "bb"),
    ]
    expected = encode_to_ids(model, texts)
    monkeypatch.setattr(unigram, "LATTICE_CHARACTERS", part_size)
    assert encode_to_ids(model, texts) == expected


def test_ids_match_sentencepiece():
    path = vocabulary_path(queries.PIECE_VOCABULARY)
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    )
    pieces, _ = unigram.read_vocabulary(path)
    model = UnigramModel.compile(
        pieces, [reference.get_score(index) for index in range(len(pieces))]
    )
    texts = [
        "Hello, world!\nSecond line",
        "naïve café\U0001f9ea",
        *(generate_text(n, 12, "bb") for n in range(50)),
    ]
    assert encode_to_ids(model, texts) == reference.encode(texts)


def test_ranks_are_converted_to_log_probabilities():
    pieces, scores = unigram.read_vocabulary(vocabulary_path(queries.PIECE_VOCABULARY))
    assert np.exp(scores[scores < 0]).sum() == pytest.approx(1)
    assert scores[pieces.index("▁the")] > scores[pieces.index("▁theory")]


def test_edge_case_documents_round_trip(spark, model):
    decoded_df = unigram.decode(
        unigram.encode(
            with_conflicting_columns(make_edge_case_documents(spark)), model
        ),
        model,
    )
    assert_only_results_replace_columns(decoded_df)
    rows = decoded_df.collect()
    assert [row.decoded for row in rows] == [
        row.text for row in make_edge_case_documents(spark).collect()
    ]
    assert [(row.piece_ids, row.n_pieces) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert all(
        row.n_byte_pieces
        == sum(3 <= piece_id < 259 for piece_id in row.piece_ids or ())
        for row in rows
    )
    for texts in [], [None], [""]:
        decoded_df = unigram.decode(
            unigram.encode(make_documents(spark, texts), model), model
        )
        assert [row.decoded for row in decoded_df.collect()] == texts


def test_invalid_ids_decode_to_placeholders(spark, model):
    ids_df = spark.createDataFrame(
        [([1, 3 + 0xC3, 2, None, -1, 99_999],)], "piece_ids array<int>"
    )
    assert (
        unigram.decode(ids_df, model).first().decoded
        == "�" + unigram.UNKNOWN_SURFACE * 3
    )


def test_sample_documents_round_trip(spark, small_dir):
    rows = queries.piece_encodings(spark, small_dir).collect()
    assert len(rows) == queries.read_documents(spark, small_dir).count()
    assert all(row.round_trip and row.n_pieces == len(row.piece_ids) for row in rows)
