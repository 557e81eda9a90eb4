"""SentencePiece encoding and decoding, using Viterbi search over a trie to find the most probable segmentation.

Texts are not normalized, so the round trip is lossless. That includes a literal "▁", which is
encoded as byte pieces to distinguish it from the space marker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import quote
from tabprep.llm.arrays import (
    binary_array,
    factorize,
    flat_bytes,
    list_array,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_starts,
)
from tabprep.llm.columns import (
    SLICE_BYTES,
    Columns,
    append_arrow_columns,
    sanitize_utf8,
)
from tabprep.llm.trie import DoubleArrayTrie
from tabprep.llm.words import is_continuation

# SentencePiece conventions: the space marker, the byte piece names, the surface form of an unknown id, and the
# penalty for an out-of-vocabulary character relative to the lowest-scoring piece.
SPACE_MARKER = "▁"
BYTE_PIECES = tuple(f"<0x{byte:02X}>" for byte in range(256))
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

FALLBACK = -1
# Characters per lattice chunk, to bound memory. In a long run of spaces or dashes, each starts over a dozen pieces.
LATTICE_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces with log scores, compiled for search. Its size depends only on the vocabulary.

    Attributes:
        trie: Maps the bytes of each ordinary piece to its id, with space markers replaced by spaces.
        scores: The log score of each id, followed by the byte fallback score.
        byte_ids: The piece id of each byte value.
        surfaces: The decoded bytes of each id, followed by those of an unknown id.
        joinable: For each pair of bytes, whether they are adjacent in any piece.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    joinable: np.ndarray

    @classmethod
    def compile(cls, pieces: Sequence[str], scores: Sequence[float]) -> UnigramModel:
        """Build a model from pieces ordered by id. They must include :data:`BYTE_PIECES`.

        An empty piece represents a control symbol, which is never emitted and decodes to an empty string.
        """
        ids = {piece: index for index, piece in enumerate(pieces) if piece}
        if not ids.keys() >= set(BYTE_PIECES):
            raise ValueError("the vocabulary has no byte pieces to fall back on")
        byte_ids = np.array([ids.pop(piece) for piece in BYTE_PIECES], np.int32)
        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode()
            for piece in (*pieces, UNKNOWN_SURFACE)
        ]
        for byte, index in enumerate(byte_ids):
            surfaces[index] = bytes([byte])
        surface_to_id = {surfaces[index]: index for index in ids.values()}
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                first << 8 | second
                for piece in surface_to_id
                for first, second in zip(piece, piece[1:])
            ]
        ] = True
        fallback_score = (
            min((scores[index] for index in surface_to_id.values()), default=0.0)
            - UNKNOWN_PENALTY
        )
        all_scores = np.array([*scores, fallback_score])
        return cls(
            DoubleArrayTrie.build(surface_to_id),
            all_scores,
            byte_ids,
            pa.array(surfaces),
            joinable,
        )

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load a model from a SentencePiece file. Only the calling machine needs access to the file."""
        return cls.compile(*read_vocabulary(path))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flattened piece ids with per-text offsets.

        No piece spans two bytes that are not ``joinable``, so the best path passes through every such boundary. The
        segments between boundaries are mostly words, and are deduplicated before the search.
        """
        data, offsets = flat_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(
            self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
            | is_continuation(data[1:])
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        codes, segments = factorize(binary_array(data, segment_offsets))
        encoded = list_array(*self._best_paths(*flat_bytes(segments))).take(codes)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(segment_offsets, offsets)],
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, removing the leading space added during encoding."""
        unknown_id = len(self.surfaces) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flat_bytes(
            self.surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        texts = binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        ).to_pylist()
        return [
            text.removeprefix(b" ").decode(errors="replace") if is_valid else None
            for text, is_valid in zip(texts, ids.is_valid().to_pylist())
        ]

    def _lattice(
        self,
        data: np.ndarray,
        char_starts: np.ndarray,
        widths: np.ndarray,
        limits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the edges (starts, ends, ids) from ``char_starts``, with fallbacks for out-of-vocabulary characters."""
        is_unknown = np.ones(len(char_starts), bool)
        edges = []
        for length, starts, ids in self.trie.matches(data, char_starts, limits):
            edges.append((starts, starts + length, ids))
            if len(same_width := np.flatnonzero(widths == length)):
                is_unknown[same_width] = np.isin(
                    char_starts[same_width], starts, invert=True, kind="table"
                )
        starts = char_starts[is_unknown]
        edges.append(
            (
                starts,
                starts + widths[is_unknown],
                np.full(len(starts), FALLBACK, np.int32),
            )
        )
        return tuple(np.concatenate(column) for column in zip(*edges))

    def _lattice_parts(
        self, data: np.ndarray, offsets: np.ndarray, depth: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the lattice edges of all segments in bounded chunks, ordered by start offset within the segment."""
        char_starts = np.flatnonzero(~is_continuation(data))
        widths = np.diff(char_starts, append=len(data))
        limits = offsets[1:][list_parent_indices(offsets)[char_starts]]
        depth_order = np.argsort(depth[char_starts], kind="stable")
        for chunk_start in range(0, len(char_starts), LATTICE_CHARACTERS):
            chunk = depth_order[chunk_start : chunk_start + LATTICE_CHARACTERS]
            starts, ends, ids = self._lattice(
                data, char_starts[chunk], widths[chunk], limits[chunk]
            )
            order = np.argsort(depth[starts], kind="stable")
            yield starts[order], ends[order], ids[order]

    def _best_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi search on all segments at once, one byte position at a time. Ties favor the longer last piece."""
        depth = ranges(0, np.diff(offsets))
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))
        best_scores = np.full(len(data) + 1, -np.inf)
        best_scores[0] = 0.0
        backpointers = np.zeros(len(best_scores), np.int64)
        best_ids = np.zeros(len(best_scores), np.int32)
        for starts, ends, ids in self._lattice_parts(data, offsets, depth):
            source_nodes = np.where(depth[starts] == 0, 0, starts)
            path_scores = self.scores[ids]
            previous_best = best_scores[ends]
            step_offsets = [*run_starts(depth[starts]).tolist(), len(starts)]
            for step in map(slice, step_offsets, step_offsets[1:]):
                path_scores[step] += best_scores[source_nodes[step]]
                np.maximum.at(best_scores, ends[step], path_scores[step])
            best_edges = np.flatnonzero(
                (path_scores == best_scores[ends]) & (path_scores > previous_best)
            )
            starts = starts[best_edges]
            ends = ends[best_edges]
            ids = ids[best_edges]
            backpointers[ends] = len(data)
            np.minimum.at(backpointers, ends, starts)
            is_longest = starts == backpointers[ends]
            best_ids[ends[is_longest]] = ids[is_longest]

        on_path = np.zeros(len(data) + 1, bool)
        positions = offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = backpointers[positions]
            positions = positions[depth[positions] > 0]
        ends = np.flatnonzero(on_path)
        return self._spell_out(data, offsets, backpointers[ends], ends, best_ids[ends])

    def _spell_out(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each fallback edge on the best paths into byte pieces."""
        repeats = np.where(ids == FALLBACK, ends - starts, 1)
        ids = np.repeat(ids, repeats)
        positions = ranges(starts, repeats)
        return np.where(
            ids == FALLBACK, self.byte_ids[data[positions]], ids
        ), np.searchsorted(positions, offsets)


def read_vocabulary(path: str) -> tuple[list[str], np.ndarray]:
    """Read the pieces and their log scores from a SentencePiece file.

    BPE models have integer scores that only rank the pieces. These are converted to log probabilities using
    Zipf's law, where a piece's frequency is inversely proportional to its rank.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(sp.get_piece_size())
    is_special = [
        sp.is_control(index) or sp.is_unknown(index) or sp.is_unused(index)
        for index in ids
    ]
    pieces = ["" if is_special[index] else sp.id_to_piece(index) for index in ids]
    scores = np.array([sp.get_score(index) for index in ids])
    if np.array_equal(scores, np.round(scores)):
        ordinary_ids = np.array(
            [index for index in ids if pieces[index] and not sp.is_byte(index)]
        )
        frequencies = 1 / np.arange(1, len(ordinary_ids) + 1)
        scores[ordinary_ids[np.argsort(-scores[ordinary_ids], kind="stable")]] = np.log(
            frequencies / frequencies.sum()
        )
    return pieces, scores


def encode(df: DataFrame, model: UnigramModel, text: str = "text") -> DataFrame:
    """Append ``piece_ids``, ``n_pieces`` and ``n_byte_pieces``, in one scan without a shuffle.

    An empty text has no pieces. A null text has null ids and counts of 0.
    """
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids)

    def encode_slice(texts: pa.Array) -> Columns:
        ids, offsets = model.encode(texts)
        return {
            "piece_ids": pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null()),
            "n_pieces": np.diff(offsets),
            "n_byte_pieces": list_sums(is_byte[ids], offsets),
        }

    return append_arrow_columns(
        df,
        [sanitize_utf8(text)],
        encode_slice,
        "piece_ids array<int>, n_pieces long, n_byte_pieces long",
    )


def decode(
    df: DataFrame, model: UnigramModel, ids: str = "piece_ids", output: str = "decoded"
) -> DataFrame:
    """Decode a column of piece ids and append the resulting text.

    A null array decodes to null. A null or out-of-vocabulary id decodes to :data:`UNKNOWN_SURFACE`, and
    byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    inputs = [F.col(quote(ids))]
    schema = f"{quote(output)} string"
    return append_arrow_columns(
        df,
        inputs,
        lambda id_lists: {output: model.decode(id_lists)},
        schema,
        SLICE_BYTES // 4,
    )
