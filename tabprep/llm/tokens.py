"""Token counting with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tabprep.llm.arrays import binary_array, factorize, flat_bytes, list_sums
from tabprep.llm.columns import append_arrow_columns, sanitize_utf8

# GPT-2 style pre-tokenizer. Tokens never span two matches. Consuming whitespace in fixed-size chunks does not change
# the matches, but keeps a run of a million whitespace characters from overflowing the backtracking stack.
PRE_TOKEN_REGEX = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{4096})*\s+(?!\S)|\s+"""

# Positions that start a pre-token regardless of the wider context: a space or newline after non-whitespace, or a
# comma or period after a letter. The text on each side of such a split can be encoded independently.
SAFE_SPLIT_REGEX = re.compile(r"(?<=\S)[ \n]|(?<=[^\W\d_])[,.，、。]")

COUNT_SLICE_BYTES = 8 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_encoding(path: str) -> tiktoken.Encoding:
    """Load a tokenizer from a file of base64 tokens and ranks. Only the calling machine needs access to the file."""
    with open(path, "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=PRE_TOKEN_REGEX,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def count_batch_tokens(encoding: tiktoken.Encoding, texts: pa.Array) -> np.ndarray:
    """Count the tokens in each text, splitting before spaces and newlines and encoding each distinct word once."""
    data, text_offsets = flat_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    ) & ~_MAY_END_WHITE_SPACE[data[:-1]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    codes, words = factorize(binary_array(data, word_offsets))
    counts = np.fromiter(
        map(
            len,
            map(encoding.encode_ordinary, words.cast(pa.large_string()).to_pylist()),
        ),
        np.int64,
    )
    return list_sums(counts[codes], np.searchsorted(word_offsets, text_offsets))


def count_tokens(
    df: DataFrame, encoding: tiktoken.Encoding, text: str = "text"
) -> DataFrame:
    """Append ``n_tokens``, which is 0 for a null or empty text. Special tokens count as ordinary text."""
    encoding_bc = df.sparkSession.sparkContext.broadcast(encoding)

    def count_slice(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": count_batch_tokens(encoding_bc.value, texts)}

    return append_arrow_columns(
        df, [sanitize_utf8(text)], count_slice, "n_tokens long", COUNT_SLICE_BYTES
    )


_WHITE_SPACE = filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)
