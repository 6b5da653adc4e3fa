"""Byte-level BPE token ids of whole texts.

The vocabulary is a file of merge ranks: one base64 token and its id per line. A token never reaches
across a space that has a visible character on at least one side, so texts are cut there and each
distinct piece of a batch is encoded once. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache, partial

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
WHITE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A text with a space inside or at the end of other white space isn't cut, nor is one with the end-of-text marker.
UNCUT = rf"{WHITE} (?:{WHITE}|$)|<\|endoftext\|>"


def default_ranks() -> str:
    """The rank file that ``TOKENIZER_DIR`` offers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(4)
def _encode(ranks: str):
    """A function from one text to its ids; the end-of-text marker in a text gets its own id."""
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)}).encode_to_numpy
    return partial(encode, allowed_special="all")


def encoded(texts, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of an Arrow string array end to end, and where each text begins (last: where the last ends).

    A null text has no ids.
    """
    import pyarrow.compute as pc

    if not len(texts):
        return np.empty(0, np.uint32), np.zeros(1, np.int64)
    encode, texts = _encode(ranks), pc.fill_null(texts, "")
    uncut = pc.match_substring_regex(texts, UNCUT)
    pieces = pc.split_pattern(pc.if_else(uncut, "", texts), " ")
    bounds, words = pieces.offsets.to_numpy(), pieces.flatten()
    coded, firsts = words.dictionary_encode(), words.take(pieces.offsets[:-1]).to_pylist()
    # Markers keep the pieces apart. The first of a text has no space before it.
    parts = [*(" " + word for word in coded.dictionary.to_pylist()), *firsts]
    made = encode(END_OF_TEXT.join(parts))
    marks = np.flatnonzero(made == encode(END_OF_TEXT)[0])
    whole = [encode(text) for text in texts.filter(uncut).to_pylist()]
    starts = np.concatenate([[0], marks + 1, len(made) + np.cumsum([0, *map(len, whole)])[:-1]]).astype(np.int64)
    sizes = np.concatenate([np.append(marks, len(made)) - starts[: len(parts)], [len(ids) for ids in whole]]).astype(np.int64)
    order = coded.indices.to_numpy().astype(np.int64)
    order[bounds[:-1]] = len(coded.dictionary) + np.arange(len(texts))
    order[bounds[:-1][uncut.to_numpy(zero_copy_only=False)]] = len(parts) + np.arange(len(whole))
    ends = np.cumsum(sizes[order])
    ids = np.concatenate([made, *whole])[np.repeat(starts[order] - ends + sizes[order], sizes[order]) + np.arange(ends[-1])]
    return ids, np.append(0, ends)[bounds]


def encoder(ranks: str):
    """A function from one text to its ids as packed little-endian 32-bit integers."""
    import pyarrow as pa

    return lambda text: encoded(pa.array([text], pa.string()), ranks)[0].astype("<u4").tobytes()
