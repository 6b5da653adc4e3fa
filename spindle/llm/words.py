"""Words of texts as 64-bit fingerprints, and hashing of runs of them with numpy.

A word is a run of characters other than ASCII white space, compared byte for byte. Equal words
have equal fingerprints in every task, so word sequences can be named and compared across a
cluster without a shared dictionary. Two different sequences get the same 64-bit name with
probability 2**-50 or less per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
# Bytes hashed at a time: enough to keep numpy busy, few enough to stay in the processor's cache.
CHUNK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where words begin in ``data`` (bytes); a word ends at white space and at each of ``breaks``."""
    visible = ~SPACE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    breaks = breaks[breaks < len(data)]
    begins[breaks] = visible[breaks]
    return np.flatnonzero(begins)


def name_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Fingerprints of the words that begin at ``starts``: sums of bytes times a factor by place."""
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0] :]
    starts = starts - starts[0]
    sizes = np.diff(starts, append=len(data))
    places = np.arange(len(data)) - np.repeat(starts, sizes)
    factors = mix(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64) * BASE) | np.uint64(1)
    values = np.where(SPACE, 0, np.arange(256) + 1).astype(np.uint64)[data]
    values *= factors[places]
    return mix(np.add.reduceat(values, starts))


def fingerprints(text: bytes | None) -> np.ndarray:
    """Fingerprints of the words of one text, in order; none for null."""
    data = np.frombuffer(text or b"", np.uint8)
    return name_words(data, word_starts(data, np.zeros(1, np.int64)))


def each_text(texts) -> Iterator[np.ndarray]:
    """The fingerprints of each text of an Arrow binary array, in order; none for null."""
    import pyarrow as pa

    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        piece, ends = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts = word_starts(piece, ends)
        names, cuts = name_words(piece, starts), np.searchsorted(starts, ends)
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield names[a:b]
        first = last


def window_names(symbols: np.ndarray, width: int) -> np.ndarray:
    """One name for each run of ``width`` consecutive symbols, in order of their start.

    Runs are built by doubling, so the cost grows with the logarithm of the width.
    """
    n = len(symbols) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, covered = None, 0
    power, factor, block = 1, BASE, symbols
    while True:
        if width & power:
            part = block[covered : covered + n]
            total = part if total is None else total * factor + part
            covered += power
        power *= 2
        if power > width:
            return mix(total)
        block = block[: len(block) - power // 2] * factor + block[power // 2 :]
        factor = np.uint64(int(factor) ** 2 % 2**64)


def spread(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``width`` that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + width, n), -1)
    return np.cumsum(edge[:n]) > 0


def long_lists(lists: Iterable[np.ndarray]):
    """An Arrow array of lists of 64-bit integers."""
    import pyarrow as pa

    parts = [x.view(np.int64) for x in lists]
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts) if parts else np.empty(0, np.int64))
