"""Text helpers shared by the training-data operators.

Column functions stay in the JVM. The numpy functions run inside Arrow
functions and work on the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\x0c\r"

# Bytes of text that one numpy pass works on; each byte needs some 40 bytes of
# working memory.
BYTES_PER_PASS = 1 << 20
TEXTS_PER_PASS = 512
# Texts in an Arrow batch; whole documents are far larger than usual rows.
TEXTS_PER_BATCH = 1000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_PLACE_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character kept."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and its offsets into them
    (one more than there are texts); a null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def passes(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs [first, last) of at most TEXTS_PER_PASS whole texts and about
    BYTES_PER_PASS bytes; a longer text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BYTES_PER_PASS, side="right")) - 1
        last = min(n, first + TEXTS_PER_PASS, max(last, first + 1))
        yield first, last
        first = last


def pieces_of(data: np.ndarray) -> Iterator[np.ndarray]:
    """A text in pieces of at most BYTES_PER_PASS bytes, cut after white space
    where there is any, so that counts over words add up."""
    start = 0
    while len(data) - start > BYTES_PER_PASS:
        window = data[start : start + BYTES_PER_PASS]
        spaces = np.flatnonzero(window <= 32)
        end = start + (int(spaces[-1]) + 1 if len(spaces) else BYTES_PER_PASS)
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: np.ndarray, beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words in `data`, A-Z lower-cased, and where each
    word starts. A word is a run of ASCII letters and non-ASCII bytes. With
    `beginning`, only the first so many bytes of longer words are hashed, and
    the others are left out."""
    at = np.flatnonzero(_LETTER[data])
    if not len(at):
        return np.zeros(0, np.uint64), at
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    codes = _BYTE_CODES[data[at]] * _PLACE_CODES[place & 63]
    if beginning:
        codes[place >= beginning] = 0
    hashes = np.add.reduceat(codes, first)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    if beginning:
        longer = lengths > beginning
        # A beginning is another feature than the same letters as a word.
        return ~hashes[longer], at[first][longer]
    return hashes, at[first]
