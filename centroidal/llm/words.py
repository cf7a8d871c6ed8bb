"""Words of a batch of texts, hashed with NumPy.

A word is a longest run of characters other than space and the controls
U+0009 to U+000D. Every function works on the UTF-8 bytes of many texts at
once; 64-bit hashes depend on the words alone, so they are equal across
tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACES = [0x20, *range(0x09, 0x0E)]
#: Kind of each byte: 0 separates words. Tokens also end where letters, digits and other characters meet.
_WORD_KINDS = np.ones(256, np.uint8)
_WORD_KINDS[_SPACES] = 0
_TOKEN_KINDS = _WORD_KINDS * 3
_TOKEN_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_TOKEN_KINDS[0x30:0x3A] = 2
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[_SPACES] = 0
_CASELESS_CODES = _BYTE_CODES.copy()
_CASELESS_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]


class Words(NamedTuple):
    """``codes``: a hash per word; ``first``: index of each text's first word, and the word count at the end."""

    codes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends). A null is empty."""
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    offsets = offsets.astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``limit`` bytes, or are a single text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def caseless_words(separators: str) -> tuple[np.ndarray, np.ndarray]:
    """``kinds`` and ``byte_codes`` for :func:`read_runs`: words end at white space and at these ASCII characters.

    The letters A-Z count as a-z.
    """
    kinds, codes = _WORD_KINDS.copy(), _CASELESS_CODES.copy()
    cut = np.frombuffer(separators.encode("ascii"), np.uint8)
    kinds[cut], codes[cut] = 0, 0
    return kinds, codes


def read_runs(texts: pa.Array, kinds: np.ndarray, byte_codes: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Hash every run of bytes of one kind; also returns all bytes and where the runs start.

    Bytes of kind 0 separate the runs and need the code 0.
    """
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = kind[cuts] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)), data, starts
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    terms = byte_codes[data[starts[0] :]] * powers(int(_BASE), int(spans.max()))[place]
    return Words(mix(np.add.reduceat(terms, starts - starts[0])), np.searchsorted(starts, offsets)), data, starts


def read_words(texts: pa.Array) -> Words:
    """Hash every word of the texts."""
    return read_runs(texts, _WORD_KINDS, _BYTE_CODES)[0]


def read_tokens(texts: pa.Array) -> Words:
    """Hash every run of letters, of digits or of other characters, whatever its case.

    All words in capitals of two letters or more count as the same token.
    """
    tokens, data, starts = read_runs(texts, _TOKEN_KINDS, _CASELESS_CODES)
    if len(starts):
        upper = np.add.reduceat(((data >= 0x41) & (data <= 0x5A)).astype(np.int32), starts)
        lower = np.add.reduceat(((data >= 0x61) & (data <= 0x7A)).astype(np.int32), starts)
        tokens.codes[(upper > 1) & (lower == 0)] = 1
    return tokens


def word_runs(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, by the index of its first word."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    up, down = powers(_STEP, len(codes)), powers(pow(_STEP, -1, 2**64), len(codes) - n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up, dtype=np.uint64)])
    return mix((sums[n:] - sums[:-n]) * down)


def read_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words of each text; a text of fewer words is one run, one without words has none.

    Returns the hashes, text by text, and the index of each text's first one
    (and their count at the end).
    """
    words = read_words(texts)
    lengths = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0))])
    out = np.empty(first[-1], np.uint64)
    runs = word_runs(words.codes, n)
    text = words.text_of
    at = np.arange(len(words.codes))
    place = at - words.first[text]
    inside = place + n <= lengths[text]
    out[(first[text] + place)[inside]] = runs[at[inside]]
    for t in np.flatnonzero((lengths > 0) & (lengths < n)):
        own = words.codes[words.first[t] : words.first[t + 1]]
        out[first[t]] = word_runs(own, len(own))[0] ^ np.uint64(len(own))
    return out, first
