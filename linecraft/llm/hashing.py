"""Word, shingle and window hashes of whole Arrow batches of texts.

Texts are handled as UTF-8 bytes. A word is a longest run of bytes for which a
256-entry table is true; every byte of a character outside ASCII is 128 or more,
so tables that treat those bytes alike never cut a character. Hashes are 64 bits
wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds memory; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Rows handled at a time by functions that map whole tables.
SLICE_ROWS = 1000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """The words of a block of texts, in order."""

    bounds: np.ndarray  # bounds[i]:bounds[i + 1] are the words of text i
    codes: np.ndarray  # a 64-bit hash of each word
    starts: np.ndarray  # place of each word's first byte in the block


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and the bounds of each text in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_ROWS, so that what a task derives from them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about BLOCK_BYTES each."""
    _, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1
        last = max(first + 1, min(last, len(texts)))
        yield first, last
        first = last


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        known[:1] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * BLOCK_BYTES:
            _POWERS[int(base)] = known
    return known[:n]


def piece_codes(content: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``first[i]:end[i]``, for each i."""
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[content] * _powers(_BASE, len(content)), out=sums[1:])
    return mix((sums[end] - sums[first]) * _powers(_BASE_INVERSE, len(content) + 1)[first])


def words(texts: pa.Array, is_word: np.ndarray, any_case: bool = True) -> Words:
    """Hash each word of a block of texts, with A-Z taken as a-z if ``any_case``."""
    content, bounds = text_bytes(texts)
    inside = np.zeros(len(content) + 1, np.int8)
    inside[:-1] = is_word[content]
    change = np.diff(inside, prepend=np.int8(0))
    starts = change == 1
    # A word ends where its text ends.
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(content))]
    cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)])
    starts[cuts] = True
    first = np.flatnonzero(starts)
    end = np.sort(np.concatenate([np.flatnonzero(change == -1), cuts]))
    return Words(np.searchsorted(first, bounds), piece_codes(_LOWER[content] if any_case else content, first, end), first)


def windows(codes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; texts are not told apart here."""
    n = max(0, len(codes) - length + 1)
    factors = np.random.default_rng([seed, length]).integers(0, 1 << 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        total += (codes[i : i + n] ^ (codes[i : i + n] >> np.uint64(29))) * factor
    return mix(total)
