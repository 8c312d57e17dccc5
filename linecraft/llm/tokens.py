"""Token ids of whole Arrow batches of texts, by a stored BPE tokenizer.

Byte-pair merges never cross the places where the tokenizer's own splitting
pattern cuts a text. Texts are therefore cut at places where every supported
pattern cuts too - before a white-space character that a word follows, and
between a letter or digit and a following mark - and each different piece is
encoded once per worker. The ids equal those of the whole text.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from linecraft.llm.hashing import blocks, piece_codes, text_bytes

#: A worker forgets its pieces beyond this many ids, which bounds its memory.
REMEMBERED_IDS = 12_000_000
#: Pieces encoded at a time: the tokenizer's own results take far more memory than their ids.
ENCODED_PIECES = 4096

_SPACE, _ALNUM, _MARK, _PLAIN = (np.zeros(256, bool) for _ in range(4))
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK[33:127] = ~_ALNUM[33:127]
_MARK[ord("'")] = False  # an apostrophe may begin an ending such as 's
# Bytes that surely begin no white space: printable ASCII, and lead bytes of no white-space character.
_PLAIN[33:127] = True
_PLAIN[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def _cuts(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start of each piece, ascending, beginning with each text that isn't empty."""
    here, after = content[:-1], content[1:]
    last = bounds[1:-1] - 1
    gap = _SPACE[here] & _PLAIN[after]
    gap[last[(last >= 0) & (last < len(gap))]] = False
    cut = np.zeros(len(content) + 1, bool)
    cut[: len(here)] = gap
    cut[1 : len(content)] |= (gap & (here != 32)) | (_ALNUM[here] & _MARK[after])
    cut[bounds] = True
    cut[len(content)] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches with one tokenizer file and remembers the ids of pieces."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self._codes = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = [], []
        for at in range(0, len(pieces), ENCODED_PIECES):
            encoded = self._tokenizer.encode_batch_fast(pieces[at : at + ENCODED_PIECES], add_special_tokens=False)
            found = [x.ids for x in encoded]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        ids, lengths = np.concatenate(ids), np.concatenate(lengths)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self._codes, codes)
        self._codes = np.insert(self._codes, at, codes)
        self._starts = np.insert(self._starts, at, starts)
        self._lengths = np.insert(self._lengths, at, lengths)
        self._ids = np.concatenate([self._ids, ids])

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, bounds = text_bytes(texts)
        if not len(content):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        first = _cuts(content, bounds)
        end = np.append(first[1:], len(content))
        codes = piece_codes(content, first, end)
        different, example, which = np.unique(codes, return_index=True, return_inverse=True)
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        at = np.minimum(np.searchsorted(self._codes, different), max(0, len(self._codes) - 1))
        new = self._codes[at] != different if len(self._codes) else np.ones(len(different), bool)
        if new.any():
            raw = content.tobytes()
            self._learn(different[new], [raw[a:b].decode() for a, b in zip(first[example[new]], end[example[new]])])
        at = np.searchsorted(self._codes, different)[which]
        lengths = self._lengths[at]
        total = np.cumsum(lengths)
        ids = self._ids[np.repeat(self._starts[at] - (total - lengths), lengths) + np.arange(total[-1])]
        before = np.concatenate([[0], total])[np.searchsorted(first, bounds)]
        return ids, np.diff(before)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and how many each text has; null is empty."""
        found = [self._encode_block(texts[a:b]) for a, b in blocks(texts)]
        if not found:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([x for x, _ in found]), np.concatenate([n for _, n in found])


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
