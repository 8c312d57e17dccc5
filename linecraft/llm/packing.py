"""Pack tokenised documents into fixed-size training windows with little padding.

Documents longer than a window are first cut into full windows. The rest is
packed best-fit decreasing: the longest piece first, each into the open window
that it leaves fullest. A segment tree over the remaining capacities finds that
window in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.hashing import slices
from linecraft.llm.tokens import encoder

WINDOW = 2048
#: Documents are packed in groups of about this many ids, which bounds a task's memory.
GROUP_IDS = 1 << 23
#: Pieces returned at a time, so that the ids of a whole group are never copied at once.
RETURNED_PIECES = 512

_PIECE = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class OpenWindows:
    """Open windows by remaining capacity, with the tightest fit found by a segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._held: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += by
            node >>= 1

    def add(self, window_id: int, capacity: int) -> None:
        self._held[capacity].append(window_id)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(window_id, capacity)`` of the least capacity of at least ``need``."""
        counts, node = self._counts, self._leaves + need
        if not counts[node]:
            # Climb to the nearest subtree on the right that holds a window, then go down its left edge.
            while node > 1 and (node & 1 or not counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                if not counts[node]:
                    node += 1
        capacity = node - self._leaves
        self._change(capacity, -1)
        return self._held[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece (none longer than ``window``), and the number of windows."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = windows.take(need)
        if found is None:
            found, used = (used, window), used + 1
        where[piece], offset[piece] = found[0], window - found[1]
        if found[1] > need:
            windows.add(found[0], found[1] - need)
    return where, offset, used


def _pack(tokenizer: str, end_id: int, window: int):
    def group(doc_ids: list, ids: list[np.ndarray], first_sequence: int) -> tuple[Iterator[pa.RecordBatch], int]:
        totals = np.fromiter(map(len, ids), np.int64, len(ids))
        pieces = -(-totals // window)
        doc = np.repeat(np.arange(len(ids)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
        length = np.minimum(window, totals[doc] - start)
        where, offset, used = best_fit(length, window)
        columns = [
            pa.array(doc_ids, pa.int64()).take(pa.array(doc)),
            *map(pa.array, (start, length, totals[doc], first_sequence + where, offset)),
        ]

        def batches() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(doc), RETURNED_PIECES):
                part = slice(at, at + RETURNED_PIECES)
                raw = [ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc[part], start[part], length[part])]
                arrays = [*(c[part] for c in columns), pa.array(raw, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in _PIECE.split(", ")])

        return batches(), used

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held = TaskContext.get().partitionId() << 32, 0
        doc_ids, ids = [], []
        for batch in slices(batches):
            found, n = encoder(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(n)
            for doc_id, first, end in zip(batch.column("doc_id").to_pylist(), ends - n, ends):
                doc_ids.append(doc_id)
                ids.append(np.append(found[first:end], np.uint32(end_id)))
                held += len(ids[-1])
                if held >= GROUP_IDS:
                    out, used = group(doc_ids, ids, sequence)
                    yield from out
                    sequence, held, doc_ids, ids = sequence + used, 0, [], []
        if ids:
            yield from group(doc_ids, ids, sequence)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Pieces of packed documents: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``tokenizer`` is the path of a tokenizers-library JSON file; ``end_id``
    closes each document, so a null or empty text is one token. ``start`` is
    the piece's place in its document, ``offset`` its place in its sequence and
    ``ids`` its little-endian unsigned 32-bit token ids. Each task packs what
    it reads, so documents are never shuffled. Rows with null or equal ids are
    documents of their own. An empty table gives no pieces; other columns are
    not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_pack(tokenizer, end_id, window), _PIECE)
