"""Periodic runs in texts: stretches where the same words come round again and again.

A run is a stretch of words with a smallest period, at least :data:`TIMES` periods
and :data:`LEAST_WORDS` words long, that no neighbouring word continues. Each of its words
therefore occurs at least :data:`TIMES` times in it. Words that are rarer within a
segment of a text (the whole text at first) cannot be in a run and split the
segment; the parts are counted anew until no word is too rare. Only what is left
is scanned for lags, at which a window of words equals the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.hashing import blocks, mix, slices, words

#: Periods, and words, that a run has at least.
TIMES, LEAST_WORDS = 4, 6
#: Rounds of splitting; what is left then is scanned as it is, so this bounds the time and not the result.
MAX_SPLITS = 40

_SPACED = np.ones(256, bool)
_SPACED[[9, 10, 11, 12, 13, 32]] = False
_ODD = np.uint64(0x9E3779B97F4A7C15)


def surviving(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that frequency leaves in question, and the segment of each.

    ``codes`` are word hashes and ``text`` the number of each word's text.
    """
    at, segment = np.arange(len(codes)), text
    for _ in range(MAX_SPLITS):
        _, which, counts = np.unique(mix(codes[at] + segment.astype(np.uint64) * _ODD), return_inverse=True, return_counts=True)
        kept = np.flatnonzero(counts[which] >= TIMES)
        before, old = len(at), segment[kept]
        at = at[kept]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(old) != 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment)[segment] >= LEAST_WORDS if len(at) else new
        at, segment = at[long], segment[long]
        if len(at) == before:
            break
    return at, segment


def scan_lags(codes: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs within segments.

    Windows of 1, 2, 4 ... words are compared with the last equal one. In a run,
    the lag between equal windows of at least a period is the period, and a row of such
    windows with one lag covers exactly the run. So the time grows with n log(n),
    whatever the periods.
    """
    found: list[tuple[np.ndarray, ...]] = []
    longest = int(np.bincount(segment).max()) if len(segment) else 0
    windows, width = mix(codes + segment.astype(np.uint64) * _ODD), 1
    while TIMES * (width // 2 + 1) <= longest:
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        lag = np.zeros(len(windows) + 2, np.int64)
        lag[order[1:][equal] + 1] = np.diff(order)[equal]
        lag[(lag > width) | (2 * lag <= width)] = 0
        edges = np.flatnonzero(np.diff(lag))
        first, last = edges[:-1], edges[1:]
        period = lag[first + 1]
        length = last - first - 1 + width + period
        run = (period > 0) & (length >= np.maximum(LEAST_WORDS, TIMES * period))
        found.append((first[run] - period[run], length[run], period[run]))
        if len(windows) <= width:
            break
        windows, width = mix(windows[:-width] * _ODD + windows[width:]), 2 * width
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))


def find_runs(texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, int]], np.ndarray | None]]:
    """For each text its runs (``start, length, period`` in words, by start and period) and which words to drop, if any."""
    for a, b in blocks(texts):
        found = words(texts[a:b], _SPACED, any_case=False)
        at, segment = surviving(found.codes, np.repeat(np.arange(b - a), np.diff(found.bounds)))
        start, length, period = scan_lags(found.codes[at], segment)
        start = at[start]
        order = np.lexsort((period, start))
        start, length, period = start[order], length[order], period[order]
        covered = np.zeros(len(found.codes) + 1, np.int64)
        np.add.at(covered, start + period, 1)
        np.add.at(covered, start + length, -1)
        dropped = np.cumsum(covered) > 0
        bounds = np.searchsorted(start, found.bounds)
        for first, last, begin, end in zip(bounds, bounds[1:], found.bounds, found.bounds[1:]):
            runs = list(zip((start[first:last] - begin).tolist(), length[first:last].tolist(), period[first:last].tolist()))
            yield runs, dropped[begin:end] if runs else None


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        runs, collapsed = [], []
        for text, (own, dropped) in zip(batch.column("text"), find_runs(batch.column("text"))):
            kept = (text.as_py() or "").encode().split()
            if own:
                kept = [w for w, out in zip(kept, dropped.tolist()) if not out]
                own = [dict(zip(("start", "length", "period"), r)) for r in own]
            runs.append(own)
            collapsed.append(b" ".join(kept))
        texts = pa.array(collapsed, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, _RUNS), texts], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of each row of ``docs`` and its text without them: ``doc_id, runs, collapsed``.

    ``runs`` lists ``start, length, period`` in words from 0, by start and period.
    ``collapsed`` has the text's words joined by single spaces, with only the first period of
    each run. Words are runs without ASCII white space and differ by
    case. Null and empty texts have no runs and an empty ``collapsed``. Repeated
    and null ids stay; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(_scan, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
