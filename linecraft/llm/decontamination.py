"""Find benchmark passages in documents by winnowed k-gram fingerprints.

Of each run of :data:`WINDOW` words only the smallest hash of its k-grams is kept.
Equal runs keep equal hashes, so every shared run of that length is found by
joining the kept hashes of documents with those of benchmark items. Each hit is
then extended: the runs around it are compared in full, by a second and a third
hash of all their words. Items shorter than the window are looked for with
windows of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.hashing import blocks, slices, windows, words
from linecraft.operators.joins import materialize, measured_bytes

#: Words in a window, and in a k-gram.
WINDOW, GRAM = 10, 5
#: Benchmark texts are sent to the tasks in parts of about this many bytes; each part is one pass over the documents.
PART_BYTES = 32 << 20

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _kept_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The smallest k-gram hash in each run of ``length`` words."""
    gram = min(GRAM, length)
    hashes, n = windows(codes, gram), max(0, len(codes) - length + 1)
    kept = hashes[:n].copy()
    for i in range(1, length - gram + 1):
        np.minimum(kept, hashes[i : i + n], out=kept)
    return kept


def _run_hash(codes: np.ndarray, first: np.ndarray, length: int, seed: int) -> np.ndarray:
    rows = codes[first[:, None] + np.arange(length)]
    return windows(rows.reshape(-1), length, seed)[::length] if len(first) else np.zeros(0, np.uint64)


class Passages:
    """The windows of benchmark items, by length."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None]):
        found = words(pa.array(texts, pa.large_string()), _IS_WORD)
        count = np.diff(found.bounds)
        self.item_ids = item_ids
        self.lengths = {}
        for length in sorted(set(np.minimum(count[count > 0], WINDOW).tolist())):
            items = np.flatnonzero(count >= length if length == WINDOW else count == length)
            n = count[items] - length + 1
            first = np.repeat(found.bounds[items] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            one, two = (_run_hash(found.codes, first, length, seed) for seed in (1, 2))
            order = np.lexsort([two, one])
            one, two, item = one[order], two[order], np.repeat(items, n)[order]
            new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
            kept = np.unique(_kept_hashes(found.codes, length)[first])
            self.lengths[length] = (kept, one[new], two[new], np.append(np.flatnonzero(new), len(item)), item)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[int], set[int], bool]]:
        """Per text: its words, the word ranges that are hit (flat, in order), the items found and whether it leaks one.

        A text leaks an item if it holds a full window of it, or if more than
        half of its words are those of one shorter item.
        """
        for a, b in blocks(texts):
            found = words(texts[a:b], _IS_WORD)
            bounds, total = found.bounds, len(found.codes)
            edges = np.zeros(total + 1, np.int64)
            items: dict[int, set[int]] = {}
            leaks = np.zeros(b - a, bool)
            text_end = np.repeat(bounds[1:], np.diff(bounds))
            for length, (kept, one, two, at, item) in self.lengths.items():
                hashes = _kept_hashes(found.codes, length)
                if not len(hashes):
                    continue
                new = np.append(True, hashes[1:] != hashes[:-1])
                values = hashes[new]
                known = kept[np.minimum(np.searchsorted(kept, values), len(kept) - 1)] == values
                runs = np.flatnonzero(np.repeat(known, np.diff(np.append(np.flatnonzero(new), len(hashes)))))
                runs = runs[runs + length <= text_end[runs]]
                if not len(runs):
                    continue
                first = _run_hash(found.codes, runs, length, 1)
                place = np.minimum(np.searchsorted(one, first), len(one) - 1)
                same = (one[place] == first) & (two[place] == _run_hash(found.codes, runs, length, 2))
                runs, place = runs[same], place[same]
                np.add.at(edges, runs, 1)
                np.add.at(edges, runs + length, -1)
                text = np.searchsorted(bounds, runs, "right") - 1
                if length == WINDOW:
                    leaks[text] = True
                else:
                    order = np.lexsort([runs, place, text])
                    near, where, what = runs[order], text[order], place[order]
                    new = np.append(True, (where[1:] != where[:-1]) | (what[1:] != what[:-1]))
                    # Words of each run that the next run of the same item doesn't cover.
                    covers = np.where(np.append(new[1:], True), length, np.minimum(np.diff(near, append=0), length))
                    covered, where = np.add.reduceat(covers, np.flatnonzero(new)), where[new]
                    leaks[where[2 * covered > np.diff(bounds)[where]]] = True
                for t, p in np.unique(np.stack([text, place], axis=1), axis=0).tolist():
                    items.setdefault(t, set()).update(item[at[p] : at[p + 1]].tolist())
            hit = np.zeros(total + 2, np.int8)
            hit[1:-1] = np.cumsum(edges[:-1]) > 0
            for t in range(b - a):
                first, last = int(bounds[t]), int(bounds[t + 1])
                ranges: list[int] = []
                if t in items:
                    inside = np.concatenate([[0], hit[first + 1 : last + 1], [0]])
                    ranges = np.flatnonzero(np.diff(inside)).tolist()
                yield last - first, ranges, items.get(t, set()), bool(leaks[t])


def _union(ranges: list[int]) -> list[int]:
    """Merge flat ``[start, end, ...]`` ranges that overlap or touch."""
    out: list[int] = []
    for start, end in sorted(zip(ranges[::2], ranges[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _search(part, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = part.value
        for batch in slices(batches):
            counts, hits, items = [], [], []
            for n, ranges, found, _ in passages.find(batch.column("text")):
                counts.append(n)
                hits.append(ranges)
                items.append({passages.item_ids[i] for i in found} - {None})
            if "hits" in batch.schema.names:
                hits = [_union(x + y) for x, y in zip(hits, batch.column("hits").to_pylist())]
                items = [x | set(y) for x, y in zip(items, batch.column("items").to_pylist())]
            names = ["doc_id", *["text"] * keep_text, "n_words", "hits", "items"]
            columns = [batch.column(c) for c in names[:-3]]
            columns += [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator:
    """The benchmark's passages, broadcast in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    items = materialize(items.distinct(), "benchmark-items")
    parts = max(1, -(-measured_bytes(items) // part_bytes))
    for part in range(parts):
        # Copies of one text under many ids are dealt to all parts.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        passages = Passages([r["item_id"] for r in rows], [r["text"] for r in rows])
        yield part == parts - 1, benchmark.sparkSession.sparkContext.broadcast(passages)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` leaks no benchmark item; all columns stay.

    Short items such as "yes" occur in many texts that have nothing to do with
    them, so one of less than ten words counts only where it makes up most of a text.
    """

    def without(part):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = part.value.find(batch.column(batch.schema.get_field_index("text")))
                yield batch.filter(pa.array([not leaks for *_, leaks in found], pa.bool_()))

        return run

    clean = docs
    for last, part in _parts(benchmark, part_bytes):
        clean = clean.mapInArrow(without(part), docs.schema)
        if not last:
            clean = materialize(clean, "clean-documents")
            part.destroy()
    return clean


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Benchmark passages in ``docs``: ``doc_id, n_words, hits, items``.

    ``hits`` are the word ranges (start, end, start, end, ...) covered by
    windows of any item of ``benchmark`` (``item_id``, ``text``), ``items`` the
    sorted ids of those items. Words are runs of ASCII letters, digits and
    characters outside ASCII, A-Z taken as a-z. There is one row per row of
    ``docs``, null and repeated ids included; null and empty texts have no
    words. Items without an id hit words but aren't listed. An empty benchmark
    hits nothing. Other columns are not read.
    """
    found = docs.select(F.col("doc_id").cast("bigint"), "text")
    for last, part in _parts(benchmark, part_bytes):
        schema = f"doc_id bigint, {'' if last else 'text string, '}n_words bigint, hits array<bigint>, items array<string>"
        found = found.mapInArrow(_search(part, not last), schema)
        if not last:
            found = materialize(found, "passages")
            part.destroy()
    return found
