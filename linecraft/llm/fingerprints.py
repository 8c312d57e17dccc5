"""Fingerprints of documents as trees of hashes over sections, paragraphs and phrases.

A paragraph is a line, a section ends with an empty line. The root is the hash
of the section hashes, and each of those the hash of its paragraphs' hashes: equal
roots mean equal texts, and where roots differ, following the branches that
differ leads to the edited paragraphs. Paragraphs are cut further into phrases
after words chosen by their hash, so that an edit changes only the phrases it
touches; the share of common phrases says how alike two texts are.

A fingerprint is text: the root, the sections (hash and number of paragraphs),
the paragraphs and the phrases, each level as hexadecimal digits, joined by colons.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.hashing import blocks, piece_codes, slices, text_bytes, words

#: Words in a phrase, on average.
PHRASE_WORDS = 4

_SPACED = np.ones(256, bool)
_SPACED[[9, 10, 11, 12, 13, 32]] = False


def _phrases(texts: pa.Array) -> Iterator[np.ndarray]:
    content, bounds = text_bytes(texts)
    found = words(texts, _SPACED)
    cut = np.zeros(len(content) + 1, bool)
    cut[bounds] = True
    cut[1:] |= content == 10
    cut[found.starts[1:][found.codes[:-1] % np.uint64(PHRASE_WORDS) == 0]] = True
    cut[len(content)] = False
    start = np.flatnonzero(cut)
    codes = (piece_codes(content, start, np.append(start[1:], len(content))) >> np.uint64(32)).astype(">u4")
    at = np.searchsorted(start, bounds)
    for a, b in zip(at[:-1], at[1:]):
        yield codes[a:b]


def _digest(content: bytes) -> bytes:
    return hashlib.blake2b(content, digest_size=16).digest()


def fingerprints(texts: pa.Array) -> Iterator[str]:
    """The fingerprint of each text; null is empty."""
    for a, b in blocks(texts):
        part = texts[a:b]
        for text, phrases in zip(part.to_pylist(), _phrases(part)):
            sections, paragraphs, open_section = [], [], []
            lines = (text or "").encode().split(b"\n")
            for i, line in enumerate(lines):
                open_section.append(_digest(line))
                if not line or i == len(lines) - 1:
                    sections.append((_digest(b"".join(open_section)), len(open_section)))
                    paragraphs += open_section
                    open_section = []
            root = _digest(b"".join(s for s, _ in sections))
            levels = ["".join(f"{s[:4].hex()}{n:08x}" for s, n in sections), "".join([p[:4].hex() for p in paragraphs])]
            yield ":".join([root.hex(), *levels, phrases.tobytes().hex()])


def _leaves(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.frombuffer(bytes.fromhex(fingerprint.rpartition(":")[2]), ">u4"), return_counts=True)


def likeness(one: str, other: str) -> float:
    """Share of common phrases of two fingerprints: 1 for equal texts, 0 if nothing is shared."""
    if one.partition(":")[0] == other.partition(":")[0]:
        return 1.0
    (a, n), (b, m) = _leaves(one), _leaves(other)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    # Below 1, as the texts differ even where all phrases agree.
    return min(2 * float(np.minimum(n[i], m[j]).sum()) / max(1, int(n.sum() + m.sum())), 0.9999)


def _tree(fingerprint: str) -> list[tuple[str, list[str]]]:
    """Sections of a fingerprint, each with the hashes of its paragraphs."""
    _, sections, paragraphs, _ = fingerprint.split(":")
    out, at = [], 0
    for i in range(0, len(sections), 16):
        end = at + 8 * int(sections[i + 8 : i + 16], 16)
        out.append((sections[i : i + 8], [paragraphs[k : k + 8] for k in range(at, end, 8)]))
        at = end
    return out


def changed_paragraphs(one: str, other: str) -> list[tuple[int, int, int, int]]:
    """Edits that lead from ``one`` to ``other``, as paragraphs ``(start, end)`` in the first and ``(start, end)`` in the second.

    An empty range means that paragraphs were only added or only deleted. Equal
    roots have no edits; otherwise sections are lined up in order, and only
    those that differ are compared paragraph by paragraph.
    """
    if one.partition(":")[0] == other.partition(":")[0]:
        return []
    old, new = _tree(one), _tree(other)
    old_at, new_at = (np.cumsum([0, *(len(own) for _, own in tree)]).tolist() for tree in (old, new))
    edits = []
    for kind, a, b, c, d in SequenceMatcher(None, [s for s, _ in old], [s for s, _ in new], autojunk=False).get_opcodes():
        if kind == "equal":
            continue
        before, after = ([p for _, own in tree for p in own] for tree in (old[a:b], new[c:d]))
        for kind, i, k, m, n in SequenceMatcher(None, before, after, autojunk=False).get_opcodes():
            if kind != "equal":
                edits.append((old_at[a] + i, old_at[a] + k, new_at[c] + m, new_at[c] + n))
    return edits


_COLUMNS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _COLUMNS.split(", ")]
    waiting: tuple | None = None  # the last document seen, which needs the next one
    for batch in slices(batches):
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("part", "ahead", "doc_id", "text"))))
        rows = [waiting, *rows] if waiting else rows
        waiting = rows[-1]
        pairs = [(x, y) for x, y in zip(rows, rows[1:]) if not x[1] and x[0] == y[0]]
        for at in range(0, len(pairs), 500):
            some = pairs[at : at + 500]
            own, after = [x[3] for x, _ in some], [y[3] for _, y in some]
            edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(own, after)]
            # All but the last next text are the following row's own text.
            prints = list(fingerprints(pa.array([*own, after[-1]], pa.large_string())))
            follows = [b[0] is a[1] for a, b in zip(some, some[1:])]
            after_prints = [
                prints[i + 1] if i == len(some) - 1 or follows[i] else next(fingerprints(pa.array([after[i]], pa.large_string())))
                for i in range(len(some))
            ]
            new = list(fingerprints(pa.array(edited, pa.large_string())))
            columns = [
                pa.array([x[2] for x, _ in some], pa.int64()),
                pa.array([len(x) for x in own], pa.int64()),
                [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                prints[:-1],
                new,
                [likeness(x, y) for x, y in zip(prints, new)],
                [likeness(x, y) for x, y in zip(prints, after_prints)],
            ]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents, of edited versions, and how alike they are.

    In the edited version the second half of a text is replaced by the
    beginning, of equal length, of the next document by ``doc_id``; after the
    last comes the first. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text is empty; null ids
    come first and equal ids are in text order. An empty table gives an empty one. Other columns are not read.

    The texts are shuffled once, into ranges of ids. The first document of each
    range is copied to the range before, which ends with it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("place"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    steps = F.percentile_approx("place", [i / parts for i in range(parts)], 100 * parts)
    lowest, inner = rows.agg(F.min("place"), steps).first()
    starts = np.unique(np.array([lowest or 0, *(inner or [])], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(place: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, place.to_numpy(), "right") - 1
        before = np.where(starts[own] == place.to_numpy(), (own - 1) % len(starts), -1)
        return pd.Series([[a] if b < 0 else [a, b] for a, b in zip(own.tolist(), before.tolist())])

    dealt = rows.select("doc_id", "place", "text", F.posexplode(ranges("place")).alias("ahead", "part"))
    ordered = dealt.repartitionById(len(starts), "part").sortWithinPartitions("part", "ahead", "place", "text")
    return ordered.select("part", (F.col("ahead") == 1).alias("ahead"), "doc_id", "text").mapInArrow(_compare, _COLUMNS)
