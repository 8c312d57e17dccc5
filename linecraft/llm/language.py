"""Languages of texts by prediction by partial matching.

For each language a tree of contexts counts which byte follows the last
:data:`ORDER` bytes, the last three, and so on. A byte costs minus the binary
logarithm of its probability after the longest context that the tree knows; a
byte that was never seen there first costs an escape to the next shorter one
(escapes are as likely as the share of different bytes among the counts). The sum is the exact
length of the text in a code made for that language, under statistics that stay
as they were learned. The language with the shortest code wins.

Texts are read in lower case, with ASCII digits and signs as spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from linecraft.llm.hashing import blocks, slices, text_bytes
from linecraft.operators.joins import materialize

#: Bytes in the longest context.
ORDER = 4
#: Costs (one per known string of bytes and language) that tasks hold at a time; a larger model is applied part by part.
MAX_COSTS = 32_000_000
#: What is predicted for a text without letters.
UNDETERMINED = "und"
#: Bits of a byte that no language has shown.
_UNSEEN_BITS = 8.0
# A table of 2 to this power slots leads to the strings of a model.
_SLOT_BITS = 19
#: Different strings that a task counts before it adds them up.
_PENDING = 4_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a block of texts with the :data:`ORDER` bytes before it, and the number of its text.

    The byte itself is in the highest place and then the nearest ones, so a
    shift by a byte leaves out the farthest one. Spaces precede a text.
    """
    spaces, nothing = (pa.scalar(s, pa.large_string()) for s in (" " * ORDER, ""))
    padded = pc.binary_join_element_wise(spaces, pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), nothing)
    content, bounds = text_bytes(padded)
    content = _PLAIN[content].astype(np.int64)
    n = max(0, len(content) - ORDER)
    found = np.zeros(n, np.int64)
    for back in range(ORDER + 1):
        found |= content[ORDER - back : ORDER - back + n] << (8 * (ORDER - back))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[ORDER:]
    own = np.ones(len(content), bool)
    for ahead in range(ORDER):
        own[bounds[:-1] + ahead] = False
    own = own[ORDER:]
    return found[own], text[own]


def _added(pending: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    strings, which = np.unique(np.concatenate([s for s, _ in pending]), return_inverse=True)
    return strings, np.bincount(which, np.concatenate([n for _, n in pending]), len(strings)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of each language with their counts, added up over a task."""
    languages: dict[str, int] = {}
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in slices(batches):
        own = np.array([languages.setdefault(name, len(languages)) for name in batch.column("lang").to_pylist()], np.int64)
        for a, b in blocks(batch.column("text")):
            strings, text = _strings(batch.column("text")[a:b])
            # The language fits above the bytes of a string.
            pending.append(np.unique(strings | own[a:b][text] << (8 * ORDER + 8), return_counts=True))
            if sum(len(s) for s, _ in pending) > _PENDING:
                pending = [_added(pending)]
    if pending:
        strings, counts = _added(pending)
        names = pa.array(list(languages), pa.string())
        for at in range(0, len(strings), 100_000):
            part = strings[at : at + 100_000]
            columns = [names.take(pa.array(part >> (8 * ORDER + 8))), pa.array(part & ((1 << (8 * ORDER + 8)) - 1)), pa.array(counts[at : at + 100_000])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "string", "n"])


@dataclass
class _Contexts:
    """Bits of all known strings of one length, and of escapes from their contexts, by language."""

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    slots: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each wanted string is, and whether it is known. Slots find most; strings that share one are searched for."""
        at = self.slots[_slot(wanted)]
        other = np.flatnonzero(self.strings[at] != wanted)
        at[other] = np.searchsorted(self.strings, wanted[other])
        at = np.minimum(at, len(self.strings) - 1)
        return at, self.strings[at] == wanted


def _slot(strings: np.ndarray) -> np.ndarray:
    return (strings.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _level(order: int, strings: np.ndarray, counts: np.ndarray, shorter: _Contexts | None) -> _Contexts:
    contexts, which = np.unique(strings & ((1 << 8 * order) - 1), return_inverse=True)
    total, different = (np.zeros((len(contexts), counts.shape[1])) for _ in range(2))
    np.add.at(total, which, counts)
    np.add.at(different, which, counts > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        # A context that a language doesn't have costs nothing to leave.
        escapes = np.where(total > 0, np.log2((total + different) / different), 0)
        bits = np.log2((total + different)[which] / counts)
    unseen = _UNSEEN_BITS if shorter is None else shorter.bits[np.searchsorted(shorter.strings, strings >> 8)]
    bits = np.where(counts > 0, bits, escapes[which] + unseen)
    slots = np.zeros(1 << _SLOT_BITS, np.int64)
    slots[_slot(strings)] = np.arange(len(strings))
    return _Contexts(strings, bits.astype(np.float32), contexts, escapes.astype(np.float32), slots)


def _trees(strings: np.ndarray, language: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, ...], languages: int) -> list[_Contexts]:
    """Context trees of all languages, from the longest contexts to none. ``short`` has all strings of two bytes."""

    def table(strings: np.ndarray, language: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        different, which = np.unique(strings, return_inverse=True)
        out = np.zeros((len(different), languages))
        np.add.at(out, (which, language), counts)
        return different, out

    levels: list[_Contexts] = []
    for order in range(ORDER + 1):
        source = short if order < 2 else (strings, language, counts)
        drop = 8 * ((1 if order < 2 else ORDER) - order)
        levels.insert(0, _level(order, *table(source[0] >> drop, *source[1:]), levels[0] if levels else None))
    return levels


def _bits(levels: list[_Contexts], strings: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Code length of each of ``n`` texts in each language."""
    out = np.zeros((n, levels[0].bits.shape[1]))

    def add(costs: np.ndarray, at: np.ndarray, text: np.ndarray) -> None:
        for i in range(out.shape[1]):
            out[:, i] += np.bincount(text, costs[at, i], n)

    for order, level in zip(range(ORDER, -1, -1), levels):
        at, seen = level.find(strings)
        add(level.bits, at[seen], text[seen])
        strings, text = strings[~seen], text[~seen]
        wanted = strings & ((1 << 8 * order) - 1)
        at = np.minimum(np.searchsorted(level.contexts, wanted), len(level.contexts) - 1)
        seen = level.contexts[at] == wanted
        add(level.escapes, at[seen], text[seen])
        strings = strings >> 8
    return out + _UNSEEN_BITS * np.bincount(text, minlength=n)[:, None]


@dataclass
class LanguageModel:
    """What was counted: ``lang, string, n`` in ``counts``, and the strings of two bytes in ``short``."""

    languages: list[str]
    counts: DataFrame
    short: tuple[np.ndarray, ...]
    parts: int

    def part(self, i: int) -> list[_Contexts]:
        """The context trees for positions whose last two bytes fall in part ``i``; these have all longer contexts in common."""
        pair = F.shiftright("string", 8 * (ORDER - 2)).bitwiseAND(F.lit(0xFFFF))
        rows = self.counts.where(pair % self.parts == i) if self.parts > 1 else self.counts
        return _trees(*_columns(rows, self.languages), self.short, len(self.languages))


def _columns(counts: DataFrame, languages: list[str]) -> tuple[np.ndarray, ...]:
    found = counts.select("lang", "string", "n").toArrow()
    own = pc.index_in(found["lang"], pa.array(languages, pa.string()))
    return found["string"].to_numpy(), own.to_numpy().astype(np.int64), found["n"].to_numpy()


def fit(docs: DataFrame, max_costs: int = MAX_COSTS) -> LanguageModel:
    """Learn from all rows of ``docs`` (``text``, ``lang``) that have both.

    Every text is counted in full. What the counts take in memory is bounded by
    ``max_costs``: beyond it :func:`identify` applies the model in several passes,
    with the same result. Without usable rows the model knows no language.
    """
    known = docs.select(F.col("lang").cast("string").alias("lang"), "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(_count, "lang string, string bigint, n bigint").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "contexts")
    languages = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(languages)
    pairs = counts.groupBy("lang", F.shiftright("string", 8 * (ORDER - 1)).alias("string")).agg(F.sum("n").alias("n"))
    parts = max(1, -(-sum(languages.values()) * len(languages) // max_costs))
    return LanguageModel(names, counts, _columns(pairs, names), parts)


def _pass(levels, languages: list[str], held: str, part: int, parts: int):
    """Add the code lengths of one part to the column ``held``; the last part decides instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            bits = np.zeros((len(texts), len(languages)))
            for a, b in blocks(texts):
                strings, text = _strings(texts[a:b])
                if parts > 1:
                    own = (strings >> 8 * (ORDER - 2) & 0xFFFF) % parts == part
                    strings, text = strings[own], text[own]
                bits[a:b] = _bits(levels.value, strings, text, b - a)
            if part:
                bits += np.array(batch.column(held).to_pylist()).reshape(bits.shape)
                batch = batch.drop_columns([held])
            if part < parts - 1:
                yield batch.append_column(held, pa.array(bits.tolist(), pa.list_(pa.float64())))
                continue
            known = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            best = pa.array(languages, pa.string()).take(pa.array(bits.argmin(axis=1)))
            score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            batch = batch.append_column("lang_pred", pc.if_else(known, best, UNDETERMINED))
            yield batch.append_column("lang_score", pc.if_else(known, pa.array(score), 0.0))

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score``, judged by the whole ``text``.

    ``lang_score`` is the probability of the language among those of the model.
    Null texts, texts without a letter and all texts if the model knows no
    language are :data:`UNDETERMINED`, with a score of 0. All rows and other columns
    stay; columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("lang_score", F.lit(0.0))
    fields, held = list(docs.schema.fields), "_bits"
    while held in docs.columns:
        held += "_"
    for i in range(model.parts):
        levels = docs.sparkSession.sparkContext.broadcast(model.part(i))
        last = i == model.parts - 1
        new = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
        schema = StructType(fields + (new if last else [StructField(held, ArrayType(DoubleType()))]))
        docs = docs.mapInArrow(_pass(levels, model.languages, held, i, model.parts), schema)
        if not last:
            # Written in between, so that tasks hold one part at a time.
            docs = materialize(docs, "code-lengths")
    return docs
