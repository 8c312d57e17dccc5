"""Toxic documents by a lexicon that tolerates misspellings and reads the context.

The lexicon is learned: words and word beginnings that occur in toxic documents
far more often than chance allows. Its trie is intersected with a Levenshtein
automaton of one edit and turned into one table of states, so each word of a text
is looked up character by character, whole batches at a time. Hits inside
quotation marks, and hits with other hits close by, count as separate features;
a logistic model over the features gives the score.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linecraft.llm.hashing import blocks, slices
from linecraft.llm.labelled import labelled_sample
from linecraft.llm.near_duplicates import shingle_sets, smallest_hashes

#: Labelled documents used to learn the lexicon and the weights, at most about.
SAMPLE_ROWS = 8_000
#: Shortest and longest learned word beginning, and shortest word or beginning in which one edit is tolerated. Whole words have any length.
SHORTEST_STEM, LONGEST_STEM, SHORTEST_FUZZY = 4, 24, 5
#: Evidence that a term needs: chance gives as much to one term in e to this power.
LEAST_EVIDENCE = 12
#: Characters on each side of a hit that make its context.
CONTEXT = 60

#: Ends a term that must be a whole word; a term without it matches any word that begins with it.
END = "\n"

# Marks that open a quotation, and those that close it.
_QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‹": "›", "›": "‹", "‘": "’"}
_QUOTE_OR_END = re.compile("[\"“”„«»‹›‘’\n]")
_FEATURES = ["plain", "misspelt", "quoted", "clustered"]
#: Weights before any evidence: a quoted term says less than one that isn't.
_PRIOR = np.array([-3.0, 3.0, 2.0, 0.5, 1.0])
_DEAD, _EXACT, _EDITED = 0, 1, 2
# Among the spots of a state: a term was found with an edit, but one without may still follow.
_FOUND = (-1, 1)


def _word_table() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x10000)), bool, 0x10000)


def _sign_table() -> np.ndarray:
    return np.fromiter((not (chr(i).isalnum() or chr(i).isspace()) for i in range(0x10000)), bool, 0x10000)


@dataclass
class Lexicon:
    """A table of states that accepts lexicon terms with up to one edit.

    ``harmless`` are words that are an edit away from a term but mean something else.
    """

    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: _PRIOR.copy())
    harmless: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        letters = sorted({c for t in self.terms for c in t} - {END})
        self.classes = np.full(0x10000, len(letters) + 1, np.int32)
        self.classes[[ord(c) for c in letters if ord(c) < 0x10000]] = [i + 1 for i, c in enumerate(letters) if ord(c) < 0x10000]
        self.is_word, self.is_sign = _word_table(), _sign_table()
        self.classes[~self.is_word] = 0
        trie: list[dict[str, int]] = [{}]
        final, fuzzy = set(), set()
        for term in self.terms:
            path = [0]
            for c in term:
                path.append(trie[path[-1]].setdefault(c, len(trie)))
                if path[-1] == len(trie):
                    trie.append({})
            final.add(path[-1])
            if len(term.rstrip(END)) >= SHORTEST_FUZZY:
                fuzzy.update(path)

        def close(spots: set[tuple[int, int]]) -> frozenset:
            """Add the spots that a missing character leads to."""
            spots = spots | {(n, 1) for at, edits in spots if not edits for c, n in trie[at].items() if c != END and n in fuzzy}
            return frozenset(s for s in spots if not (s[1] and (s[0], 0) in spots))

        def step(spots: frozenset, c: str) -> frozenset | int:
            out = set()
            for at, edits in spots - {_FOUND}:
                nearby = trie[at]
                if c in nearby:
                    out.add((nearby[c], edits))
                if not edits and c != END:
                    out.update((n, 1) for x, n in nearby.items() if x != END and n in fuzzy)  # another character
                    if at in fuzzy:
                        out.add((at, 1))  # an added character
            if c != END:
                out = close(out)
            reached = {edits for at, edits in out if at in final and (not edits or at in fuzzy)}
            if 0 in reached:
                return _EXACT
            if reached or _FOUND in spots:
                return _EDITED if c == END or all(edits for _, edits in out) else frozenset(out | {_FOUND})
            return frozenset(out) if out and c != END else _DEAD

        start = close({(0, 0)})
        known, rows, queue = {start: 3}, {}, [start]
        for spots in queue:
            row = []
            for c in [END, *letters, ""]:
                to = step(spots, c)
                if not isinstance(to, int):
                    if to not in known:
                        known[to] = len(known) + 3
                        queue.append(to)
                    to = known[to]
                row.append(to)
            rows[known[spots]] = row
        width = len(letters) + 2
        self.table = np.array([[_DEAD] * width, [_EXACT] * width, [_EDITED] * width, *(rows[i] for i in sorted(rows))], np.int32)

    def hits(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word that matches, and whether it needed an edit. A sign between letters can be part of a word."""
        inside = self.is_word[characters]
        start = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        classes = np.append(self.classes[characters], 0)
        at, state, word = start, np.full(len(start), 3, np.int32), np.arange(len(start))
        found, end = np.zeros(len(start), np.int8), start.copy()
        sign = np.append(self.is_sign[characters[:-1]] & inside[1:], [False, False])
        while len(at):
            before, state = state, self.table[state, classes[at]]
            within = (state == _DEAD) & sign[at]
            state[within] = self.table[before[within], -1]
            done = (state == _EXACT) | (state == _EDITED)
            found[word[done]], end[word[done]] = state[done], at[done]
            going = state > _EDITED
            at, state, word = at[going] + 1, state[going], word[going]
        start, end, edited = start[found > 0], end[found > 0], found[found > 0] == _EDITED
        outside = np.append(np.flatnonzero(~inside), len(inside))
        return start, outside[np.searchsorted(outside, end)], edited

    def misspelt(self, text: str) -> set[str]:
        """Words of a text in lower case that match with an edit."""
        start, end, edited = self.hits(_characters(text))
        return {text[a:b] for a, b in zip(start[edited], end[edited])}

    def features(self, texts: pa.Array) -> np.ndarray:
        """Counts of hits per text, one column for each of plain, misspelt, quoted and clustered."""
        out = np.zeros((len(texts), len(_FEATURES)))
        if not self.terms:
            return out
        texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
        for a, b in blocks(texts):
            part = texts[a:b]
            joined = "\n".join(part.to_pylist())
            characters = _characters(joined)
            ends = np.cumsum(pc.utf8_length(part).to_numpy(zero_copy_only=False) + 1)
            start, end, edited = self.hits(characters)
            kept = np.fromiter((not e or joined[i:j] not in self.harmless for i, j, e in zip(start, end, edited)), bool, len(start))
            start, edited = start[kept], edited[kept]
            text = np.searchsorted(ends, start, "right")
            before = np.append(-CONTEXT - 1, start[:-1])
            near = (start - before <= CONTEXT) & (text == np.append(-1, text[:-1]))
            near |= np.append(near[1:], False)
            quoted = _in_quotes(joined, start)
            for column, chosen in enumerate((~edited & ~quoted, edited & ~quoted, quoted, near & ~quoted)):
                out[a:b, column] += np.bincount(text[chosen], minlength=b - a)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return _logistic(np.log1p(self.features(texts)), self.weights)


def _characters(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF)


def _in_quotes(text: str, places: np.ndarray) -> np.ndarray:
    """Whether each place is in a quotation that opens and closes on its line."""
    depth = np.zeros(len(text) + 1, np.int32)
    opened: dict[str, int] = {}
    for m in _QUOTE_OR_END.finditer(text) if len(places) else ():
        mark, at = m[0], m.start()
        after_letter, before_letter = text[at - 1 : at].isalnum(), text[at + 1 : at + 2].isalnum()
        opening = next((o for o in opened if mark in _QUOTES[o]), None)
        if mark == "\n":
            opened.clear()
        elif opening and not (mark == "’" and after_letter and before_letter):  # not an apostrophe
            depth[opened.pop(opening)] += 1
            depth[at] -= 1
        elif mark in _QUOTES and not (mark == '"' and after_letter):  # not a sign for inches
            opened.setdefault(mark, at)
    return np.cumsum(depth)[places] > 0


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression towards the weights that hold without evidence."""
    design, weights = np.column_stack([np.ones(len(features)), features]), _PRIOR.copy()
    for _ in range(50):
        p = _logistic(features, weights)
        slope = design.T @ (p - labels) + (weights - _PRIOR)
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return weights


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct whole words of each text, and their beginnings."""
    for batch in slices(batches):
        found = []
        for text in pc.utf8_lower(batch.column("text")).to_pylist():
            words = set(re.findall(r"[^\W_]+", text))
            stems = {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}
            found.append(sorted(stems.union(w + END for w in words)))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.string()))], ["label", "terms"])


def _evidence(candidates):
    """Of each toxic text: its candidate terms, and hashes that it shares with near copies only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = [smallest_hashes(s, 16).tolist() if len(s) else [] for s in shingle_sets(batch.column("text"), 3)]
            for found in _beginnings(iter([batch])):
                terms = [[t for t in row if t in candidates.value] for row in found.column("terms").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int64()))], ["terms", "marks"])

    return run


def learn_terms(sample: DataFrame) -> list[str]:
    """Lexicon terms from labelled documents (``text``, ``label``).

    A term's evidence is the number of toxic documents that hold it, with near
    copies of one document counted once, so that the other words of a document
    that was copied often don't look toxic. Every term with enough evidence is
    kept; the size of the sample bounds how many there are.
    """
    counts = sample.agg(F.count("*"), F.sum("label")).first()
    if not counts[0] or not counts[1] or counts[1] == counts[0]:
        return []
    least = LEAST_EVIDENCE / -math.log(counts[1] / counts[0])
    terms = (
        sample.select("label", "text")
        .mapInArrow(_beginnings, "label int, terms array<string>")
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
    )
    pure = terms.where((F.col("toxic") >= 0.9 * F.col("total")) & (F.col("toxic") >= least))
    found = {r["term"]: (r["toxic"], r["total"]) for r in pure.collect()}
    shared = sample.sparkSession.sparkContext.broadcast(frozenset(found))
    seen: dict[str, set[int]] = defaultdict(set)
    evidence: Counter[str] = Counter()
    toxic = sample.where("label = 1").select("label", "text")
    for row in toxic.mapInArrow(_evidence(shared), "terms array<string>, marks array<bigint>").toLocalIterator():
        for term in row["terms"]:
            evidence[term] += seen[term].isdisjoint(row["marks"])
            seen[term].update(row["marks"])
    found = {t: n for t, n in found.items() if evidence[t] >= least}
    chosen, forms = [], sorted(found)
    for i, term in enumerate(forms):
        if not any(term[:n] in found for n in range(SHORTEST_STEM, len(term))):
            # The longest form that holds for the same documents and leaves out no other form: a whole word if all agree.
            longer = list(itertools.takewhile(lambda t: t.startswith(term), itertools.islice(forms, i, None)))
            whole = [t for t in longer if found[t] == found[term] and all(o.startswith(t) or t.startswith(o) for o in longer)]
            chosen.append(max(whole, key=len))
    return sorted(chosen)


def _with_features(lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = lexicon.value.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(counts.tolist(), pa.list_(pa.float64()))], ["label", "counts"])

    return run


def _misspelt(lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [sorted(lexicon.value.misspelt(t)) for t in pc.utf8_lower(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.list_(pa.string()))], ["label", "words"])

    return run


def harmless_words(sample: DataFrame, lexicon: Lexicon) -> dict[str, int]:
    """Words an edit away from a term that aren't bound to toxic documents, with the number of other documents that hold them."""
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)
    words = sample.select("label", "text").mapInArrow(_misspelt(shared), "label int, words array<string>")
    counts = words.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
    return {r["word"]: r["total"] - r["toxic"] for r in counts.where("toxic < 0.9 * total").collect()}


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon and its weights from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``rows`` labelled documents are used. Without both toxic and
    other labels the lexicon is empty, and then no text is called toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    lexicon = Lexicon(learn_terms(sample))
    if lexicon.terms:
        harmless = harmless_words(sample, lexicon)
        # A document must not vouch for its own words, or the weights would trust misspelt hits too much.
        lexicon.harmless = frozenset(w for w, n in harmless.items() if n > 1)
        shared = sample.sparkSession.sparkContext.broadcast(lexicon)
        known = sample.select("label", "text").mapInArrow(_with_features(shared), "label int, counts array<double>").collect()
        lexicon.weights = _fit_weights(np.log1p([r["counts"] for r in known]), np.array([r["label"] for r in known]))
        lexicon.harmless = frozenset(harmless)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a column ``toxicity``, the probability that ``text`` is toxic.

    All columns and rows stay; one named ``toxicity`` is replaced. Null and
    empty texts have the score of a text without hits. Texts are read in full,
    however long; an empty table gives an empty one.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("toxicity", pa.array(shared.value.scores(batch.column("text")), pa.float64()))

    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])
    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.scores(batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
