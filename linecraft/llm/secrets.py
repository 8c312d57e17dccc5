"""Find credentials in texts by patterns and by compression novelty.

Known shapes (assignments, access keys, long hexadecimal runs) are matched by
pattern. Beyond them, each long string after a sensitive word on its line is
compressed with zstandard, primed with the text around it and with common
identifiers. A string that costs nearly as many bytes as a random one of the same
length and characters repeats nothing nearby and resembles no name, so it is
reported as well. Strings without digits must also look unlike the words around.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.hashing import blocks, slices, text_bytes

#: Kinds of spans; the first three are matched by pattern.
KINDS = ["assign", "access", "hex", "novel"]

#: Share of the marginal bytes of a random string from which a string counts as incompressible.
NOVELTY = 0.8
#: Share of its three-letter pieces that a string without digits may have in common with the text around it.
FAMILIAR = 0.25
#: Characters on each side that prime the compressor.
AROUND = 512

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(r"(?i:key|secret|token|passw|pwd|auth|credential|private|bearer|signature|session)", re.ASCII)
# What follows the first line of a private key, up to its last line or the end of the text.
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(.*?)(-----END|\Z)", re.DOTALL)

# Words and values that configuration files and code often hold.
_IDENTIFIERS = (
    "access_key access_token address algorithm application authorization base64 boolean bucket certificate class client_id "
    "client_secret commit config connection content-type cookie credentials database default description document "
    "environment example false function github google header host http https identifier import index integer "
    "localhost message number object option parameter password path placeholder port private_key public_key "
    "redirect_uri refresh_token region request response return secret_key server session_id signature source "
    "string timestamp token_type true undefined user_agent username value version 0123456789 abcdefghijklmnopqrstuvwxyz "
)


def _table(pattern: str) -> np.ndarray:
    return np.array([bool(re.match(pattern, chr(i))) and i < 128 for i in range(256)])


_HEX_BYTE, _STRING_BYTE = _table("[0-9a-f]"), _table("[A-Za-z0-9+/_=-]")


def _longest_runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of true bytes; a run ends where its text ends."""
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(inside))]
    before[cuts] = after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` adds as much to what surrounds it as a random string would."""
    string, around = text[start:end], text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND]
    if not any(map(str.isdigit, string)):
        known, own = _IDENTIFIERS + around.lower(), string.lower()
        if sum(own[i : i + 3] in known for i in range(len(own) - 2)) > FAMILIAR * (len(own) - 2):
            return False
    primed = zstandard.ZstdCompressionDict((_IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)
    drawn = "".join(random.Random(len(string)).choices(sorted(set(string)), k=len(string)))
    own, other, nothing = (len(press.compress(s.encode())) for s in (string, drawn, ""))
    return own - nothing >= NOVELTY * (other - nothing)


def _novel_strings(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Incompressible strings in a sensitive context that don't touch a span of ``taken``, in one pass over the text."""
    words = (m.end() for m in _SENSITIVE.finditer(text))
    word, said = next(words, None), -1
    if word is None:
        return
    keys = (m for m in _KEY_BLOCK.finditer(text)) if "PRIVATE KEY" in text else iter(())
    key, spans = next(keys, None), iter(sorted(taken))
    span, reach, line, seen = next(spans, None), 0, 0, 0
    for m in _STRING.finditer(text):
        start, end = m.span()
        while span and span[0] < end:
            reach, span = max(reach, span[1]), next(spans, None)
        while word is not None and word <= start:
            said, word = word, next(words, None)
        while key and key.end(1) <= start:
            key = next(keys, None)
        line, seen = max(line, text.rfind("\n", seen, start) + 1), start
        in_key = key is not None and key.start(1) < end
        # A string without letters is a number, such as that of an order or a card.
        if reach > start or sum(map(str.isalpha, m[0])) < 2 or not (in_key or said >= line) or not is_novel(text, start, end):
            continue
        if in_key and key[2]:
            # A complete key is one span, with its short last line.
            body = key[1]
            start, end = key.end(1) - len(body.lstrip()), key.start(1) + len(body.rstrip())
            reach = end
        yield start, end


def find_secrets(text: str, long_hex: bool = True, long_strings: bool = True) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and kind. The flags say whether such runs may occur."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if long_hex:
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if long_strings:
        found += [("novel", a, b) for a, b in _novel_strings(text, [(a, b) for _, a, b in found])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets_in(texts: pa.Array) -> Iterator[list[tuple[str, int, int]]]:
    """Spans of each text. Texts without long runs skip the patterns that need one."""
    for a, b in blocks(texts):
        part = texts[a:b]
        content, bounds = text_bytes(part)
        flags = []
        for table, least in ((_HEX_BYTE, 24), (_STRING_BYTE, 16)):
            start, end = _longest_runs(table[content], bounds)
            start = start[end - start >= least]
            has = np.zeros(b - a, bool)
            has[np.searchsorted(bounds, start, "right") - 1] = True
            flags.append(has)
        for i, text in enumerate(part.to_pylist()):
            yield find_secrets(text or "", bool(flags[0][i]), bool(flags[1][i]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in secrets_in(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of each row of ``docs``: ``doc_id, spans`` (an array of ``kind, start, end``).

    Offsets count characters, the end exclusive. Null and empty texts have no
    spans, and an empty table gives an empty one. The time grows with the length of a text, however many strings it holds.
    Null and repeated ids stay; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(_scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """``text`` with each span, or group of spans that overlap, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; all rows and columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            place = batch.schema.get_field_index("text")
            texts = batch.column(place).to_pylist()
            found = secrets_in(batch.column(place))
            clean = [t if not spans else redact(t, spans) for t, spans in zip(texts, found)]
            yield batch.set_column(place, "text", pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)
