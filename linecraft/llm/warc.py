"""Derive metadata and plain-text conversion records from archived web responses.

Each response gives a ``conversion`` record with the page's text and a
``metadata`` record with its title, link count, HTTP headers and digest. Both
name the response in ``WARC-Refers-To``, and the metadata names the conversion.
Records are written as web archives usually are: each record compressed by itself,
so that readers can start at any of them.
"""

from __future__ import annotations

import gzip
import html as markup
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from linecraft.sinks.outputs import inside, located

#: What closes a record in a WARC file.
RECORD_END = "\r\n\r\n"


def record_id(*parts: Column | str) -> Column:
    """A name-based URN for a record, the same at each run."""
    digest = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"), F.lit(">"))


def responses(pages: DataFrame) -> DataFrame:
    """Stored pages (``page_id, url, html``) as response records without dates."""
    return pages.select(
        record_id("page_id", "url").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"),
        F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"),
        F.col("html").alias("body"),
        F.col("page_id").alias("source_id"),
    )


# A tag that starts a line of its own, and any tag. Neither reaches past the next "<", so unclosed ones cost nothing.
_TAG = re.compile(r"<(?:(/?)([a-z][a-z0-9]*)\b[^<>]*|[^<>]*)>", re.IGNORECASE)
_OWN_LINE = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "ul", "ol", "table", "section", "article", "nav", "body", "html", "br"}
_UNREAD = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "head")}
_TITLE, _TITLE_END = re.compile(r"<title\b[^<>]*>", re.IGNORECASE), re.compile("</title", re.IGNORECASE)
_LINK = re.compile(r"<a\s[^<>]*href", re.IGNORECASE)
_SPACE = " \t\n\v\f\r"


def _decoded(text: str) -> str:
    """``text`` with all character references replaced in one pass; no-break spaces become plain ones."""
    return markup.unescape(text).replace("\xa0", " ")


def page_text(html: str) -> str:
    """Readable text of a page: no scripts, styles, comments or tags; a line for each block.

    The page is read once from start to end, whatever tags are left open.
    """
    out, at, ends = [], 0, dict.fromkeys([*_UNREAD, "!"], 0)

    def end_of(kind: str, start: int) -> int:
        """Where the comment or element that begins at ``start`` ends, or -1. What is missing once is missing for good."""
        if ends[kind] >= 0:
            found = html.find("-->", start) + 3 if kind == "!" else getattr(_UNREAD[kind].search(html, start), "end", int)()
            ends[kind] = found if found > start else -1
        return ends[kind]

    while (start := html.find("<", at)) >= 0:
        out.append(html[at:start])
        if html.startswith("<!--", start) and (end := end_of("!", start + 4)) > 0:
            out.append(" ")
            at = end
            continue
        tag = _TAG.match(html, start)
        if not tag:
            out.append("<")
            at = start + 1
            continue
        name, at = (tag[2] or "").lower(), tag.end()
        if name in _UNREAD and not tag[1] and (end := end_of(name, at)) > 0:
            out.append(" ")
            at = end
        elif name in _OWN_LINE:
            out.append("\n")
    out.append(html[at:])
    lines = (line.strip(_SPACE) for line in _decoded("".join(out)).split("\n"))
    return "\n".join([line for line in lines if line])


def page_title(html: str) -> str:
    """The page's title on one line; empty if it has none."""
    start = _TITLE.search(html)
    end = start and _TITLE_END.search(html, start.end())
    return " ".join(_decoded(html[start.end() : end.start()]).split()) if end else ""


_PARTS = StructType([StructField("text", StringType()), StructField("title", StringType()), StructField("links", IntegerType())])


@F.arrow_udf(_PARTS)
def page_parts(html: pa.Array) -> pa.Array:
    """Text, title and number of links of each page."""
    pages = html.to_pylist()
    columns = [[page_text(p) for p in pages], [page_title(p) for p in pages], [len(_LINK.findall(p)) for p in pages]]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()))], ["text", "title", "links"])


def _digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def derive(responses: DataFrame, created: str) -> DataFrame:
    """Metadata and conversion records of ``responses``, two rows each.

    ``responses`` has ``record_id, target_uri, date, http_headers, body,
    source_id``. Returns ``source_id, type, record_id, refers_to, target_uri,
    source_date, source_digest, content_type, digest, length, block``;
    ``created`` (as 2026-01-31T00:00:00Z) dates the new records. A null body is
    empty; null headers, dates and addresses are left out of the records. Repeated
    responses give repeated records; an empty table gives none. Other columns are not read.
    """
    body = F.coalesce("body", F.lit(""))
    source = responses.select(
        "source_id",
        F.col("record_id").alias("refers_to"),
        F.regexp_replace("target_uri", "[\r\n]", "").alias("target_uri"),
        F.col("date").alias("source_date"),
        "http_headers",
        _digest(body).alias("source_digest"),
        page_parts(body).alias("page"),
        record_id(F.col("record_id"), F.lit("conversion")).alias("conversion_id"),
    )
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("title: "), "page.title"),
        F.concat(F.lit("outlinks: "), F.col("page.links").cast("string")),
        F.concat(F.lit("converted-to: "), "conversion_id"),
        F.concat(F.lit("source-payload-digest: "), "source_digest"),
        F.regexp_replace(F.regexp_replace("http_headers", "[\r\n]+$", ""), "(?m)^", "source-http-header: "),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), record_id("refers_to", F.lit("metadata")).alias("record_id"),
                 F.lit("application/warc-fields").alias("content_type"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.col("conversion_id").alias("record_id"),
                 F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("page.text").alias("block")),
    )
    rows = source.select("source_id", "refers_to", "target_uri", "source_date", "source_digest", F.inline(kinds))
    return rows.select(
        "source_id", "type", "record_id", "refers_to", "target_uri", "source_date", "source_digest", "content_type",
        F.lit(created).alias("created"), _digest(F.col("block")).alias("digest"), F.octet_length("block").cast("bigint").alias("length"), "block",
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record compressed by itself, cut so that a zero byte after each row joins the rows again.

    The text writer ends every row with a separator. A compressed record ends with its length, whose
    highest byte is zero below 16 MiB; a longer one goes on in the next row, up to a zero byte there.
    """
    left = b""
    for batch in batches:
        rows = []
        for record in batch.column("record").to_pylist():
            left += gzip.compress(record.encode(), mtime=0)
            if left[-1] == 0:
                rows.append(left[:-1])
                left = b""
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])
    if left:
        # An empty member is allowed anywhere and ends with a zero byte.
        yield pa.RecordBatch.from_arrays([pa.array([left + gzip.compress(b"", mtime=0)[:-1]], pa.binary())], ["value"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC 1.1 files (``.warc.gz``) in the new folder ``path``, each record a gzip member."""
    headers = [
        ("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Date", "created"), ("WARC-Target-URI", "target_uri"),
        ("WARC-Refers-To", "refers_to"), ("WARC-Refers-To-Target-URI", "target_uri"), ("WARC-Refers-To-Date", "source_date"),
        ("WARC-Block-Digest", "digest"), ("Content-Type", "content_type"), ("Content-Length", "length"),
    ]
    # Null values leave their header out.
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "block", F.lit(RECORD_END))
    members = records.select(record.alias("record")).mapInArrow(_members, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)
    folder, system = located(path)
    for name in [s.getPath().getName() for s in system.listStatus(folder)]:
        if name.endswith(".txt"):
            system.rename(inside(folder, name), inside(folder, f"{name.removesuffix('.txt')}.warc.gz"))
