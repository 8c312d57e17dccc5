"""Classifiers on held-out documents, page filters and web records, on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from linecraft.llm import quality, queries, toxicity, url_filter, warc
from linecraft.llm.components import connected_components
from linecraft.llm.labelled import labelled_sample


def test_lexicon_tolerates_one_edit_in_long_words():
    # Made-up lexicon: two whole words and one word beginning.
    lexicon = toxicity.Lexicon(["worthless\n", "scum\n", "lowei"])
    texts = ["Worthless", "worthles", "w0rthless", "xworthless", "worthlesss", "wortless", "wrthlss", "scums", "scun", "Scum!", "loweischaft", "low", "", None]
    counts = lexicon.features(pa.array(texts))
    assert counts[:, 0].tolist() == [1, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 0, 0]
    assert counts[:, 1].tolist() == [0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0]
    quoted, plain = lexicon.scores(pa.array(['they wrote "you are scum" here', "they wrote you are scum here"]))
    assert quoted < plain


def test_lexicon_reads_signs_beginnings_and_long_quotations():
    # Made-up lexicon: whole words of four and five letters, and a word beginning.
    lexicon = toxicity.Lexicon(["idiot\n", "clown\n", "scum\n", "worthles"], harmless=frozenset(["crown"]))
    texts = ["id!ot", "idi-ot", "idoit idit", "clowm", "crown", "wortheless", "worthlss", "worthlessness", "scun", "a,idiot,b", "id ot", "i!d!ot", "idiot"]
    counts = lexicon.features(pa.array(texts))
    assert counts[:, 1].tolist() == [1, 1, 1, 1, 0, 1, 1, 0, 0, 0, 0, 0, 0]
    assert counts[:, 0].tolist() == [0, 0, 0, 0, 0, 0, 0, 1, 0, 1, 0, 0, 1]
    far = "and so on " * 20
    texts = [f'they wrote "{far} idiot {far}" here', f"“{far} don’t, ‘idiot’ {far}”", f'a 5" screen, idiot, "{far}"', f'"{far}\nidiot"', f'"{far}" idiot "{far}"']
    assert lexicon.features(pa.array(texts))[:, 2].tolist() == [1, 1, 0, 0, 0]


def test_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    for job, label in ((queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")):
        scored = job(spark, tables).join(labels, "doc_id").where("held_out")
        right, called, marked = (scored.where(c).count() for c in (f"predicted = 1 AND {label} = 1", "predicted = 1", f"{label} = 1"))
        # A classifier that calls everything, or nothing, fails one of these.
        assert right >= 0.95 * called > 0 and right >= 0.8 * marked


def test_sample_takes_the_same_label_for_equal_texts(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 else str(i), "x") for i in range(60)], "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    rows = {r.text: (r.doc_id, r.label) for r in labelled_sample(docs.repartition(7), labels, "toxic", 1000).collect()}
    assert rows == {"same": (1, 1)} | {str(i): (i, i % 2) for i in range(0, 60, 3)}


def test_every_term_with_evidence_is_learned(spark):
    # Made-up terms with beginnings of their own: 1,200 of them, one very long and one of two letters.
    terms = [f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}kqrs" for i in range(1200)] + ["9" * 40, "qx"]
    rng = random.Random(6)
    noise = [f"n{rng.randrange(400)}" for _ in range(4000)]
    rows = [(" ".join(rng.sample(terms, 600) + rng.choices(noise, k=40)), 1) for _ in range(48)] + [(" ".join(rng.choices(noise, k=40)), 0) for _ in range(400)]
    lexicon = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert all(any(t == w + toxicity.END or (not t.endswith(toxicity.END) and w.startswith(t)) for t in lexicon) for w in terms)


def test_words_that_begin_alike_are_all_learned(spark):
    # Made-up words: three with a common beginning that occur in the same documents, and one that stands alone.
    rng = random.Random(7)
    noise = [f"n{i}" for i in range(400)]
    words = ["zorblat", "zorblatty", "zorbling", "quexil"]
    toxic = [rng.choices(noise, k=40) + words for _ in range(40)]
    for text in toxic:
        rng.shuffle(text)
    rows = [(" ".join(t), 1) for t in toxic] + [(" ".join(rng.choices(noise, k=40)), 0) for _ in range(400)]
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int")) == ["quexil\n", "zorbl"]


def test_classifiers_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity.drop_toxic(docs, toxicity.fit(docs, labels)).count() == 3
    assert [r.quality_score for r in quality.score(docs, quality.fit(docs, labels)).collect()] == [0.5] * 3


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_tables(x[:3000], y[:3000])
    assert np.mean((model.scores(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, 5), (None, 1)]
    parent = {n: n for e in edges for n in e if n is not None}
    for a, b in edges:
        if a is not None:
            low, high = sorted((parent[a], parent[b]))
            parent = {n: low if p == high else p for n, p in parent.items()}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert all(parent[n] == c for n, c in got.items()) and all(n in got for n, p in parent.items() if n != p)


def test_aliases_inherit_verdicts_and_allow_wins(spark):
    canonical = '<html><link rel="canonical" href="{}"></html>'
    pages = spark.createDataFrame(
        [(1, "https://Bad.net/x?a=1#f", None), (2, "http://mirror.info/x", canonical.format("https://bad.net/x?a=1")),
         (3, "http://other.info", canonical.format("http://mirror.info/x/")), (4, "https://good.bad.net/ok", canonical.format("http://z.info/z")),
         (5, "http://z.info/z", canonical.format("http://bad.net/y")), (6, "https://bad.net/y", ""), (7, None, None), (8, "no-scheme", "x"), (None, "http://bad.net/", None)],
        "page_id bigint, url string, html string")
    rules = [("block", "bad.net", "/"), ("allow", "good.bad.net", "/ok")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert got[1] == ("bad.net", "/x", "bad.net/", "block") and got[2][2:] == (None, "block") and got[3][1:] == ("", None, "block")
    assert got[4][2:] == ("good.bad.net/ok", "allow") and got[5][2:] == (None, "allow") and got[6][3] == "block"
    assert got[7] == ("", "", None, "allow") == got[8] and got[None][3] == "block"


def test_redirects_without_stored_pages_and_relative_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.info/", None), (2, "http://bad.net/b", None), (3, "http://bad.net.info/x/y", '<link rel="canonical" href="../z?a=1&amp;b=2">'),
         (4, "http://c.info/", '<meta http-equiv="refresh" content="0; url=//bad.net/c">canonical'), (5, "http://bad.net/c", None), (6, "http://d.info/", None),
         (7, "http://e.info/", '<base href="http://bad.net/"><link rel="canonical" href="c">'), (8, "http://f.info/", '<link rel="canonical" href="http://[">')],
        "page_id bigint, url string, html string")
    hops = [("http://a.info/", "http://x.info/1"), ("http://x.info/1", "http://x.info/2"), ("http://x.info/2", "http://bad.net/b"),
            ("http://bad.net.info/z?a=1&b=2", "http://bad.net/b"), ("http://d.info/", None)]
    redirects = spark.createDataFrame(hops, "url string, target string")
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(pages, [("block", "bad.net", "/")], redirects).collect()}
    assert got == dict.fromkeys((1, 2, 3, 4, 5, 7), "block") | {6: "allow", 8: "allow"}


def test_only_immediate_refreshes_make_aliases_and_case_does_not_matter(spark):
    heads = ['<META HTTP-EQUIV="Refresh" CONTENT="0; URL=http://bad.net/">', '<LINK REL="CANONICAL" HREF="http://bad.net/">',
             '<meta content="0;url=http://bad.net/" http-equiv=refresh>', "<meta http-equiv='refresh' content='0.0, url=http://bad.net/'>",
             '<meta http-equiv="refresh" content="900; url=http://bad.net/">', '<meta http-equiv="refresh" content="30">',
             '<meta name="description" content="0; url=http://bad.net/ refresh">', "<link rel=canonical" * 20_000]
    pages = spark.createDataFrame([(i, f"http://p{i}.info/", h) for i, h in enumerate(heads)], "page_id bigint, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(pages.unionByName(pages), [("block", "bad.net", "/")]).collect()}
    assert got == {i: "block" if i < 4 else "allow" for i in range(len(heads))}
    assert url_filter.judge_pages(pages.limit(0), [("block", "bad.net", "/")]).count() == 0


def test_web_records_are_linked_and_written(spark, tmp_path):
    page = "<html><head><title>T &amp; x</title></head><body><script>a<b</script><p>One <b>two</b><p>é &lt;3</body></html>"
    pages = spark.createDataFrame([(1, "http://a.org/", page), (2, None, None)], "page_id bigint, url string, html string")
    records = warc.derive(warc.responses(pages), "2026-01-31T00:00:00Z")
    rows = {(r.source_id, r.type): r for r in records.collect()}
    text, about = rows[1, "conversion"], rows[1, "metadata"]
    assert text.block == "One two\né <3" and text.refers_to == about.refers_to and f"converted-to: {text.record_id}" in about.block
    assert len(rows) == 4 and rows[2, "conversion"].block == ""
    warc.write_warc(records.coalesce(1), f"file://{tmp_path}/warc")
    (part,) = [p for p in os.listdir(f"{tmp_path}/warc") if p.startswith("part-")]
    assert part.endswith(".warc.gz")
    with open(f"{tmp_path}/warc/{part}", "rb") as archive:
        found = members(archive.read())
    assert len(found) == 4
    for record in found:
        head, _, rest = record.partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length:] == b"\r\n\r\n"


def members(content):
    """The parts of a gzip file that are compressed by themselves."""
    found = []
    while content:
        reader = zlib.decompressobj(31)
        found.append(reader.decompress(content))
        content = reader.unused_data
    return found


def test_records_of_any_length_are_members_of_their_own():
    # The longest one is above the length whose highest byte is zero.
    texts = ["a", "é" * 9, "b" * (1 << 24), "c", "d" * (1 << 24)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["record"])
    rows = [r for b in warc._members(iter([batch])) for r in b.column("value").to_pylist()]
    assert members(b"".join(r + b"\0" for r in rows)) == [*(t.encode() for t in texts), b""]


def test_page_text_takes_little_time_for_odd_pages():
    pages = [" " * 1_000_000, "a" + "\n " * 500_000, "<p" * 300_000, "<script>" * 100_000, "<!--" * 200_000, "<title>" * 100_000, "<a " * 300_000, "<" * 500_000]
    for page in pages:
        assert len(warc.page_text(page)) <= len(page) and warc.page_title(page) == ""
    assert warc.page_text("a<!-- <p> -->b <SCRIPT>x</p></script >c<br/>d<!-- e <i>f</i>\r\n \t<p class='x'>  g < h") == "a b  c\nd<!-- e f\ng < h"


def test_character_references_are_decoded_once(spark):
    page = "<title>Caf&eacute;&#10;&copy; &amp;lt;</title><body>&copy; &middot; &#233; &#xE9; &amp;copy; a&nbsp;b</body>"
    pages = spark.createDataFrame([(1, "http://a.org/", page)], "page_id bigint, url string, html string")
    blocks = {r.type: r.block for r in warc.derive(warc.responses(pages), "2026-01-31T00:00:00Z").collect()}
    assert blocks["conversion"].endswith("© · é é &copy; a b")
    assert blocks["metadata"].startswith("title: Café © &lt;\r\n")


def test_pipeline_keeps_columns_and_packs(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).withColumn("toxicity", F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd)
        assert docs.columns == before.columns
    assert 0 < docs.count() < 1000
