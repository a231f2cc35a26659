"""Near-duplicates, fingerprints and page text against plain versions on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from repotrend.llm import components, html_text, simhash, similarity_digest
from repotrend.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", " \n", "One", "a b c", "a b\tc  D e f", "É é X y z " * 9]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_close_pairs_equal_a_full_comparison(spark):
    rng = random.Random(6)
    values = {0, (1 << 64) - 1, 1 << 63} | {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        values |= {value ^ sum(1 << bit for bit in rng.sample(range(64), flips)) for flips in (1, 3, 4, 5)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "simhash long"), 4).collect()
    exact = {(a, b) for k, a in enumerate(signed) for b in signed[k + 1 :] if bin((a ^ b) & (1 << 64) - 1).count("1") <= 4}
    assert {tuple(sorted(row)) for row in found} == {tuple(sorted(pair)) for pair in exact}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=400)) for _ in range(4)]
    rows = [(9, texts[0]), (4, texts[0]), (4, texts[0]), (6, texts[0] + " end"), (7, texts[1]), (None, texts[2]), (None, texts[3]),
            (1, None), (2, ""), (3, " ")]
    docs = spark.createDataFrame([(doc, text, "x") for doc, text in rows], "doc_id long, text string, kept_id string")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(9, 4), (4, 4), (6, 4), (7, 7), (None, None), (1, 1), (2, 1), (3, 1)}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_kept_documents_are_not_broadcast(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('one two three four ', id) as text")
    assert "Broadcast" not in _plan(simhash.without_near_duplicates(docs))


def test_tables_of_fingerprints_and_nodes_are_not_broadcast(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('one two three four ', id) as text")
    links = spark.range(50).selectExpr("id + 1 as high", "id as low")
    values = spark.range(50).selectExpr("id as simhash")
    for made in (simhash.near_duplicates(docs), simhash.close_pairs(values), components._larger_step(links), components._smaller_step(links)):
        assert "Join" in _plan(made) and "Broadcast" not in _plan(made)


def test_digests_show_partial_likeness():
    rng = random.Random(8)
    one, other = (" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)) for _ in range(2))
    mixed = one[: len(one) * 3 // 4] + other[: len(other) // 4]
    together = similarity_digest.fingerprints(pa.array([one, "", other, mixed, one, "short one", None]))
    assert together == [similarity_digest.fingerprints(pa.array([t]))[0] for t in (one, "", other, mixed, one, "short one", "")]
    likeness = similarity_digest.likeness
    assert likeness(together[0], together[4]) == 1 and likeness(together[1], together[0]) == 0
    assert likeness(together[0], together[3]) > 0.6 > 0.2 > likeness(together[0], together[2])
    repeated = ["again " * 400, "again " * 300 + other[:600], "never " * 400]
    same, edited, unlike = similarity_digest.fingerprints(pa.array(repeated))
    assert likeness(same, edited) > 0.6 > 0.2 > likeness(same, unlike)


def test_likeness_has_no_step_as_texts_grow():
    rng = random.Random(3)
    for _ in range(20):
        text = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400))
        sizes = range(200, 401, 10)
        made = similarity_digest.fingerprints(pa.array([text[:size] for size in sizes]))
        assert min(map(similarity_digest.likeness, made, made[1:])) > 0.85


def test_wide_tables_stay_near_the_size_of_their_page():
    html = "<table><tr><td>" + "w" * 50000 + "<td>b" + "<tr><td>a<td>c" * 3000 + "</table>"
    text = html_text.visible_text(html)
    assert len(text) < 20 * len(html) and len(text.split("\n")) == 3001 and text.endswith("c")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<p>b  c<br>d</p>x", "a\n\nb c\nd\n\nx"),
        ("<ul><li>one<li>two<ul><li>in</ul><li>three</ul>after", "- one\n- two\n  - in\n- three\n\nafter"),
        ("<ol><li>a</li><li><p>b</p><p>c</p></ol>", "1. a\n2. b\n   c"),
        ("<table><tr><th>Name<th>Size<tr><td>longer name<td>2</table>", "Name         Size\nlonger name  2"),
        ("<i hidden>no</i><div style='display: none'>no</div>yes<script>t='</p>'</script>!", "yes!"),
        ("<title>t</title><pre>  a\n    b</pre>&lt;x&gt; &copy", "  a\n    b\n\n<x> ©"),
        ("<div><table><tr><td>a</div></td></tr><tr><td>b</td></tr></table></div>", "a\nb"),
        ("<ul><li><table><tr><td>a</li></ul><li>b<tr><td>c</table>d</ul>", "- a\n  - b\n  c\n  d"),
        ("<tr><td>long<td>b</tr><tr><td>c<td>d</tr>", "long  b\nc     d"),
        ("<table><tr>stray <b>text</b><td>a</td></tr><tr><td>b</table>", "stray text\na\nb"),
        ("<html><head><title>t</title><p>text", "text"),
        ("<head>\n<meta charset=utf-8><style>s</style>\ntext <b>more</b>", "text more"),
        ("<pre><b>a</b>\n<b>c</b></pre>", "a\nc"),
        ("<pre>\n\n a<br><code><i><b>b </b></i></code> c\n</pre>d", "\n a\nb  c\n\nd"),
        ("<pre><div>a</div><div>  b</div></pre>", "a\n  b"),
        ("<table><tr><td><pre>1\n2</pre><td><pre><b>if</b> a:\n    b</pre></table>", "1  if a:\n2      b"),
        ("<table><tr><th colspan=2>Head<th>C<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>", "Head  C\na  b  c\n   d  e"),
        ("<table><tr><td rowspan=0>a<td>b<tr><td colspan='2'>wider<td>c<tr><td>d<td>e<td>f</table>", "a  b\n   wider  c\n   d  e   f"),
        ("<table><tr><td>one<ul><li>x<li>y</ul><td>right</table>", "one  right\n\n- x\n- y"),
        ("<table><tr><td>a<td><table><tr><td>1<td>2<tr><td>333<td>4</table><td>z</table>", "a  1    2  z\n   333  4"),
        (f"<table><tr><td>{'w' * 90}<td>b<tr><td>a<td>c</table>", f"{'w' * 90}  b\na{' ' * 91}c"),
        ("<p title='it's'>hello <a title='x>y' b = \"1>2\">t</a><a b=\"open>end", "hello tend"),
        ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>", "yes"),
        ("<ol start=5><li>a<li value='9'>b<li>c</ol><ol start=x><li>d</ol>", "5. a\n9. b\n10. c\n\n1. d"),
        ("<ul>" * 12 + "<li>a<br>b", "- a\n  b"),
        ("1 < 2 <!-- open", "1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, "<p>a"), (None, "u", None), (1, None, "<p>a")], "page_id long, url string, html string")
    rows = html_text.extract_text(pages).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in rows) == [(0, ""), (1, "a"), (1, "a")]
