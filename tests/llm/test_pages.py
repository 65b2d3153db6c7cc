"""Main text and web-archive derivatives. All pages are made up."""

from __future__ import annotations

import gzip
import itertools
import random
import time
import zlib
from pathlib import Path

from tabula.llm.main_text import extract_main_text, minimum_cut, page_main_text
from tabula.llm.warc import derive_records, write_records

PAGE = """<!doctype html><html><head><title>t</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><div id="cookie-notice"><p>We use cookies on this site, as all others do.</p></div>
<main><article><header><h1>Title &amp; more</h1></header><p>First <b>para</b>graph with <a href="x">a link</a>.
<div class="ad">Buy now, it is cheap and it is good.</div><p>Short.</p><form><label>Mail</label></form><p>Last&nbsp;one<br>here.</article>
<section class="comments"><article><p>I am a reader and I liked this article.</p></article></section></main>
<aside>Other stories that you may like.</aside><footer>&copy; 2024</footer><script>"<p>no</p>"</script></body></html>"""


def test_main_text_leaves_out_what_is_not_the_article(spark):
    assert extract_main_text(PAGE) == "Title & more First paragraph with a link. Short. Last one here."
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert sorted(r.n_chars for r in page_main_text(pages).collect()) == [0, 0, 63, 63]


def test_self_closed_drawing_does_not_hide_the_article():
    page = PAGE.replace("<main>", '<svg class="logo" width="9"/><main>')
    assert extract_main_text(page) == extract_main_text(PAGE) != ""


def test_wrapper_named_after_its_parts_keeps_the_article():
    story = "<h1>Title</h1><p>The first paragraph tells what happened in the town.</p><p>The second tells what came of it.</p>"
    page = '<body><div class="{}"><div>{}</div><div class="sidebar"><p>Other stories that you may like.</p></div></div></body>'
    for name in ("has-sidebar", "with-nav", "page"):
        text = extract_main_text(page.format(name, story))
        assert text == "Title The first paragraph tells what happened in the town. The second tells what came of it."


def test_names_alone_do_not_hide_an_article():
    text = "The council met on Monday and talked about the bridge for more than three hours, but nothing was decided."
    shown = f"<nav><a href='/'>Home</a></nav>{{}}<footer>2024</footer>"
    for page in (
        f'<article class="post comments-open"><p>{text}</p></article>',
        f'<article class="post hidden wide"><p>{text}</p></article>',
        f'<main><h1>News</h1><article class="post category-legal"><p>{text}</p></article></main>',
        f'<article><div class="article-header"><h1>News</h1></div><p>{text}</p></article>',
        f'<article><p>{text}</p><section id="social-effects"><p>{text}</p></section></article>',
    ):
        found = extract_main_text(shown.format(page))
        assert found.count(text) == page.count(text) and ("News" in found) == ("News" in page), page


def test_neighbours_decide_where_names_leave_it_open():
    text = "The council met on Monday and talked about the bridge for more than three hours, but nothing was decided."
    page = "<div><p>{0}</p><div>By Ann</div><p>{0}</p></div>"
    assert extract_main_text(page.format(text)) == f"{text} By Ann {text}"
    assert extract_main_text("<div><div>By Ann</div></div>") == ""


def test_damaged_pages_take_linear_time():
    for damage in ("<a ", "<div>", "</p><div>", "<svg ", '<a "', "<!--", "<"):
        began = time.perf_counter()
        extract_main_text("<p>Text.</p>" + damage * (1_000_000 // len(damage)))
        assert time.perf_counter() - began < 10, damage


def test_cut_is_minimal():
    rng = random.Random(3)
    for _ in range(150):
        n = rng.randint(1, 7)
        tied = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            own = sum(abs(t) for t, s in zip(tied, side) if (t > 0) != bool(s))
            return own + sum(c for a, b, c in edges if side[a] != side[b])

        assert abs(cost(minimum_cut(tied, edges)) - min(map(cost, itertools.product((0, 1), repeat=n)))) < 1e-6


def test_derived_records_link_to_their_response(spark, tmp_path):
    head = "HTTP/1.1 200 OK\r\nContent-Type: {}\r\nX-Two: a: b\r\n\r\n"
    rows = [
        ("<urn:a>", "http://a/", "2026-01-01T00:00:00Z", (head.format("text/html; charset=latin1") + "<p>café</p><p>two</p>").encode("latin-1")),
        ("<urn:b>", "http://b/", None, head.format("image/png").encode() + b"\x89PNG"),
        (None, None, None, None),
    ]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary"))
    found = {(r.refers_to, r.record_type): r for r in made.collect()}
    assert set(found) == {("<urn:a>", "metadata"), ("<urn:a>", "conversion"), ("<urn:b>", "metadata"), (None, "metadata")}
    assert found["<urn:a>", "conversion"].block == "café\ntwo"
    metadata = found["<urn:a>", "metadata"].block
    assert "http-header: X-Two: a: b\r\n" in metadata and found["<urn:a>", "conversion"].record_id in metadata

    write_records(made.coalesce(1), str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    read = 0
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        length = int(header.partition(b"Content-Length: ")[2].partition(b"\r\n")[0])
        assert header.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        data = rest[length + 4 :]
        read += 1
    assert read == 4


def test_encoded_responses_give_their_title_text_and_digests(spark):
    page = b"<head><title>The\n title</title></head><p>First</p><p>Second</p>"
    packed = gzip.compress(page)
    raw = zlib.compress(page, wbits=-15)
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    bodies = {
        "Content-Encoding: gzip\r\nTransfer-Encoding: chunked": chunked,
        "Content-Encoding: gzip": page,  # stored already decoded
        "Content-Encoding: deflate": raw,
        "Transfer-Encoding: chunked": page,
        "Content-Encoding: unheard-of": page,
    }
    rows = [
        (h, None, None, f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{h}\r\n\r\n".encode() + b, "sha1:made-up", None)
        for h, b in bodies.items()
    ]
    names = "record_id string, target_uri string, warc_date string, block binary, payload_digest string, block_digest string"
    made = derive_records(spark.createDataFrame(rows, names)).collect()
    texts = {r.refers_to: r.block for r in made if r.record_type == "conversion"}
    assert texts == {h: "The title\nFirst\nSecond" for h in list(bodies)[:4]}
    metadata = [r.block for r in made if r.record_type == "metadata"]
    assert len(metadata) == 5 and all("WARC-Payload-Digest: sha1:made-up\r\n" in m for m in metadata)
    assert sum("title: The title\r\n" in m for m in metadata) == 4
