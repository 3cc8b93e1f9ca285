import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.archives import arc_records, read_arc, read_warc, with_revisits, write_warc
from ledgerloom.llm.main_text import BLOCKS, Page, main_text, rendered_layout
from ledgerloom.llm.url_filter import (SiteRule, host_of, path_of, site_rule, vocabulary_hits, vocabulary_verdict)

PAGE = """<html><head><title>T</title><style>p{}</style><script>x="</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies.</p></div><nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav>
<div class="sidebar"><h3>More</h3><ul><li><a href="/c">Other</a></ul></div>
<article><h1>Fish &amp; chips</h1><p>One <b>bold</b>
 line<br>goes&#32;on with some more words here.<p>Two is a paragraph, too, of the article.
<div class="ad">Buy now</div></article>
<div id="comments"><div class="comment"><p>I do not agree with what was said here at all.</p></div></div>
<form><p>Sign up</p><input></form><footer>&copy; nobody</footer></body></html>"""
TEXT = "Fish & chips\nOne bold line goes on with some more words here.\nTwo is a paragraph, too, of the article."


def test_main_text_of_pages(spark):
    rows = [(PAGE, TEXT), (PAGE[:PAGE.index("<div class=\"ad\">")], TEXT), (None, ""), ("", ""), (PAGE, TEXT)]
    df = spark.createDataFrame(rows, "html string, text string")
    assert [r[0] for r in df.select(main_text(F.col("html"))).collect()] == [t for _, t in rows]


def test_elements_left_open_hide_no_article(spark):
    no_end = PAGE.replace("</head>", "")
    in_front = lambda html: PAGE.replace("<article>", f"{html}<article>")
    pages = [no_end, no_end.replace("<body>", ""), PAGE.replace("</title>", "").replace("</head>", "")]
    for tag in ("noscript", "select", "button", "iframe", "object"):
        pages += [in_front(f"<div><{tag}></div>"), in_front(f"\n<{tag}>"), in_front(f"<{tag}>") + f"<{tag}></{tag}>"]
        pages.append(in_front(f"<{tag}><div><p>Not shown</p></div></{tag}>"))
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in df.select(main_text(F.col("html"))).collect()] == [TEXT] * len(pages)


def test_main_text_of_unseen_layouts(spark):
    rng, rows = random.Random(4242), []
    for _ in range(60):
        plain, marked = rendered_layout(rng)
        page = Page(marked)
        kept = ["keep" in a for a in re.findall("<(?:" + "|".join(BLOCKS) + r")\b([^>]*)>", marked)]
        places = sorted(i for e, keep in zip(page.elements[1:], kept) if keep for i in e.texts)
        rows.append((plain, "\n".join(page.texts[i] for i in places)))
    found = spark.createDataFrame(rows, "html string, want string").select("want", main_text(F.col("html")).alias("got"))
    assert sum(r.want == r.got for r in found.collect()) >= 57


def test_addresses(spark):
    rules = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/"), SiteRule("block", "example.com", "/de/")]
    rows = [("https://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
            ("http://example.net", "example.net", "", None, "allow"),
            ("http://x.net/casino", "x.net", "/casino", "net/", "block"),
            ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
            ("http://a.org/cheap-pills", "a.org", "/cheap-pills", None, "block"),
            ("http://a.org/cheap-cheap", "a.org", "/cheap-cheap", None, "allow"),
            ("http://a.org/?q=viagra", "a.org", "/", None, "block"), ("http://sussex.org/winter", "sussex.org", "/winter", None, "allow"),
            ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow")]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                               "url string, host string, path string, rule string, verdict string, i int")
    url, rule = F.col("url"), site_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    found = df.select(url, host_of(url), path_of(url), rule["rule"], F.coalesce(
        rule["verdict"], vocabulary_verdict(vocabulary_hits(url)))).collect()
    assert [tuple(r) for r in found] == rows


def test_both_arc_versions_become_warc(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    bodies = [b"one", b"WARC/1.1\r\n\r\n\r\n\xff\x00", b"", b"one", b""]

    def archive(version, names, middle):
        block = f"{version} 0 test\n{names}\n".encode()
        out = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block
        for i, body in enumerate(bodies):
            content = http + body
            out += f"\nhttp://a.org/{i} b 1.2.3.4 20010203040506 text/html {middle}{len(content)}\n".encode() + content
        return out

    first = archive(1, "URL IP-address Archive-date Content-type Archive-length", "")
    second = archive(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                        "Archive-length", "200 abc - 7 a.arc ")
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "1.arc").write_bytes(first)
    (tmp_path / "arc" / "2.arc").write_bytes(second)
    records = read_arc(spark, str(tmp_path / "arc"))
    write_warc(with_revisits(records, F.col("target_uri"), least_bytes=1), str(tmp_path / "warc"), records_per_file=3)
    found = {r.record_id: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    given = {r.record_id: r for r in records.collect()}
    assert found.keys() == given.keys() and len(found) == 10
    for key, row in found.items():
        old = given[key]
        assert (row.payload_digest, row.payload_bytes, row.target_uri, row.http_header) == (
            old.payload_digest, old.payload_bytes, old.target_uri, bytearray(http))
        assert row.date == "2001-02-03T04:05:06Z"
        if row.record_type == "revisit":
            assert found[row.refers_to].payload == old.payload and found[row.refers_to].record_type == "response"
        else:
            assert row.payload == old.payload
    assert sorted(r.payload_bytes for r in found.values() if r.record_type == "revisit") == [3, 3, 3, 14 + 2]
    with pytest.raises(ValueError, match="declares"):
        list(arc_records(first[:-2] + b""))
