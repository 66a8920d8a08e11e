"""Archives and main text of web pages, on made-up pages."""

import base64
import hashlib
import time

from pyspark.sql import functions as F

from haat.llm.main_text import Page, extract_main_text
from haat.llm.warc import read_archives, write_archives


def test_archives_give_every_page_back(spark, scratch):
    noise = "".join(hashlib.sha512(str(i).encode()).hexdigest() for i in range(400))
    pages = [(i, f"http://x/{i}", noise[i * 100:i * 100 + 9000] + "é") for i in range(60)]
    pages += [(70, None, "same"), (71, "u\r\nv", "same"), (72, "u", None), (73, "u", ""), (74, "u", "same"), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = write_archives(table, f"{scratch}/warc")
    assert read_archives(archives, 3000).select(F.spark_partition_id()).distinct().count() > 4  # read by several tasks
    for split in (3000, 1 << 20):  # ranges shorter than a record, and one that holds a whole file
        got = {r.page_id: r for r in read_archives(archives, split).collect()}
        assert len(got) == len(pages)
        for page_id, _, html in pages:
            raw, row = (html or "").encode(), got[page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
            assert row.payload is None or bytes(row.payload) == raw
        assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i is None or i >= 70} == {
            70: ("response", None), 71: ("revisit", 70), 72: ("response", None), 73: ("revisit", 72), 74: ("revisit", 70), None: ("revisit", 70)}


def test_main_text_leaves_the_rest_of_the_page_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice"><p>We use cookies to make this page work as well as it can for you.</p></div>
    <div id=story><h1>A &amp; b</h1><section><p>The first  paragraph is <b>long</b> enough<br>to count as text.
    <p>So is the <a href=x>second</a> one, which has a link in it.</section><section><p>A third paragraph in a section of its own.</p>
    <form><p>Your name <input></p></form><script>var x = "<p>no</p>";</script></section></div>
    <aside>Other stories</aside><div class="comments"><p>I liked this article very much, thank you for it.</p></div><footer>&copy; us</footer>"""
    assert Page(page).text() == ("A & b\nThe first paragraph is long enough to count as text.\nSo is the second one, which has a link in it.\n"
                                 "A third paragraph in a section of its own.")
    for odd in ("", "<", "a < b", "<p", "</p></div>", "<!-- x", "<script>", "<b><i></b></i>" * 300, "<div>" * 3000 + "deep"):
        Page(odd).text()


def test_main_text_keeps_all_parts_of_an_article():
    long = "This sentence is here so that the paragraph has a usual length. " * 3
    parts = [[f"{name} {k} {long}".strip() for k in range(n)] for name, n in (("One", 1), ("Two", 8), ("Three", 2))]
    page = "<body><h1>Title</h1><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul>" + "".join(
        f"<section><h2>Part</h2>{''.join(f'<p>{p}</p>' for p in part)}</section>" for part in parts) + "<div>Top</div></body>"
    assert Page(page).text().split("\n") == ["Title", *(line for part in parts for line in ["Part", *part])]


def test_main_text_in_elements_with_names_of_asides():
    long = "This sentence is here so that the paragraph has a usual length."
    page = f"""<div class="content has-sidebar"><h1>Title</h1><p>{long}<p>{long}<h2 id="related-work">Related work</h2><p>{long}
    <div id="search"><p>{long}</div><div class="sidebar"><p>{long[:30]}</div><div class="share"><span>Share</span></div></div>
    <div class="comments">{f'<p>I agree. {long}' * 9}</div>"""
    assert Page(page).text().split("\n") == ["Title", long, long, "Related work", long, long]


def test_main_text_of_forms_tables_comments_and_notices():
    long = "This sentence is here so that the paragraph has a usual length."
    assert Page(f'<form id="page"><div><h1>Title</h1><p>{long}<p>{long}</div></form>').text().split("\n") == ["Title", long, long]
    assert Page(f"<p>{long}<table><tr><td>Apples</td><td>12</td></tr></table><p>{long}").text().split("\n") == [long, "Apples", "12", long]
    for name in ("user-comments", "discussion", "notice", "reader_comments-list"):
        page = f"<div><h1>Title</h1>{f'<p>{long}' * 4}</div><div class='{name}'>{f'<p>I agree. {long}' * 3}</div>"
        assert Page(page).text().split("\n") == ["Title"] + [long] * 4, name
    assert Page(f"<div class='post has-comments'><p>{long}<section id=discussion><h2>Discussion</h2><p>{long}</section></div>").text().split("\n") == [
        long, "Discussion", long]


def test_broken_markup_takes_time_in_proportion_to_its_length():
    for piece in ("<a ", "<b>", "<b", "<a '", '<a href="', "<!", "</", "<p><b>", "<td><b><h1></h1>", "<a x='<a' ", "<script", "</b>", "<script ", "= <x ="):
        began = time.process_time()
        Page(piece * (1_000_000 // len(piece))).text()
        assert time.process_time() - began < 20, piece


def test_main_text_table(spark):
    table = spark.createDataFrame([(1, None, None), (2, "u", "<p>x</p>"), (2, "u", "<p>x</p>")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in extract_main_text(table).collect()) == [(1, ""), (2, "x"), (2, "x")]
