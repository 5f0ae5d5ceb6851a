import random
import re

from reclaim.llm import html_text, pii


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def brute_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                out.append((kind, *m.span()))
    return out


def test_strict_spans_equal_the_plain_patterns():
    pick = random.Random(9)
    alphabet = [*"ab0123456789+-. @@._()", "4111111111111111", "10.0.0.1", "x@y.z", "+1 (017) 555-0100", "é"]
    for _ in range(20000):
        text = "".join(pick.choices(alphabet, k=pick.randint(0, 25)))
        assert pii.strict_spans(text) == brute_spans(text), text
    assert pii.strict_spans("a" * 300_000 + " " + "1" * 300_000) == []


def test_spans_of_every_document(spark):
    # All names and numbers here are made up for the test.
    rows = [(i, f"Call me on +1 (0{i % 90 + 10}) 555-01{i % 90 + 10} or write to name{i}@mail.example.com. Order {i} of 12.") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "nothing here"), (1003, "x@y.example")] * 2
    found = pii.find(spark.createDataFrame(rows, "doc_id int, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    text = dict(rows)
    for r in found:
        sure = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["certain"]]
        assert sure == brute_spans(text[r["doc_id"]] or "")
    assert pii.find(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    assert pii.redact("ab cd ef", [("x", 0, 4), ("y", 3, 5), ("z", 6, 8)]) == "[x] [z]"


def test_no_candidate_inside_words_or_other_data():
    # Addresses and numbers are made up for the test.
    text = "server 192.0.2.200 key a1234567890b, call 020 7946 0958 or +44 20 7946 0958"
    found = [(kind, text[a:b], sure) for kind, a, b, sure in pii.proposals(text, pii.strict_spans(text))]
    assert found == [("ip", "192.0.2.200", True), ("phone", "020 7946 0958", False), ("phone", "+44 20 7946 0958", True)]


def test_every_candidate_counts(spark):
    # A rare kind whose rows come last in the order of hashes, behind many rows of another kind.
    phone = spark.range(21_000).selectExpr("id AS row", "'phone' AS kind", "0 AS start", "9 AS end", "id % 2 = 0 AS certain", "array(double(id % 2)) AS features")
    ip = spark.range(1_000_000).where("xxhash64(id, 'ip', 0) > 9100000000000000000").orderBy("id").limit(62).selectExpr(
        "id AS row", "'ip' AS kind", "0 AS start", "9 AS end", "row_number() OVER (ORDER BY id) > 2 AS certain", "array(2D) AS features")
    found = pii._select(phone.unionByName(ip)).collect()
    assert len(found) == 2 and {r["kind"] for r in found} == {"ip"}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></ul></nav><div class="ad top">Buy {0}</div><header>Site</header>
<{1}><header><h1>Head &amp; {0}</h1></header><p><b>First\n  line<br>second</b><p>More {0}.<form>Mail: <input></form>
<aside>See also</aside><div class="comments"><p>Nice post {0}</div></{1}><div>Made by hand</div><footer>&copy; {0}</footer></body></html>"""


def test_articles_without_what_surrounds_them(spark):
    article = PAGE.format("one", "article")
    assert html_text.main_text(article) == "Head & one First line second More one."
    rows = [(i, f"http://www.Example.com/{i}", PAGE.format(f"n{i}", "section")) for i in range(8)]
    rows += [(20, "http://other.example", article), (21, None, None), (22, "x", ""), (23, "//y/", "plain &lt;text"), (24, None, "<div>" * 5000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert len(found) == len(rows)
    # Without an article element the template of the host tells what to leave out.
    assert [found[i] for i in range(8)] == [f"More n{i}." for i in range(8)]
    assert [found[i] for i in range(20, 25)] == ["Head & one First line second More one.", "", "", "plain <text", "deep"]
    assert html_text.extract(pages.limit(0)).count() == 0


def test_names_that_only_contain_another_name():
    for tag, name in (("body", "has-sidebar"), ("body", "sidebar"), ("div", "content no-sidebar"), ("div", "widget"), ("section", "ad-free")):
        assert html_text.main_text(f'<{tag} class="{name}"><article class="post category-social social"><p>Text</article></{tag}>') == "Text"
    assert html_text.main_text('<div class="content no-sidebar"><p>Text</div><div class="left sidebar">Other</div>') == "Text"


def test_hyphenated_names():
    for name in ("comment-list", "cookie-banner", "ad-slot", "site-footer", "sidebar-left", "comments-area"):
        assert html_text.main_text(f'<article><p>Text</p><div class="{name}"><p>Other</div></article>') == "Text"
    for name in ("ad-free", "has-sidebar", "elementor-widget", "advice"):
        assert html_text.main_text(f'<div class="{name}"><p>Text</div>') == "Text"


def test_deeply_nested_elements():
    for depth in (90, 99, 100, 101, 120, 3000):
        page = "<div>" * depth + "One<script>var x=1;</script><nav><div>Menu</div>more</nav><style>p{}</style><p>Story</p>two" + "</div>" * depth + "End"
        assert html_text.main_text(page) == "One Story two End"


def test_templates_of_pages_with_classes_of_their_own(spark):
    page = '<body class="single postid-{0}"><div id="post-{0}"><p>Story {0}</p></div><div>Made by hand</div></body>'
    rows = [(i, "http://www.example.com/", page.format(i)) for i in range(12)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i}" for i in range(12)}


def test_templates_of_every_layout_of_a_host(spark):
    fixed = "".join(f"<p>Line {k}</p>" for k in range(100))
    page = ["<div class=a>{0}<p>Text {1}</p></div>", "<table><tr><td>Made by hand<td>Text {1}</table>", "", None]
    rows = [(i, "http://www.example.com/", page[i % 4] and page[i % 4].format(fixed, i)) for i in range(40)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Text {i}" if i % 4 < 2 else "" for i in range(40)}


def test_templates_inside_articles_and_teasers(spark):
    page = "<article><p>Story {0} is told here at length</p><p>Sign up today</p></article><p>Seen {0}</p>"
    teasers = "<div><p>The long main text of page {0} stands outside</p></div><article><p>Next {0}</p></article>"
    rows = [(i, f"http://{'ab'[i % 2]}.example/", (page, teasers)[i % 2].format(i)) for i in range(12)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"The long main text of page {i} stands outside Next {i}" if i % 2 else f"Story {i} is told here at length" for i in range(12)}
