from pressbox.llm.wrappers import Level, Reader, Wrapper, level_of, main_texts, site_wrappers

# The pages are made up for the test.
BLOG = """<!DOCTYPE html><html><head><title>T &amp; x</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div id=wrap><article class="post-{n}"><header><h1>Title {n}</h1></header>
<p>First <b>bold</b>&nbsp;text<br>of   page {n} &lt;ok&gt;<p>Second paragraph {n}</p>{more}<form><label>Mail</label><input></form>
<!-- <p>hidden</p> --><div hidden>secret</div><section class="comments"><article><p>Nice post, number {n}!</p></article></section></article>
<aside>Sidebar {n}</aside></div><footer>&copy; {n}</footer></body></html>"""

PLAIN = """<body><div class="topMenu"><a href="/x">Home</a> <a href="/y">News</a></div><div class=line>Follow us for more</div>
<div><h2>Story {n}</h2>Loose text {n}<table><tr><td>Cell</td><td>{n}</td></tr></table></div>
<ul><li><a href="/1">Other story {n}</a></li></ul><div class="ad">Buy {n}</div><ol id="comments"><li>Remark {n} that is much longer than the story itself</li></ol>"""


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").repartition(3)


def test_main_text_of_articles_and_of_plain_pages(spark):
    more = ["", "<ul><li>Point</li><li>Point</li></ul><p>After</p>"]
    rows = [(n, f"https://Blog.example.org/{n}", BLOG.replace("{n}", str(n)).replace("{more}", more[n % 2])) for n in range(6)]
    rows += [(n, f"http://plain.example.org:80/{n}?q", PLAIN.replace("{n}", str(n))) for n in range(10, 16)]
    found = {r.page_id: r.text for r in main_texts(pages(spark, rows)).collect()}
    for n in range(6):
        extra = "\nPoint\nPoint\nAfter" if n % 2 else ""
        assert found[n] == f"Title {n}\nFirst bold text of page {n} <ok>\nSecond paragraph {n}{extra}"
    for n in range(10, 16):
        assert found[n] == f"Story {n}\nLoose text {n}\nCell\n{n}"


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    long = "<article>" + "<p>word word</p>" * 20_000 + "</article>"
    rows = [(1, None, "<p>alone"), (1, None, "<p>alone"), (2, "http://a.example", None), (3, "http://a.example", ""), (None, "nonsense", "no tags & more"),
            (4, "http://b.example", deep), (5, "http://c.example", long), (6, "http://d.example", "<article>a < b <p class='x>broken</article>"),
            (7, "http://e.example", "</div></p><script>never closed <p>x</p>")]
    found = main_texts(pages(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in (1, 2, 3, None, 4, 7)] == ["alone", "", "", "no tags & more", "deep", ""]
    assert texts[5] == "\n".join(["word word"] * 20_000)
    assert main_texts(pages(spark, rows).limit(0)).collect() == []


def test_mismatches_become_optional_and_repeated_groups():
    level, reader = Level(), Reader()
    for page in ("<h1>a</h1><p>b</p>", "<h1>a</h1><img><p>b</p><p>c</p>", "<h1>a</h1><h2>s</h2><p>b</p><h2>s</h2><p>c</p><ul><li>x</li></ul>"):
        level.align(level_of(reader.read(page)[0]))
    assert level.expression() == "h1(#) (h2(#)? p(#)+)+ ul(li(#))?"


def test_wrappers_of_parts_cover_all_pages(spark):
    shapes = [Reader().read(BLOG.replace("{n}", str(n)).replace("{more}", "<h2>x</h2><p>y</p>" * n)) for n in range(5)]
    whole, left, right = Wrapper(), Wrapper(), Wrapper()
    for n, page in enumerate(shapes):
        whole.add_page(*page)
        (left if n % 2 else right).add_page(*page)
    left.align(Wrapper(right.saved()))
    assert left.slots == whole.slots and left.content_slots() == whole.content_slots()
    rows = [(n, "http://a.example/", BLOG.replace("{n}", str(n)).replace("{more}", "")) for n in range(5)]
    found = site_wrappers(pages(spark, rows)).collect()
    assert [r.site for r in found] == ["a.example"] and "article" in found[0].expression
