"""Article text from made-up pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from treeline.llm.wrappers import extract_articles, folded, infer_wrappers, merge, parse, parse_pages, read_articles

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div>{body}<aside>More</aside><form>Mail <input></form><footer>&copy; us</footer></body>"""
ARTICLE = "<article><h1>A &amp; B</h1><p>One <b>bold</b>\n  word<br>more<p>Two &lt;x&gt;</p>{more}<div class='comments'><p>First!</p></div></article>"


def test_articles_of_odd_pages(spark):
    plain = PAGE.format(body="<div class=story><p>{}</p><p>{}</p></div>")
    rows = [
        (1, "http://a.example/1", PAGE.format(body=ARTICLE.format(more=""))),
        (2, "http://a.example/2", PAGE.format(body=ARTICLE.format(more="<ul><li>x<li>y</ul>"))),
        (3, "http://b.example/1", plain.format("Some long text of the story", "and its end")),
        (4, None, None), (5, "no host", ""), (6, "http://c.example", "<div>" * 5000 + "deep"),
    ]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: "A & B\nOne bold word more\nTwo <x>", 2: "A & B\nOne bold word more\nTwo <x>\nx\ny",
        3: "Some long text of the story\nand its end", 4: "", 5: "", 6: "deep",
    }
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_mismatches_become_slots_options_and_groups():
    wrap = lambda html: folded(parse(html))
    assert str(merge(wrap("<h1>a</h1><p>b</p>"), wrap("<h1>c</h1><p>b</p><div>d</div>"))) == "<page><h1>#</h1><p>b</p>(<div>d</div>)?</page>"
    assert str(wrap("<h2>a</h2><p>b</p><h2>c</h2><p>d</p>")) == "<page>(<h2>#</h2><p>#</p>)+</page>"
    assert str(folded(parse("<p>a</p><p>b</p>"))) == "<page>(<p>#</p>)+</page>"


def test_one_wrapper_per_host(spark):
    pages = spark.createDataFrame([(i, f"https://H.example/{i}", f"<article><p>{i}</p></article>") for i in range(40)], "page_id long, url string, html string")
    [row] = infer_wrappers(parse_pages(pages.repartition(7))).collect()
    assert (row.host, row.expression, row.article) == ("h.example", "<page><article><p>#</p></article></page>", ["/article/p"])


def _first_texts(spark, *hosts):
    """For each host, given as a list of its pages, the text of the first page."""
    rows = [(i, f"http://h{h}.example/{i}", html) for h, pages in enumerate(hosts) for i, html in enumerate(pages)]
    texts = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).filter("page_id = 0")
    return [r.text for r in texts.orderBy("url").collect()]


def test_layout_names_around_the_article_do_not_hide_it(spark):
    side = "<div class=sidebar><article>Teaser</article></div>"
    assert _first_texts(
        spark,
        [f"<div class=content-sidebar-wrap><article><p>The whole story</p></article>{side}</div>"],
        [f"<div class='site no-sidebar'><main><p>Story</p></main></div>{side}"],
        ["<div class='site no-sidebar'><div class=story><p>One</p><p>Two</p></div></div>"],
    ) == ["The whole story", "Story", "One\nTwo"]


def test_comments_in_article_elements_do_not_mark_the_article(spark):
    comments = "<div id=comments><article>First!</article><article>Second!</article></div>"
    page = f"<div class=story><p>A story in a plain element</p><p>and its end</p></div>{comments}"
    assert _first_texts(spark, [page]) == ["A story in a plain element\nand its end"]


def test_pages_of_a_rare_layout_are_read(spark):
    story = "<div class=story><p>{0} long text of a story</p><p>{0} end of it</p></div>"
    others = [story.format(i) for i in range(8)]
    marked = [f"<article><p>{i}</p></article><div class=post>by us</div>" for i in range(8)]
    post = "<div class=post><p>A post</p><p>on the same host</p></div>"
    assert _first_texts(spark, [post, *others], [post, *marked], [post, *others, *marked]) == ["A post\non the same host"] * 3


def test_links_on_other_pages_do_not_hide_a_text(spark):
    links = "<div class=story>" + "<p><a>A long line of nothing but links</a></p>" * 20 + "</div>"
    assert _first_texts(spark, ["<div class=story><p>Short</p><p>story</p></div>", links, links]) == ["Short\nstory"]


def test_depth_has_no_effect(spark):
    page = "<nav>Menu</nav><script>x()</script><article><h1>Title</h1><p>Story</p><div class=comments><p>First!</p></div></article><footer>Us</footer>"
    deep = [["<div>" * n + page + "</div>" * n + "<aside>More</aside>"] for n in (0, 30, 39, 70, 3000)]
    assert _first_texts(spark, *deep) == ["Title\nStory"] * 5


def test_a_wrapper_decides_what_is_read(spark):
    rows = [(i, f"http://a.example/{i}", f"<article><h1>Title {i}</h1><p>Story {i}</p></article>") for i in range(3)]
    parsed = parse_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    wrappers = infer_wrappers(parsed)
    read = lambda chosen: sorted(r.text for r in read_articles(parsed, chosen).collect())
    assert read(wrappers) == [f"Title {i}\nStory {i}" for i in range(3)]
    assert read(wrappers.withColumn("article", F.array(F.lit("/article/p")))) == [f"Story {i}" for i in range(3)]


def test_repeated_rows_and_clashing_columns(spark):
    row = (1, "http://a.example/1", "<article><p>Story</p></article>", "x", "y", 3, "z")
    pages = spark.createDataFrame([row, row], "page_id long, url string, html string, host string, text string, part int, template string")
    assert [tuple(r) for r in extract_articles(pages).collect()] == [(1, "http://a.example/1", "Story")] * 2
