"""Main text of pages.  All pages are made up for the test."""

from millrace.llm import main_text

SHELL = ('<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1><p>Our motto</p></header>'
         '<nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav>%s<div class="sidebar"><p>Read this too, it is long.</p></div>'
         '<section id="comments"><article><p>First! I say so, and I say it at length.</p></article></section><footer>&copy; us</footer></body></html>')
ARTICLE = ('<div class="col-%d"><div class="post-%d"><h2>Title\n of  it</h2><p>One &lt;b&gt; <b>bold</b>word,<br>and &eacute;nough.<p>Two<script>var a = "</p>";</script> &amp more.'
           '<div class="ad">Buy now, buy here, buy more.</div><ul><li>first<li>second</ul><form><p>Your mail</p></form></div></div>')
TEXT = "Title of it One <b> boldword, and énough. Two & more. first second"


def test_text_of_one_page():
    assert main_text.Page(SHELL % (ARTICLE % (1, 2))).text([])[0] == TEXT
    assert main_text.Page(None).text([]) == main_text.Page("").text(["/body"]) == ("", None)
    assert main_text.Page("just words < 3 & \"more\"").text([])[0] == 'just words < 3 & "more"'
    assert main_text.Page("<p>a</p><p>b <a href='x>y'>c</a>").text([])[0] == "a b c"
    deep = "<div>" * 20_000 + "deep" + "</div>" * 20_000
    assert main_text.Page(deep).text([])[0] == "deep"
    assert main_text.Page("<article><h1>T</h1><section><p>one</p></section><section><p>two</p></section></article>").text([])[0] == "T one two"


def test_pages_follow_their_host(spark):
    promo = '<div class="box"><p>%s</p></div>' % ("A long text about the site itself, on many of its pages. " * 3)
    story = '<div class="story%d"><p>%s</p></div>'
    long, short = "What happened today is told here in full, again and again. " * 9, "A short one."
    rows = [(i, f"https://Site.example/{i}", SHELL % (promo + story % (i, long)), "x", "y") for i in range(9)]
    rows += [(9, "http://site.example?x", SHELL % (promo + story % (9, short)), "x", "y"), (10, "http://other.example/", SHELL % (promo + story % (1, short)), "x", "y"),
             (11, None, None, "x", "y"), (None, "http://site.example/", "", "x", "y"), (12, "http://site.example/z", "<td>Another layout</td>", "x", "y")]
    df = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, text STRING, host STRING").repartition(3)
    got = {r["page_id"]: r for r in main_text.extract_main_text(df).collect()}
    assert len(got) == len(rows) and all(got[i]["text"] == long.strip() for i in range(9))
    # Alone, the page would have given the text about the site, as the one of another host does.
    assert got[9]["text"] == short and got[10]["text"].startswith("A long text")
    assert (got[9]["url"], got[9]["n_chars"], got[9]["container"]) == ("http://site.example?x", len(short), "/body/div.story#")
    assert got[11]["text"] == got[None]["text"] == "" and got[12]["text"] == "Another layout"
    assert main_text.extract_main_text(df.limit(0)).count() == 0
