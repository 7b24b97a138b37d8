"""Main text of made-up pages, with and without marked articles."""

from vitalframe.llm import webpages


def text_of(source):
    return webpages.main_text(webpages.parse(source))


def test_text_of_one_page():
    assert text_of("""<!DOCTYPE html><html><head><title>no</title><script>var a="</p>";</script></head><body>
        <header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> -->
        <div class="top ad">Buy</div><article><h1>A &amp; B</h1><p><b>bo</b>ld<br>new &lt;i&gt; é&#33;<p>two
        words<p>x<div class="comment-list">reader</div><form>send</form></article><footer>&copy; me</footer>""") == (
            "A & B bold new <i> é! two words x")
    assert text_of("plain < text &nbsp; here") == "plain < text here"
    assert text_of("") == text_of("<p></p></div></p>") == text_of("<!-- open") == ""
    assert text_of("<div title='a>b'>in</div><main>only</main>") == "only"
    assert text_of("<div>" * 5000 + "deep") == "deep"


def test_articles_beside_the_text_do_not_replace_it():
    teaser = "<article><h2>Other</h2><p>teaser</p></article>"
    body = "<div id=content><p>The text of this page is here.</p></div>"
    for tag in ("aside", "ol class=comments"):
        assert text_of(f"{body}<{tag}>{teaser}</{tag.split()[0]}>") == "The text of this page is here."
    assert text_of(f"{body}<div>{teaser}</div>") == "The text of this page is here. Other teaser"
    assert text_of(f"{body}<main><nav>Menu</nav></main>") == "The text of this page is here."


def test_layout_names_do_not_drop_the_text():
    for names in ('class="content has-sidebar"', "id=main-no-sidebar", "class='sidebar'", "class=related"):
        assert text_of(f"<p>1 May</p><div {names}><article>The text of this page.</article></div>") == (
            "1 May The text of this page.")
        assert text_of(f"<div {names}><main>The text of this page.</main></div>") == "The text of this page."
    assert text_of("<div class='has-sidebar'>text</div><div class='x sidebar'>a</div><div id=related_posts>b</div>") == "text"


def test_recurring_teasers_go_and_articles_stay(spark):
    teaser = "<article><h2>Other</h2><p>teaser</p></article>"
    rows = [(i, "http://a.example/", f"<div><p>The text of page {i} is here.</p><div>{teaser}{i}</div></div>") for i in range(6)]
    rows += [(10 + i, "http://a.example/", f"<div><article><p>One article</p></article></div><p>{i}</p>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in webpages.extract_text(pages).collect()}
    assert got == {**{i: f"The text of page {i} is here. {i}" for i in range(6)},
                   **{10 + i: f"One article {i}" for i in range(6)}}


def test_a_menu_on_few_pages_of_a_large_host_is_removed(spark):
    rows = [(i, "http://a.example/", f"<div>{'<div>Section menu</div>' if i < 6 else ''}<p>text {i}</p></div><div>Site</div>")
            for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in webpages.extract_text(pages).collect()} == {i: f"text {i}" for i in range(100)}


def test_recurring_elements_of_a_host_are_removed(spark):
    rows = [(i, f"http://a.example/{i}", f"<div><div>Site name</div><section>text {i} <p>shared</p></section></div>", "x")
            for i in range(12)]
    rows += [(20 + i, "http://b.example/", "<div>copied page</div>", "x") for i in range(12)]
    rows += [(40, "http://c.example", "<div>Site name</div>", None), (41, None, None, None), (42, "odd", "", None),
             (43, "http://A.example/q", "<article><div>Site name</div><p>shared</p></article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = webpages.extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert got == {**{i: f"text {i}" for i in range(12)}, **{20 + i: "copied page" for i in range(12)},
                   40: "Site name", 41: "", 42: "", 43: "shared"}
    assert webpages.extract_text(pages.limit(0)).count() == 0
