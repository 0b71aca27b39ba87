from smogcast.llm.pages import page_texts

MENU = '<div class="menu"><ul><li>Home</li><li>News</li></ul></div>'


def test_main_text_with_and_without_a_marked_article(spark, save):
    pages = [(i, f"http://a.example/{i}", f"<html><body>{MENU}<div class='story'><p>Story {i} &amp; its&nbsp;<b>text</b>  number {i * i}</p></div>"
              "<div class='note'>We use cookies</div></body></html>") for i in range(1, 30)]
    pages += [(50, "http://b.example/", f"<body>{MENU}<article><h1>Title</h1><p>Body<script>x()</script></p></article><footer>f</footer></body>"),
              (51, "http://b.example/1", None), (52, None, "")]
    got = {r.page_id: r for r in page_texts(spark, save("pages", pages, "page_id long, url string, html string")).collect()}
    assert got[7].text == "Story 7 & its text number 49"
    assert (got[50].text, got[51].text, got[52].text) == ("Title Body", "", "")
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got.values())


def test_copied_pages_keep_their_text(spark, save):
    pages = [(i, f"http://a.example/{i}", "<body><div class='story'><p>One story</p></div></body>") for i in range(2)]
    pages += [(i, f"http://b.example/{i}", f"<body><div class='story'><p>Story {i > 40}</p></div></body>") for i in range(10, 50)]
    got = {r.page_id: r.text for r in page_texts(spark, save("pages", pages, "page_id long, url string, html string")).collect()}
    assert (got[0], got[1], got[10], got[49]) == ("One story", "One story", "Story False", "Story True")


def test_an_article_mark_does_not_decide_alone(spark, save):
    pages = [(i, f"http://a.example/{i}", f"<body><div class='content'><p>Story {i}</p></div><article class='card'><p>Teaser {i}</p></article></body>")
             for i in range(20)]
    pages += [(i, f"http://b.example/{i}", f"<body><main><p>Story {i}</p><div class='x'>Call us today</div></main></body>") for i in range(20, 40)]
    got = {r.page_id: r.text for r in page_texts(spark, save("pages", pages, "page_id long, url string, html string")).collect()}
    assert (got[3], got[23]) == ("Story 3 Teaser 3", "Story 23")


def test_titles_in_ids_do_not_drop_parts_of_an_article(spark, save):
    html = ("<body><article><h2 id='related-work'>Related work</h2><section id='side-effects'><p>Rare</p></section>"
            "<div class='navy social-history'>Ships</div><div class='share'>Share this</div></article></body>")
    got = page_texts(spark, save("pages", [(1, "http://a.example/", html)], "page_id long, url string, html string")).first()
    assert got.text == "Related work Rare Ships"


def test_page_wide_elements_do_not_drop_the_page(spark, save):
    text = "A long story about the harbour and its boats. " * 5
    story = f"<div class='story'><p>{text}</p></div>"
    htmls = [f"<html><head><title>t</title><body>{story}</body></html>", f"<body class='sticky-header has-sidebar'>{story}</body>",
             f"<body><div class='layout no-sidebar'>{story}</div></body>", f"<body><form action='/'>{MENU}{story}</form></body>",
             f"<body>{story}<form><p>Your address</p></form><div class='left-sidebar'>x</div><div class='page-header'>y</div></body>"]
    rows = [(i, f"http://{i}.example/", h) for i, h in enumerate(htmls)]
    got = page_texts(spark, save("pages", rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: text.strip() for i in range(len(htmls))}


def test_empty_table_gives_no_rows(spark, save):
    assert page_texts(spark, save("pages", [], "page_id long, url string, html string")).count() == 0


def test_repeated_rows_each_get_their_text(spark, save):
    rows = [(1, "http://a.example/", "<p>Same</p>")] * 3
    assert [r.text for r in page_texts(spark, save("pages", rows, "page_id long, url string, html string")).collect()] == ["Same"] * 3
