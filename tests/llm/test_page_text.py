"""Main text of made-up pages in several templates."""

from __future__ import annotations

from ratewise.llm.page_text import add_main_text, read_page, run_page_texts

SENTENCE = "Long running text with enough words to count as an article &amp; more. "

PLAIN = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<nav><ul><li><a href=/a>Menu</a></ul></nav><!-- note <p>no</p> --><div class="ad">Buy now</div>
<article><h1>Head&nbsp;line</h1><p><b>{0}<br><p>Second   part<script>var a="</p>";</script> goes on.</p></article>
<footer>&copy; site</footer></body></html>"""

BLOG = """<html><body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieNotice">We use cookies.</div>
<div class="layout"><div class="post-{1} entry-content"><h2>Title</h2><p>{0}</p><form><p>Sign up</p></form>
<div class="share-buttons">Share</div><blockquote>Quoted.</blockquote><ul><li>One<li>Two</ul></div>
<div class="sidebar"><p>{0}{0}{0}</p></div>
<div id="comments"><article class="comment"><p>{0}{0}First!</p></article></div></div></body></html>"""


def test_templates(spark):
    body = SENTENCE * 4
    clean = (SENTENCE * 4).replace("&amp;", "&").strip()
    rows = [(i, f"https://Plain.example/{i}", PLAIN.format(body), "x") for i in range(5)]
    rows += [(10 + i, f"http://blog.example/{i}?q", BLOG.format(body, i), "x") for i in range(5)]
    rows += [(20, "http://blog.example/short", BLOG.format("Tiny.", 77), "x"), (30, None, None, "x"), (31, "", "", "x"),
             (32, "no host", "just <b>text</b> 1 < 2 & <", "x"), (33, "x://y", "<p title='a>b'>Ok</p><p title=it's>So", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    got = {r["page_id"]: r["text"] for r in add_main_text(pages).collect()}
    assert len(got) == len(rows)
    for i in range(5):
        assert got[i] == f"Head line\n\n{clean}\n\nSecond part goes on."
        assert got[10 + i] == f"Title\n\n{clean}\n\nQuoted.\n\nOne\n\nTwo"
    assert got[20] == "Title\n\nTiny.\n\nQuoted.\n\nOne\n\nTwo"  # the host's other pages show where the article is
    assert got[30] == got[31] == ""
    assert got[32] == "just text 1 < 2 & <"
    assert got[33] == "Ok\n\nSo"
    assert add_main_text(pages.limit(0)).count() == 0


def test_elements_without_end_tag_hide_no_more_than_themselves():
    for page in ("<head><title>T</title><body><p>Text.<p>More.", "<body><svg/><p>Text.<math /><p>More.",
                 "<body><p><svg class=i><path d='M0'/><text>x</text></svg>Text.<p>More.",
                 "<body><div><button>Go</div><p>Text.<div><select><option>x</div><p>More."):
        assert [text for _, text, _ in read_page(page).blocks] == ["Text.", "More."], page


def test_names_of_wrappers_do_not_hide_the_article():
    body, side = f"<p>{'Running text. ' * 20}</p>", "<div class='sidebar'><p>Side.</p></div>"
    comments = f"<div id='comments' class='comments-area'><article>{body * 3}</article></div>"
    for page in (f"<div id='page' class='no-sidebar'><article>{body}</article>{comments}</div>",
                 f"<div class='content with-sidebar'><div>{body}</div>{side}</div>",
                 f"<div class='site with-header'><div class='elementor-widget-container'><main>{body}</main>{side}</div></div>",
                 f"<div class='post'>{body}</div>{side}<div id='comments'>{body * 5}</div>"):
        assert [text for _, text, _ in read_page(page).blocks] == [("Running text. " * 20).strip()], page


def test_text_around_the_best_container_belongs_to_the_article():
    long, short = "Running text. " * 40, "A shorter part, which is still long enough to count as running text of the whole article. "
    for page, wanted in (
            (f"<body><article><h1>Title</h1><div class=entry-content>{long}</div></article><div>Legal</div>", ["Title", long]),
            (f"<body><div><p>{short}<blockquote>{long}</blockquote><p>{short}</div><div class=legal>Legal</div>", [short, long, short]),
            (f"<body><div><div class=a>{long}</div><div class=b>{short}</div></div><p>Legal", [long, short])):
        assert read_page(page).text({}) == "\n\n".join(text.strip() for text in wanted), page


def test_linked_headings_and_paragraphs_and_named_sections_belong_to_the_article():
    long = ("Running text. " * 40).strip()
    for part, wanted in (("<h1><a href=/1>Linked title</a></h1>", "Linked title"),
                         ("<p><a href=/2>A paragraph that is one link.</a></p>", "A paragraph that is one link."),
                         (f"<section id='market-share'><p>{long}</p></section>", long),
                         ("<h2 id=search>Search</h2>", "Search"),
                         (f"<div class='elementor-widget-text'>{long}</div>", long),
                         ("<div class='share-buttons'>Share</div>", None),
                         ("<ul><li><a href=/3>Another article</a></li></ul>", None),
                         (f"<div class='newsletter-signup'><p>{long}</p></div>", None)):
        page = f"<body><nav>Menu</nav><article>{part}<div class=entry>{long} {long}</div></article><p>Legal</body>"
        assert read_page(page).text({}) == "\n\n".join(t for t in (wanted, f"{long} {long}") if t), part


def test_long_broken_markup_is_read_once():
    assert len(read_page("<div>" * 3000 + "deep" + "<p>x" * 20000).blocks) == 20001
    assert read_page("<a " * 50000).blocks


def test_every_page_gives_text(spark, sf0001):
    rows = run_page_texts(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert all(r["n_chars"] == len(r["text"]) > 0 and "<" not in r["text"][:1] for r in rows)
