from __future__ import annotations

import re
from html import unescape

import numpy as np

from tessera.llm import main_text

LONG = "This sentence has enough words in it to look like the running text of an article about nothing."


def test_tree_learns_its_table():
    table = np.array(main_text.LABELLED_BLOCKS, float)
    assert ((main_text.block_tree().probability(table[:, :-1]) > 0.5) == table[:, -1]).all()


def test_marked_article():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="ad">Buy {LONG}</div><div>{LONG} Beside.</div><article><header><h1>Title &amp;amp; more</h1></header>
      <p>One<b>two</b> three&nbsp;four<br>five<p>Short.<script>var x="</p>";</script><div class="share">Share</div>
      <section id="comments"><article><p>{LONG}</p></article></section><p>Last <a href=x>link</a></article><footer>{LONG}</footer>"""
    assert main_text.main_texts([page]) == ["Title &amp; more\nOnetwo three four five\nShort.\nLast link"]


def test_page_without_marked_article():
    page = (f"<ul><li><a>Home</a><li><a>News</a></ul><div><h2>Heading of it</h2><p>{LONG} {LONG}</p><p>{LONG}</p></div>"
            "<ul><li><a>More</a><li><a>Terms</a></ul>")
    assert main_text.main_texts([page]) == [f"Heading of it\n{LONG} {LONG}\n{LONG}"]


def test_names_do_not_hide_the_article():
    around = "<div class=menu><a href=/>Home</a></div>{}<div class=footer>Terms</div>"
    article = f"<p>{LONG}</p><div class=share-buttons>Share</div><div id=comments><article>{LONG} {LONG}</article></div>"
    for page in (f"<div class='content-sidebar-wrap'><article>{article}</article></div>",
                 f"<article class='post category-social'>{article}</article>",
                 f"<article class='post social'>{article}</article>",
                 f"<div class='widget'><div id=search><article>{article}</article></div></div>",
                 f"<div class='sidebar'><main><p>{LONG}</p></main></div>"):
        assert main_text.main_texts([around.format(page)]) == [LONG], page
    two = f"<div class=widget><article>{LONG} One.</article></div><div class=widget><article>{LONG}</article></div>"
    assert main_text.main_texts([two]) == [f"{LONG} One.\n{LONG}"]
    beside = f"<main><p>{LONG} {LONG}</p><div id=comments><article class=comment>{LONG}</article></div></main>"
    assert main_text.main_texts([beside]) == [f"{LONG} {LONG}"]


def test_missing_end_tags_do_not_silence_the_page():
    for page in (f"<head><title>T</title><body><article>{LONG}</article>",
                 f"<head><meta charset=utf-8><title>T</title><article>{LONG}</article>",
                 f"<head><title>T<body><article>{LONG}</article>",
                 *(f"<body><div><{tag}>Go</div><article>{LONG}</article>" for tag in ("button", "select", "object", "iframe", "noscript")),
                 f"<body><article><p><select><option>Go</p><p>{LONG}</p></article>",
                 f"<body><button>Go<article>{LONG}</article>"):
        assert main_text.main_texts([page]) == [LONG], page


def test_forms_and_open_furniture_around_the_article():
    article = f"<article><h1>Title</h1><p>{LONG}</p></article>"
    for page in (f"<form><div>Menu</div>{article}</form>", f"<nav><a href=/>Home</a>{article}", f"<div><aside>Also read</div>{article}",
                 f"<aside>Also read {article}<footer>Terms</footer>", f"<form action=x><nav><a>Home</a></nav><main>{article}</main></form>"):
        assert main_text.main_texts([page]) == [f"Title\n{LONG}"], page
    assert main_text.main_texts([f"<form><p>{LONG}</p><p>{LONG}</p></form>"]) == [f"{LONG}\n{LONG}"]
    related = f"<aside><article>{LONG}</article></aside>"
    assert main_text.main_texts([related + article + f"<form>{LONG} {LONG}</form>"]) == [f"Title\n{LONG}"]


def test_parts_of_names_mark_furniture_but_not_the_article():
    names = ["id=header", *(f"class={name}" for name in ("sidebar-primary", "gdpr-banner", "commentlist", "comment-body", "user-comments"))]
    for name in names:
        beside = f"<div {name}><p>{LONG}</p></div>"
        assert main_text.main_texts([f"{beside}<div><p>{LONG} {LONG}</p><p>{LONG}</p></div>"]) == [f"{LONG} {LONG}\n{LONG}"], name
        if name != "id=header":
            assert main_text.main_texts([f"<article><p>{LONG} {LONG}</p>{beside}</article>"]) == [f"{LONG} {LONG}"], name
    page = f"<div class=has-sidebar><article class=ad-free><div class=header><h1>Title</h1></div><div class=share-enabled><p>{LONG}</p></div></article></div>"
    assert main_text.main_texts([page]) == [f"Title\n{LONG}"]


def test_short_paragraphs_without_marked_article():
    lines = ["We met at the old mill on Sunday.", "Nobody had thought of bringing anything to eat.", "So we walked home again before it was dark."]
    page = "<ul><li><a>Home</a><li><a>News</a></ul>" + "".join(f"<p>{line}</p>" for line in lines) + "<ul><li><a>More</a><li><a>Terms</a></ul>"
    assert main_text.main_texts([page, "".join(f"<p>{line}</p>" for line in lines)]) == ["\n".join(lines)] * 2


def test_lists_of_links_in_an_article_are_menus():
    links = "<ul><li><a>Older post</a><li><a>Newer post</a><li><a>All posts here</a></ul>"
    assert main_text.main_texts([f"<article><p>{LONG}</p>{links}<p>{LONG} <a>See</a></p><p><a>Source of it</a></p></article>"]) == [
        f"{LONG}\n{LONG} See\nSource of it"]


def test_odd_pages(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "<article>cut &lt;b", "x"), (4, "<article>cut &lt;b", "x"), (None, "<![if x]><!-- ", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = main_text.extract_main_text(pages).collect()
    assert [r.text for r in got] == ["", "", "", "cut <b", "cut <b", ""]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_sample_pages_give_their_article(spark, data_root):
    source = f"{data_root}/sf0.01"
    html = {r.page_id: r.html for r in spark.read.parquet(f"{source}/pages.parquet").collect()}
    for row in main_text.page_texts(spark, source).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", html[row.page_id], re.S)[1]
        lines = re.split(r"</?(?:p|h1)>", article)
        want = [" ".join(unescape(re.sub(r"<[^>]*>", " ", line)).split()) for line in lines]
        assert row.text == "\n".join(line for line in want if line)
        assert row.n_chars == len(row.text)
