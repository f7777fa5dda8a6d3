"""Article extraction against pages that the test builds around a known article."""

import html
import itertools

import pytest

from foldgrade.llm.main_text import main_text, with_main_text

# Made-up prose.
LONG = ("The keeper of the old harbour light said that the storm was the worst in years, and that most of the boats "
        "had been tied up well before the wind turned to the north.")
OTHER = ("Am Morgen war der Hafen noch immer nicht zu erreichen, weil die Straße unter Wasser stand und der Damm an einer "
         "Stelle gebrochen ist.")
ARTICLE = ["Storm over the harbour", LONG, "Nobody was hurt.", OTHER, "“We were lucky” & glad", LONG.upper(), "More soon."]

BEFORE = [
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav>",
    f"<header><h2>The Daily Harbour</h2><p>{LONG}</p></header>",
    f"<div class='cookie-banner'>{LONG} <button>Accept</button></div>",
    f"<div class=ad>{OTHER}</div>",
    f"<div id='topAd'><p>{OTHER}</p></div>",
    f"<form action='/search'><label>Search the site</label><input name=q><p>{LONG[:150]}</p></form>",
    f"<!-- <p>{LONG}</p> --><script>var p = '</p><p>{LONG}</p>';</script><style>p {{ content: '{LONG}' }}</style>",
    f"<div style='display: none'>{LONG}</div>",
]
AFTER = [
    f"<aside><p>{LONG}</p></aside>",
    f"<section id='comments'><article class='comment'><p>{LONG}</p><p>I agree.</p></article></section>",
    f"<div class='sidebar'><h3>Weather</h3><p>{OTHER}</p></div>",
    "<div><a href='/1'>Ten boats that the storm could not move</a> <a href='/2'>Why the dam has to be higher than it was</a></div>",
    "<footer>&copy; The Daily Harbour</footer>",
]


def body(paragraphs, marked):
    inner = "".join(f"<{'h1' if not i else 'p'}>\n {html.escape(text)}</{'h1' if not i else 'p'}>" for i, text in enumerate(paragraphs))
    return f"<article class='post has-sidebar'>{inner}</article>" if marked else f"<div class='content'>{inner}</div>"


@pytest.mark.parametrize("before,after", [*itertools.product(range(len(BEFORE)), range(len(AFTER)))])
@pytest.mark.parametrize("marked", [True, False])
def test_only_the_article_stays(before, after, marked):
    page = f"<!DOCTYPE html><html><head><title>Storm</title></head><body class='no-ads'>{BEFORE[before]}{body(ARTICLE, marked)}{AFTER[after]}</body></html>"
    assert main_text(page) == "\n\n".join(ARTICLE)


def test_other_parts_within_the_article():
    page = (f"<main><h1>Storm</h1><p>{LONG}</p><div class='advert'>{OTHER}</div><p>It&#39;s over.</p>"
            f"<form><p>Get our letter</p><input></form><p>{OTHER}</p><div class='share-buttons'>Share this</div></main>")
    assert main_text(page) == "\n\n".join(["Storm", LONG, "It's over.", OTHER])


def test_short_articles_and_broken_markup():
    assert main_text("<nav><a href=/>Home</a></nav><article><h1>Gone</h1><p>Gone.</article><footer>About</footer>") == "Gone\n\nGone."
    assert main_text(f"<nav>Menu</nav><article><h1>A &lt;b&gt; c</h1><p><b>{LONG}<br><p>{OTHER} &am") == f"A <b> c\n\n{LONG}\n\n{OTHER} &am"
    assert main_text(f"<nav>Menu</nav><article><p>{LONG}<img alt=\"a > b\"> <a href='x'>there</a></p><p class='unclosed") == f"{LONG} there"
    assert main_text(f"<p>{LONG}</p><p>a&nbsp;\n\t b</p>") == f"{LONG}\n\na b"
    assert main_text(LONG) == LONG


def test_language_without_listed_stop_words():
    text = "Сторож старого маяка сказал, что такой бури не было много лет и что почти все лодки успели привязать заранее."
    assert main_text(f"<ul><li><a href='/'>Новости</a></li></ul><div><h1>Буря</h1><p>{text}</p></div>") == f"Буря\n\n{text}"


def test_table_of_pages(spark):
    long_page = "<article>" + f"<p>{LONG}</p>" * 10_000 + "</article>"
    rows = [(1, "u", None, "old"), (2, None, "", "old"), (None, "u", f"<p>{LONG}</p>", None), (None, "u", f"<p>{LONG}</p>", None),
            (3, "u", long_page, "old"), (4, "u", "<nav>Home</nav>", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): r.text for r in with_main_text(pages).collect()}
    assert with_main_text(pages).columns == ["page_id", "url", "text"]
    assert with_main_text(pages).count() == len(rows)
    assert got == {(1, "u"): "", (2, None): "", (None, "u"): LONG, (3, "u"): "\n\n".join([LONG] * 10_000), (4, "u"): ""}
    assert with_main_text(pages.limit(0)).count() == 0
