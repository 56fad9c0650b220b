"""The pages of these tests are made up."""

import math
import random

import pytest

from lifetable.llm import site_style_tree as t

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<header>Site</header><nav><ul><li><a href="/a>b">Menu</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies</div><div id=sidebar-2><p>Side</div><div class="ad"><p>Buy</p></div>
<article class="post"><header><h1>A &amp; B&nbsp;&#233;</h1></header><p>One <b>two
  three</b>.<p>Four<br>five<script>var x="</p>";</script><ul><li>x<li>y</ul><table><tr><td>1<td>2</table>
<form><input name=q><label>Mail</label></form><div class="comments"><p>First!</p></div></article>
<aside>More</aside><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("  \n ", ""), ("no markup  at\nall &lt;", "no markup at all <"), (ARTICLE, "A & B é\nOne two three.\nFour five\nx\ny\n1\n2"),
    ("<p>open <i>never closed <p>next</b></div> end", "open never closed\nnext end"), ("<nav>only a menu</nav>", ""), ("a < b and <3 c", "a < b and <3 c"),
    ("<div class='content-sidebar-wrap'><main><article><header class='entry-header'><h1>Title</h1></header><p>Story</article></main><div class=sidebar>Side</div></div>", "Title\nStory"),
    ("<form><div class=sidebar><article><div class=header><h1>Title</h1></div>Story</article></div></form>", "Title\nStory"),
    ("<div><p>The story</div><article><p>A teaser</article>", "The story\nA teaser"),
    ("<title-block>Named</title-block><p>kept<script-note>!</script-note>", "Named\nkept!"), ("<p title='don't'>Story</p>", "Story"), ('<p>a<img alt="5" disk">b</p>', "ab"),
    ("<div class=site-header>Site</div><p data-id='comments'>Story</p><ol class='comment-list'><li>First!</ol><div id='comments-area'>Second</div>", "Story"),
    ("<div class='no-sidebar'>kept</div>", "kept"), ("<p a='unfinished", "<p a='unfinished"), ("<!-- open", ""),
])
def test_text_of_single_pages(html, text):
    assert t.page_text(html) == text


def site(host, n, copies=1):
    unmarked = '<div class="box"><span>Join us today</span> for more</div>'
    return [(f"https://{host}/{k}", f"<body>{unmarked}<div><p>Story {k // copies} of {host}</p><p>Shared line</p></div>{unmarked}</body>") for k in range(n)]


def test_what_a_site_repeats_is_cut(spark):
    rows = site("Big.example.com", 40) + site("small.example.com", 3) + [(None, "<p>a</p>"), ("https://big.example.com/x", None), ("mailto:x", "<p>" + "b " * 200_000)]
    pages = spark.createDataFrame([(k, u, h, "x") for k, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in t.extract_main_text(pages.repartition(5)).collect()}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got.values())
    assert [got[k].text for k in range(40)] == [f"Story {k} of Big.example.com\nShared line" for k in range(40)]
    assert got[41].text == "Join us today for more\nStory 1 of small.example.com\nShared line\nJoin us today for more"
    assert (got[43].text, got[44].text, got[45].n_chars) == ("a", "", 399_999)
    assert t.extract_main_text(pages.limit(0)).count() == 0


def test_repeated_articles_stay(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>The same story</p></article>"
    pages = spark.createDataFrame([(7, "https://a.example.com/", page)] * 30, "page_id int, url string, html string")
    assert {r.text for r in t.extract_main_text(pages).collect()} == {"Title\nThe same story"}


def test_copies_of_a_page_do_not_make_it_boilerplate(spark):
    def page(story):
        return f"<body><div class='box'><span>Join us</span></div><article><div><p>{story}</p></div><ul><li>Fact on {story}</li></ul></article></body>"

    stories = ["Copied story"] * 60 + [f"Story {k}" for k in range(12)]
    pages = spark.createDataFrame([(k, f"https://a.example.com/{k}", page(x)) for k, x in enumerate(stories)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in t.extract_main_text(pages.repartition(4)).collect()}
    assert got == {k: f"{x}\nFact on {x}" for k, x in enumerate(stories)}


def test_menus_of_ever_other_links_are_cut(spark):
    """No two pages show the same menu, but its links come from one list."""
    def page(k):
        menu = "".join(f"<li><a href='/{x}'>Topic {x}</a></li>" for x in range(12) if k >> x % 6 & 1 or x == k % 12)
        return f"<body><div><ul>{menu}</ul></div><div><p>Story {k}</p><p>More on {k}</p></div></body>"

    pages = spark.createDataFrame([(k, "https://a.example.com/", page(k)) for k in range(64)], "page_id int, url string, html string")
    assert {r.page_id: r.text for r in t.extract_main_text(pages).collect()} == {k: f"Story {k}\nMore on {k}" for k in range(64)}


def test_importance_matches_its_definition(spark, monkeypatch):
    """Boxes of random texts on random pages, each box with one run of text."""
    draw = random.Random(3)
    pages = [{f"box{chr(97 + b)}": f"text {draw.randrange(1 + 3 * b)}" for b in range(8) if draw.random() < 0.8} for _ in range(60)]
    rows = [("h", "".join(f"<div class={name}>{text}</div>" for name, text in page.items())) for page in pages]
    expected = set()
    for name in {n for page in pages for n in page}:
        different = [page[name] for page in {tuple(p.items()): p for p in pages}.values() if name in page]
        m = len(different)
        shared = 0.9 * sum(math.log(different.count(x)) for x in different) / m + 0.1 * math.log(m)
        if 1 - shared / math.log(m + 8) < 0.3:
            expected.add(t.parse(f"<div class={name}>")[0][1].path)
    got = t.low_importance_nodes(spark.createDataFrame(rows, "host string, html string").repartition(3)).collect()
    assert 0 < len(expected) < 8 and {path for r in got for path in r.cut} == expected
    whole = spark.createDataFrame([(k, "https://h/", html) for k, (_, html) in enumerate(rows)], "page_id int, url string, html string")
    small = sorted(map(tuple, t.extract_main_text(whole).collect()))
    monkeypatch.setattr(t, "MAX_BROADCAST_NODES", 0)
    assert sorted(map(tuple, t.extract_main_text(whole).collect())) == small
