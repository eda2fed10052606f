"""Page text: broken mark-up, pages that mark no article, and repeated runs against a plain version."""

import random
import time
from collections import defaultdict

import pyarrow as pa
import pytest

from countwise.llm import pages


@pytest.mark.parametrize("piece", ["<a ", "<", "<a href=\"", "<a b='\">", "<!--", "<script", "<div>", "<div></p>", "</script", "<p =\"><q ='>", "<i class= "])
def test_a_megabyte_of_broken_tags_takes_seconds(piece):
    page = "<p>Before</p>" + piece * (1_000_000 // len(piece))
    start = time.monotonic()
    article, others = pages.page_blocks(page)
    assert time.monotonic() - start < 20 and not article and others[0] == "Before"


def test_quotes_only_matter_in_values():
    page = """<article><p title="a > b" data-x='>'>One</p><p it's>Two</p><p title = ">">3 < 4 <5 & a<b</p><p title="open>Four</p></article>"""
    assert pages.page_blocks(page)[0] == ["One", "Two", "3 < 4 <5 & a", "Four"]


def test_a_page_without_an_article_loses_what_its_marks_name():
    page = ("<body><header>Site</header><nav>Menu</nav><div class='menu'>Home</div><div><p>Own text of this page</p></div>"
            "<form>Sign up</form><footer>(c) 2024</footer>")
    assert pages.page_blocks(page) == ([], ["Own text of this page"])


def test_runs_on_several_pages_equal_a_plain_count(monkeypatch):
    monkeypatch.setattr(pages, "RUN", 3)
    chosen = random.Random(5)
    site = [[" ".join(chosen.choices("ab", k=chosen.randint(1, 9))) for _ in range(chosen.randint(1, 4))] for _ in range(30)]
    expected = defaultdict(set)
    for number, blocks in enumerate(site):
        for words in map(str.split, blocks):
            for at in range(max(len(words) - 2, 1)):
                expected[len(words) < 3, *words[at:at + 3]].add(number)
    found = pages._site_runs((pa.scalar("h"),), pa.table({"blocks": pa.array(site)}))
    assert sorted(found["pages"].to_pylist()) == sorted(map(len, expected.values()))
    assert len(set(found["run"].to_pylist())) == len(expected)


def test_small_and_large_sites(spark, monkeypatch):
    menu, end = "<div>Start page</div>", "<div>All words on this site may be used again by everyone for free</div>"
    rows = [(k, f"http://two.org/{k}", f"{menu}<div>Own words of page {k}, {'and more ' * k}</div>{end}") for k in range(2)]
    rows += [(9, "http://one.org/", "<div>Alone on its site</div>"), (10, "http://copy.org/1", "<p>Same text</p>"), (11, "http://copy.org/2", "<p>Same text</p>")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, host string, page int")
    for part in (pages.PART, 10):
        monkeypatch.setattr(pages, "PART", part)
        found = {row["page_id"]: row["text"] for row in pages.main_text(frame).collect()}
        assert found == {0: "Own words of page 0,", 1: "Own words of page 1, and more", 9: "Alone on its site", 10: "Same text", 11: "Same text"}


def test_notices_inside_articles_are_known_from_beside_others(spark):
    notice = "Read all of our news every morning in your own mail box, free of charge"
    quoted = "These words are quoted by five articles of this site and stand nowhere else on it"
    shared = "These words stand in two articles and are shown beside two others of the site"
    title = "A long title which the other pages of the site also show in their lists"
    rows = [(k, f"<article><h1>Title {k}</h1><p>Own words of page {k}<p>{notice}<p>{quoted}<p>{shared if k < 2 else k}</article>")
            for k in range(5)]
    rows += [(k, f"<aside><p>{notice}<p>{title}<p>Title 1<p>{shared}</aside><article>Own words of page {k}</article>")
             for k in range(5, 7)]
    rows = [(k, f"http://n.org/{k}", html) for k, html in [*rows, (9, f"<article><h1>{title}</h1></article>")]]
    rows += [(k, f"http://m.org/{k}", f"<article>{notice}</article>") for k in (7, 8)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {row["page_id"]: row["text"] for row in found.collect()} == {
        k: f"Title {k}\nOwn words of page {k}\n{quoted}\n{shared if k < 2 else k}" for k in range(5)} | {
        k: f"Own words of page {k}" for k in range(5, 7)} | {9: title, 7: notice, 8: notice}
