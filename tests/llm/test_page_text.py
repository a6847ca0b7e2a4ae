"""Main text of pages with unusual markup. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from tessera.llm.page_text import extract_main_text, main_text, page_lines


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<article><h1>T</h1><p class="notice">Note<p>First part.<p>Second part.</article>', "T First part. Second part."),
        ("<article><ul><li class=ad>Buy<li>First <b>part</b>.<li>Second</ul>End</article>", "First part. Second End"),
        ("<article><table><tr><td>a<td class=ad>b<td>c<tr><td>d</table></article>", "a c d"),
        ('<article><div class="search-results-study">Body</div><div class="search-box">Find</div></article>', "Body"),
        ('<div class="related-articles"><div><p>One<p>Two</div></div>Rest', "Rest"),
        ("<nav><ul><li>Menu</nav><p title=don't>One</p> <p title='a > b'>Two</p>", "One Two"),
        ("<p>One</div></p></article>Two<br/>Three<", "One Two Three<"),
    ],
)
def test_unclosed_elements_and_labels_keep_the_text(page, text):
    assert main_text(page_lines(page), []) == text


def test_an_article_mark_on_a_card_is_not_believed(spark):
    page = "<div>Our site</div><div><p>The body of page number {0}.</p><p>It goes on for {0} lines.</p></div><article>Next: {0}</article>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(6)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert [r.text for r in sorted(found)] == [f"The body of page number {i}. It goes on for {i} lines. Next: {i}" for i in range(6)]


def test_template_lines_in_marked_articles_go_but_copies_stay(spark):
    page = "<article><p>Get our weekly letter</p><p>Page number {0} tells its own story.</p><p>It goes on for {0} lines.</p></article>"
    copy = "<article><p>A story that many pages tell in the same words.</p><p>Seen {0} times</p></article>"
    rows = [(i, f"http://{host}.org/{i}", html.format(i)) for host, html in (("a", page), ("b", copy)) for i in range(6)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    texts = {r.url: r.text for r in found}
    for i in range(6):
        assert texts[f"http://a.org/{i}"] == f"Page number {i} tells its own story. It goes on for {i} lines."
        assert texts[f"http://b.org/{i}"] == f"A story that many pages tell in the same words. Seen {i} times"


@pytest.mark.parametrize("part", ["<svg", '<a "', "<!", "<!--", "</p", "<p><b>", "<li><div>", '<td class="ad">', "<script>", "&#"])
def test_broken_pages_take_little_time(part):
    begin = time.process_time()
    page_lines(part * (100_000 // len(part)))
    assert time.process_time() - begin < 1


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string, text int")).count() == 0
