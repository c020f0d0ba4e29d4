"""What belongs to a page's text, on small made-up pages."""

import pyarrow as pa
import pytest

from sigmawatch.llm import html_text

PAGES = {
    '<article><p data-id="menu">real text</p></article>': "real text",
    '<article><p class="notice">Ad text<p>Real text<div>more</div></article>': "Real text more",
    '<article><section id="related-work">Prior art</section><div class="site-footer">x</div></article>': "Prior art",
    "<main><ul><li class=ad>buy<li>one<li>two</ul></main>": "one two",
    "<article><table><tr><td class='share-buttons'>x<td>kept<tr><td>next</table></article>": "kept next",
    "<article><ul><li>a<ul><li class='ads'>no</ul><li>b</ul>c</article>": "a b c",
    '<article>a<div class="wide ad">x<p>y</div>b</article>': "a b",
    "<article><header>Title</header>1 &lt; 2<aside>x</aside></article><footer>f</footer>": "Title 1 < 2",
    "<article><dl><dt>term<dd class='comments'>x<dt>next</dl></article>": "term next",
    "": "",
}


@pytest.mark.parametrize("source", list(PAGES))
def test_article_text(source):
    article, rest = html_text.page_blocks(source)
    assert " ".join(article) == PAGES[source] and not rest


def test_pages_table(spark):
    rows = [(n, f"http://x.net/{n}", source, "old", "h") for n, source in enumerate(PAGES)] + [(99, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, _host string")
    got = {r.page_id: r.text for r in html_text.main_texts(pages).collect()}
    assert got == dict(enumerate(PAGES.values())) | {99: ""}
    assert html_text.main_texts(pages.limit(0)).count() == 0


def _story(n, length=30):
    return " ".join(f"w{n}x{i}" for i in range(length))


def test_notice_inside_articles_of_a_large_host(spark):
    notice = "read all our stories every day for one small price"
    quote = "a quote that only some of the pages share word for word"
    rows = [(n, f"http://big.net/{n}", f"<article><p>{_story(n)}<p>{notice if n % 10 else quote}<p>end {n}</article>")
            for n in range(900)]
    rows += [(1000 + n, "http://big.net/copy", f"<article>{_story('copy')}</article>") for n in range(1200)]
    rows += [(3000 + n, f"http://small.net/{n}", f"<article>{_story(n)} {quote}</article>") for n in range(3)]
    rows += [(4000 + n, f"http://alike.net/{n}", f"<article><p>{_story('same')}<p>{_story(n, 9)}</article>")
             for n in range(20)]
    rows += [(5000, "http://big.net/short", f"<article><p>{notice}<p>short</article>")]
    got = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    want = {n: f"{_story(n)} end {n}" if n % 10 else f"{_story(n)} {quote} end {n}" for n in range(900)}
    want |= {1000 + n: _story("copy") for n in range(1200)}
    want |= {3000 + n: f"{_story(n)} {quote}" for n in range(3)} | {
        4000 + n: f"{_story('same')} {_story(n, 9)}" for n in range(20)}
    assert got == want | {5000: "short"}


def test_runs_shared_by_texts_against_all_windows():
    texts = [" ".join("abc"[(i * i * n + i // 7) % 3] for i in range(5 + 9 * n)) for n in range(12)]
    windows = {}
    for n, text in enumerate(texts):
        tokens = text.split(" ")
        for i in range(len(tokens) - html_text.RUN_TOKENS + 1):
            windows.setdefault(" ".join(tokens[i : i + html_text.RUN_TOKENS]), set()).add(n)
    for least in (0, 1, 4):
        got = {run: rest for run, *rest in zip(*html_text.shared_runs(pa.array(texts), least))}
        assert got == {run: [len(found), sum(5 + 9 * n for n in found)]
                       for run, found in windows.items() if len(found) > least}
