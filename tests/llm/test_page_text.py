"""Pages in these tests are made up."""

from __future__ import annotations

import html
import re

import pytest

from cashlane.llm import page_text
from cashlane.llm.page_text import extract_text, main_text, page_texts


@pytest.mark.parametrize(("source", "text"), [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("a < b <i>c</i>d", "a < b cd"),
    ("<nav>menu</nav><article><h1>T&eacute;l</h1><p>one<br>two\n <b>three<p>four</article><footer>foot</footer>", "Tél\none two three\nfour"),
    ("<header>top</header><div class='side-bar sidebar'>x</div><p>body<script>var a='<p>no</p>'</script> text", "body text"),
    ("<body class='has-sidebar'><div id=header><main><p>in</p><aside>out</aside><form>out</form></main></div>", "in"),
    ("<article><p>a</p><div class='ad'>buy</div><ul><li>1<li>2</ul></article><section class=comments><article>reader</article></section>", "a\n1\n2"),
    ("<article><section id=discussion class='level2 discussion'><h2 id=related-work>Related work</h2><p>a</p></section>"
     "<h2 id=search>Search</h2><h2 id='comments'>Comments</h2><section id=ad-hoc-networks>b</section></article>",
     "Related work\na\nSearch\nComments\nb"),
    ("<article><p>a</p><div id=comments>x</div><div class='ad-slot'>x</div><div role=search>x</div><div id=ad-1>x</div></article>", "a"),
    ("<div class=related>x</div><article>a</article>", "a"),
    ("<article><div class=header><h1>T</h1></div><p>a</p><div class=advertisement><h3>Buy now</h3>x</div><div class=discussion>I liked it</div>"
     "<section class=discussion><h3>12 comments</h3>x</section><div class='cookie-notice'>x</div><div class=share>x</div>"
     "<div class=discussion><h2>Discussion</h2><p>b</p></div></article>", "T\na\nDiscussion\nb"),
    ("<p>a</p>" + "<a " * 400_000, "a\n" + ("<a " * 400_000).strip()),
    ("<p>a</p><!-- > --" + '<a ">" ' * 100_000, "a"), ("<p>a</p>b <!-- c", "a\nb"),
    ("<article><p>As <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation encoding='application/x-tex'>x = 1</annotation>"
     "</semantics></math> holds</p></article>", "As x=1 holds"),
    ("<article><p title='a>b'>x</p><!-- <p>no</p> --><style>p{}</style></article>", "x"),
    ("<article>unclosed <p>end <script>never closed", "unclosed\nend"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ("<p>" + "long " * 100_000 + "</p>", ("long " * 100_000).strip()),
])
def test_main_text(source, text):
    assert main_text(source) == text


def site(spark):
    rows = []
    for i in range(12):
        body = "".join(f"<p>story {i} part {j}</p>" for j in range(i % 4 + 1))
        rows.append((i, f"http://site.test/{i}", f"<div class=a>Same welcome</div><div class=b>{body}</div><div class=c>Imprint {i % 2}</div>"))
        rows.append((100 + i, f"http://other.test/{i}", "<div class=a>Same welcome</div>" if i < 2 else "<div class=b>own</div>"))
    return spark.createDataFrame([*rows, (200, None, None), (201, "http://site.test/x", "")], "page_id long, url string, html string")


@pytest.mark.parametrize("limit", [100_000, 0])
def test_branches_that_a_site_repeats_are_cut(spark, monkeypatch, limit):
    monkeypatch.setattr(page_text, "BROADCAST_BRANCHES", limit)
    texts = {r.page_id: (r.text, r.n_chars) for r in extract_text(site(spark).selectExpr("*", "'x' AS host")).collect()}
    for i in range(12):
        text = "\n".join(f"story {i} part {j}" for j in range(i % 4 + 1))
        assert texts[i] == (text, len(text))
    assert texts[100] == ("Same welcome", 12) and texts[200] == texts[201] == ("", 0) and len(texts) == 26


@pytest.mark.parametrize(("source", "text"), [
    ("<body><div>welcome</div><div>article {i}</div><div>imprint</div></body>", "article {i}"),
    ("<article><section>part {i}</section><section>more {i}</section><section>the end</section></article>", "part {i}\nmore {i}"),
])
def test_branches_alike_in_path_and_names_are_judged_one_by_one(spark, source, text):
    pages = [(i, f"http://site.test/{i}", source.replace("{i}", str(i))) for i in range(8)]
    odd = source.replace("welcome", "a guest's story").replace("the end", "a last word").replace("{i}", "8")
    rows = extract_text(spark.createDataFrame([*pages, (8, "http://site.test/8", odd)], "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in rows}
    assert [texts[i] for i in range(8)] == [text.replace("{i}", str(i)) for i in range(8)]
    assert "a guest's story\narticle 8" in texts[8] or "more 8\na last word" in texts[8]


def test_empty_table(spark):
    assert extract_text(site(spark).limit(0)).count() == 0


def test_sample_pages(spark, odd_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    rows = page_texts(spark, odd_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in blocks]
        assert r.text == "\n".join(filter(None, lines)) and r.n_chars == len(r.text)
