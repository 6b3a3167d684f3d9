"""Site templates and broken markup on made-up pages."""

from __future__ import annotations

from collections import defaultdict

from schedlens.llm import page_text


def test_only_recurrence_tells_the_template(spark):
    """Boxes with harmless names go where ten different pages of the host have them, on hosts of any size."""
    page = "<body><div class=intro>Welcome to our <i>site</i></div>{}<p>Text {}</p></body>"
    box = "<section>Seen on few pages</section>"
    rows = [(i, f"http://large/{i}", page.format(box if i < 12 else "", i)) for i in range(400)]
    rows += [(1000 + i, f"http://small/{i}", page.format(box, i)) for i in range(9)]
    rows += [(2000 + i, f"http://copies/{i}", page.format(box, "the same")) for i in range(30)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = defaultdict(lambda: defaultdict(set))
    for _, url, html in rows:
        for name in ("Welcome to our site", "Seen on few pages"):
            if name.split(" on ")[0].split(" to ")[0] in html:
                pages[url.split("/")[2]][name].add(html)
    for row in page_text.extract_main_text(table).collect():
        host, html = row.url.split("/")[2], rows[[r[0] for r in rows].index(row.page_id)][2]
        expected = [name for name, found in pages[host].items() if html in found and len(found) < 10]
        assert row.text.split("\n")[:-1] == expected
        assert row.text.split("\n")[-1] == "Text " + html.split("Text ")[1].split("<")[0]


def _text(html: str) -> list[str]:
    return [block["text"] for block in page_text.read_page(html)[3]]


def test_quotes_only_open_a_value_after_an_equals_sign():
    assert _text("<p>One</p><a title=Bob's href=x>Two</a><p>Three's</p><p>Four</p>") == ["One", "Two", "Three's", "Four"]
    assert _text("<a title=\"a > b\" alt = 'c > d'>x</a><p class=a=b>y</p>") == ["x", "y"]


def test_names_do_not_remove_what_stands_in_an_article():
    article = "<article><div class='ad-hoc related-work'>Kept</div><nav>Gone</nav></article>"
    assert _text(article) == ["Kept"] and _text("<div class=ad>Gone</div><p>Kept") == ["Kept"]


def test_no_pages_repeated_rows_and_other_columns(spark):
    table = spark.createDataFrame([(None, None, None, 1), (1, "u", "<p>a", 2), (1, "u", "<p>a", 2)], "page_id long, url string, html string, row int")
    assert sorted(r.text for r in page_text.extract_main_text(table).collect()) == ["", "a", "a"]
    assert page_text.extract_main_text(table.limit(0)).count() == 0
