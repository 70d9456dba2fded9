"""Parts of web pages that are not main text, on pages made up for these tests."""

from __future__ import annotations

from pricelens.llm.page_text import extract_main_text, marked


def test_any_part_of_a_name_marks():
    for name in ("reader-comments", "post_comments", "site-footer", "site-header", "comments-list", "page-sidebar left"):
        assert marked(f' class="{name}"'), name
    for name in ("no-sidebar", "has-comments", "with-footer", "content-with-sidebar", "entry-header", "story"):
        assert not marked(f' class="{name}"'), name


def texts(spark, pages: list[str | None], host: str = "example.org") -> list[str]:
    rows = spark.createDataFrame([(k, f"https://{host}/{k}", page, 1) for k, page in enumerate(pages)], "page_id long, url string, html string, key int")
    return [r.text for r in sorted(extract_main_text(rows.repartition(3)).collect())]


def test_equal_pages_keep_their_article(spark):
    page = "<html><body><div><p>The only article</p><p>of this site.</p></div></body></html>"
    assert texts(spark, [page] * 12) == ["The only article of this site."] * 12


def test_what_surrounds_many_articles_is_removed(spark):
    """No tag or class name says what is menu, notice or footer here."""
    def page(k: int) -> str:
        notice = "<div><p>We moved to a new building.</p></div>" if k % 3 == 0 else ""
        return (f"<div><span>Home</span> <span>Maps</span></div>{notice}<div><p>Article number {k}</p><p>tells about {k * 7} things.</p></div>"
                "<div>Printed in Utopia</div>")

    assert texts(spark, [page(k) for k in range(60)]) == [f"Article number {k} tells about {k * 7} things." for k in range(60)]


def test_deep_and_broken_pages(spark):
    got = texts(spark, ["<div>" * 5000 + "deep", "<p title=it's>Hello there</p><p>more isn't</p>", "a < b &amp; c <i>d", None, ""])
    assert got == ["deep", "Hello there more isn't", "a < b & c d", "", ""]


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
