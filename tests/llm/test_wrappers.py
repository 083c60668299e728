"""Test wrapper induction and main text extraction. All pages are synthetic."""

import random

import pytest

from millrace.llm.dom import match_trees, parse
from millrace.llm.wrappers import Wrapper, extract_main_text, induce_wrappers
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support.tables import assert_same_rows, frame, collect_rows


def pages(spark, rows):
    return frame(spark, "page_id bigint, url string, html string", rows)


def generate_non_semantic_pages(count: int) -> list[tuple[str, str]]:
    """Return (HTML, expected article text) pairs for pages with no semantic markup."""
    rng, site_pages = random.Random(0), []
    about_text = generate_prose(rng, 60)
    adverts = [generate_prose(rng, 40) for _ in range(2)]
    for page_id in range(count):
        blocks = [
            generate_prose(rng, 1),
            *(generate_prose(rng, 4) for _ in range(rng.randint(2, 6))),
            "A line in every article.",
        ]
        cookie_banner = "<div class=k>We use biscuits.</div>" * (page_id % 2)
        body = "".join(f"<p>{block}" for block in blocks[1:])
        html = (
            f"{cookie_banner}<div><p>{about_text}</p></div><div class=x><div class=y><h2>{blocks[0]}</h2>"
            f"<div class=z>{adverts[page_id % 2]}</div>{body}<div>Tell your friends</div></div>"
            f"<div class=w><p>{generate_prose(rng, 2)}</p></div></div><div>Page made in {page_id} ms</div>"
        )
        site_pages.append((html, "\n".join(blocks)))
    return site_pages


def assert_articles_extracted(spark, site_pages: list[tuple[str, str]]) -> None:
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, (html, _) in enumerate(site_pages)
    ]
    actual = dict(collect_rows(extract_main_text(pages(spark, rows)).drop("url")))
    mismatched_ids = [
        page_id
        for page_id, (_, text) in enumerate(site_pages)
        if actual[page_id] != text
    ]
    assert len(mismatched_ids) == 0


def test_tree_matching_preserves_order_and_hierarchy():
    left = parse(
        "<div class=a><p>1</div><ul><li>2</ul><div class=b><h2>3</h2><p>4</div>"
    )
    right = parse("<div class=b><h2>5</h2><p>6</div><div class=a><p>7</div>")
    assert sorted(node.label for node, _ in match_trees(left, right)) == [
        "body",
        "div.b",
        "h2",
        "p",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "bare  text &amp; more&nbsp;&#x263A; &lt;p&gt; AT&T",
            "bare text & more ☺ <p> AT&T",
        ),
        ("<p>a<b>b</b> <i>c\n d<p>e<br>f<ul><li>g<li>h</ul>i", "ab c d\ne\nf\ng\nh\ni"),
        (
            '<title>t</title><style>p{}</style><script>a="</p>"</script><!-- c --><p>x<p hidden>y<p>z',
            "x\nz",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><main><article><header><h1>H</h1></header><p>x</p>"
            "<div class='ad-slot'>a</div><p>y<button>b</button></p><form>f</form></article><section id=comments>"
            "<article><p>a very long reader comment</p></article></section></main><aside>s</aside><footer>f</footer>",
            "H\nx\ny",
        ),
        (
            "<form><div class=has-sidebar><h1>H</h1><p>the text</p></div></form>",
            "H\nthe text",
        ),
        (
            "<div class='post tag-social'><div class=entry-header><h2>H</h2></div><p>text</p></div>",
            "H\ntext",
        ),
        (
            "<div><h1>H</h1></div><div><p>the long text</p></div><div><a href=/>Home</a></div>",
            "H\nthe long text",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><blockquote><p>d</blockquote></article>",
            "a\nb\nc\nd",
        ),
        (
            "<section><h2>a</h2><p>b</section><section><p>the longer part</section>",
            "a\nb\nthe longer part",
        ),
        ("<![bad[ x ]]></div></p>a < b", "a < b"),
        (
            "<P title='a > b' CLASS = \"x\">one<SCRIPT>no</Script ><svg/> two</P><p class=AD>no</p><!-- open",
            "one two",
        ),
        pytest.param("&#" + "9" * 5000 + ';<p title="open', "\ufffd", id="endless"),
    ],
)
def test_extracts_text_from_markup_without_template(html, text):
    assert Wrapper(None).extract(parse(html)) == text


def test_learns_constant_and_rotating_slots_and_generalizes_to_unseen_pages(spark):
    site_pages = generate_non_semantic_pages(50)
    rows = [
        (page_id, f"https://Example.org:8080/{page_id}", html)
        for page_id, (html, _) in enumerate(site_pages)
    ]
    assert Wrapper(None).extract(parse(site_pages[0][0])) != site_pages[0][1]
    wrappers = induce_wrappers(pages(spark, rows[:30] + rows[:1] * 300))
    assert collect_rows(wrappers.select("host")) == [("example.org",)]
    actual = extract_main_text(pages(spark, rows), wrappers).drop("url")
    assert_same_rows(
        actual, [(page_id, text) for page_id, (_, text) in enumerate(site_pages)]
    )


def test_learns_all_recurring_layouts_when_variants_of_one_dominate(spark):
    rng, site_pages = random.Random(2), []
    for num_sections in [*range(1, 21)] * 5:
        sections = [
            (generate_prose(rng, 1), generate_prose(rng, 3))
            for _ in range(num_sections)
        ]
        body = "".join(
            f"<h2>{heading}</h2><p>{paragraph}</p>" for heading, paragraph in sections
        )
        site_pages.append(
            (
                f"<div>{body}</div>",
                "\n".join(block for section in sections for block in section),
            )
        )
    for css_class in "abcdefghijklmnopqrst":
        about_text = generate_prose(rng, 40)
        for headline, paragraph in (
            (generate_prose(rng, 1), generate_prose(rng, 3)) for _ in range(4)
        ):
            article = f"<div class={css_class}><h1>{headline}</h1><p>{paragraph}</p><div>Tell your friends</div></div>"
            site_pages.append(
                (f"<div><p>{about_text}</p></div>{article}", f"{headline}\n{paragraph}")
            )
    assert_articles_extracted(spark, site_pages)


def test_learns_template_across_entire_large_page(spark):
    site_pages = []
    for page_id in range(4):
        blocks = [f"Line {line} of article {page_id}" for line in range(700)]
        site_pages.append(
            (
                "".join(
                    f"<p>{block}</p><div>Tell your friends</div>" for block in blocks
                ),
                "\n".join(blocks),
            )
        )
    assert_articles_extracted(spark, site_pages)


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    ("copies", "edited"),
    [
        ([950] + [1] * 50, False),
        ([950] + [1] * 50, True),
        ([30] * 12, False),
        ([40], False),
    ],
    ids=["one hot article", "near copies", "all copied", "only one article"],
)
def test_duplicate_articles_with_different_menus_and_dates_are_not_boilerplate(
    spark, copies, edited, box
):
    rng, site_pages = random.Random(3), []
    for count in copies:
        headline, first_paragraph, subheading, second_paragraph, list_item = (
            generate_prose(rng, num_sentences) for num_sentences in (1, 8, 1, 5, 1)
        )
        for page_id in range(len(site_pages), len(site_pages) + count):
            blocks = [
                headline,
                f"Fetched at second {page_id}",
                first_paragraph + f" Edit {page_id}." * edited,
                subheading,
                second_paragraph,
            ]
            article = (
                "<h1>{}</h1><address>{}</address><p>{}</p><h2>{}</h2><p>{}</p>".format(
                    *blocks
                )
            )
            if count > 1 and not edited:
                article = f"{article}<ul><li>{list_item}</ul>"
                blocks = [*blocks, list_item]
            html = f"<nav>{generate_prose(rng, 3)}</nav><{box}>{article}</{box}><footer>{generate_prose(rng, 3)}</footer>"
            site_pages.append((html, "\n".join(blocks)))
    assert_articles_extracted(spark, site_pages)


def test_removes_unmarked_comments_even_when_longer_than_article(spark):
    rng, rows, expected = random.Random(1), [], []
    for page_id in range(24):
        headline, *paragraphs = blocks = [
            generate_prose(rng, 1),
            *(generate_prose(rng, 4) for _ in range(3)),
        ]
        comments = (
            f"<div class=r><h4>Reader {rng.random()}</h4><p>{generate_prose(rng, 2)}</div>"
            for _ in range(page_id)
        )
        article = f"<div class=x><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</div>"
        rows.append(
            (
                page_id,
                "https://example.org/",
                f"{article}<div class=y>{''.join(comments)}</div>",
            )
        )
        expected.append((page_id, "\n".join(blocks)))
    assert_same_rows(extract_main_text(pages(spark, rows)).drop("url"), expected)


def test_div_wrapped_paragraphs_are_not_misclassified_as_comments():
    paragraphs = [
        f"Paragraph {i} of the article, in a box of its own." for i in range(20)
    ]
    body = "".join(f"<div class=r><p>{paragraph}</div>" for paragraph in paragraphs)
    header = "<h1>H</h1><p>A summary that is a little longer than a paragraph of the article."
    about_text = "Author. " * 40
    html = f"<div class=x>{header}</div><div class=y>{body}</div><div class=z><p>{about_text}</div>"
    assert Wrapper(None).extract(parse(html)) == "\n".join(["H", *paragraphs])


def test_returns_one_row_per_edge_case_page(spark):
    long_text = [f"Block {i}" for i in range(6000)]
    cases = [
        (1, None, "<p>no url", "no url"),
        (2, "http://a.example/", None, ""),
        (3, "http://a.example/", "", ""),
        (None, "::not a url", "<p>no id", "no id"),
        *[(4, "http://b.example/", "<article><p>repeated</article>", "repeated")] * 4,
        *[
            (
                5,
                "http://c.example/",
                f"<nav>{menu}</nav><h1>One</h1><p>article",
                "One\narticle",
            )
            for menu in range(4)
        ],
        (6, "http://d.example/", "<div>" * 5000 + "deep<script>x</script>", "deep"),
        (
            7,
            "http://e.example/",
            "".join(f"<div>{block}</div>" for block in long_text),
            "\n".join(long_text),
        ),
    ]
    actual = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:3] for case in cases]))
    )
    assert_same_rows(actual, [(page_id, url, text) for page_id, url, _, text in cases])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(pages(spark, []))) == []
