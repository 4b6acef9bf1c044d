"""Tests that main text extraction removes boilerplate identified by markup or by repetition within a host."""

import html
import re

from tablewarden.llm import queries
from tablewarden.llm.corpus import SCHEMAS
from tablewarden.llm.templates import extract_main_text
from tests.llm.support import prose, with_conflicting_columns
from tests.support import frame, read_input_rows, collect_sorted

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "bare &amp; <i>pl</i>ain &#x1F600;&nbsp;\n text": "bare & plain 😀 text",
    "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>one<p>two<br>three": "one\ntwo\nthree",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table></div>": "a\nb\nc\nd\ne\nf",
    "<header>h</header><nav>n</nav><p>kept</p><aside>a</aside><form>f<input></form><footer>f": "kept",
    "<div id=cookie-bar>c</div><div class='x ad'>a</div><div class=shadow>kept</div><ol class=comments><li>c": "kept",
    "<div><a href=/a>Home</a> <a href=/b>About us</a></div><p>See <a href=/c>this long link</a>": "See this long link",
    "<p>teaser</p><article><header><h1>Title</h1></header>body<div class=share>s</div></article>": "Title\nbody",
    "<body class='has-sidebar'><form><main><p>kept</p><p hidden>h<p style='display: none'>h</main></form>": "kept",
    "<p>a <span class=ad>buy</span>b <![if x]>c<button><div>press</div></button> d</p>": "a b c d",
    "<body class='comments-open'><div class=sidebar-layout><article>kept</article></div>": "kept",
    "<main><article>kept</article><div id=comments><article>a reader's long reply</article></div></main>": "kept",
    "<div>deep " * 3000: "\n".join(["deep"] * 3000),
}


def extract_page_texts(spark, pages):
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(page_id, *page) for page_id, page in enumerate(pages)],
    )
    return [
        text
        for _, text in collect_sorted(
            extract_main_text(with_conflicting_columns(pages_df)), "page_id", "text"
        )
    ]


def unmarked_page(article):
    header = "<div class=a1><div>Daily Example</div><p>Since long ago</p></div>"
    footer = "<p>All rights reserved</p>"
    return f"<body>{header}<div class=a2><p>{article}</p>{footer}</div></body>"


def test_single_page_host_uses_only_markup_rules(spark):
    assert extract_page_texts(
        spark, [(None, page) for page in SINGLE_PAGE_CASES]
    ) == list(SINGLE_PAGE_CASES.values())


def test_removes_unmarked_subtrees_only_when_repeated_within_host(spark, as_if_large):
    articles = [prose(i, 5) for i in range(12)]
    urls = [f"https://user@News.example:8080/{i}" for i in range(9)] + [
        "http://news.example?page=9"
    ]
    actual = extract_page_texts(
        spark,
        zip([*urls, "http://other.example/", "no url"], map(unmarked_page, articles)),
    )
    assert actual[:10] == articles[:10]
    assert actual[10:] == [
        f"Daily Example\nSince long ago\n{article}\nAll rights reserved"
        for article in articles[10:]
    ]


def test_removes_boilerplate_for_each_layout_within_host(spark, as_if_large):
    layouts = [
        "<main><p>{}</p><div class=a1>Sports desk</div></main>",
        "<div class=a1>Weather desk</div><div class=a2><p>{}</p></div>",
        "<main><p>Travel desk</p><p>{}</p></main>",
        *["<article><p>{}</p><p>Science desk</p></article>"] * 2,
    ]
    articles = [prose(i, 30) for i in range(1100)]
    pages = [
        *map(str.format, layouts * 10, articles),
        *map("<p>{}".format, articles[50:]),
    ]
    assert (
        extract_page_texts(spark, [("//small.example", page) for page in pages[:50]])
        == articles[:50]
    )
    assert (
        extract_page_texts(spark, [("//large.example", page) for page in pages])[:3]
        == articles[:3]
    )


def test_removes_frequent_notice_but_preserves_common_text_within_articles(spark):
    article_lines = [
        [prose(i, 20), *["It was late."] * (i % 2), prose(i + 40, 20)]
        for i in range(40)
    ]
    notices = ["<p>Prices may change."] * 34 + [""] * 6
    pages = [
        ("//shop.example", f"<main><p>{'<p>'.join(lines)}{notice}")
        for lines, notice in zip(article_lines, notices)
    ]
    table_rows = [(prose(i, 9), ["yes", "no"][i % 2]) for i in range(40)]
    pages += [
        ("//tables.example", "<table><tr><td>" + "<td>".join(row)) for row in table_rows
    ]
    assert extract_page_texts(spark, pages) == list(
        map("\n".join, article_lines + table_rows)
    )


def test_preserves_duplicate_articles_and_common_sentences(spark):
    article = prose("story", 50)
    duplicate_pages = [
        ("http://copies.example/", f"<div>{article}</div><div class=ad>{i}</div>")
        for i in range(10)
    ]
    edited_pages = [
        ("http://edits.example/", f"<article><div>{article}</div><p>{i}</article>")
        for i in range(10)
    ]
    post_lines = [[prose(i, 20), *["Thanks for reading."] * (i % 2)] for i in range(20)]
    post_pages = [
        ("http://posts.example/", "<article><p>" + "<p>".join(lines))
        for lines in post_lines
    ]
    expected = (
        [article] * 10
        + [f"{article}\n{i}" for i in range(10)]
        + list(map("\n".join, post_lines))
    )
    assert (
        extract_page_texts(spark, duplicate_pages + edited_pages + post_pages)
        == expected
    )


def test_removes_notice_longer_than_article(spark, as_if_large):
    notice = f"<div class=a1>{prose('notice', 80)}</div>"
    articles = [
        prose(i, word_count) for i, word_count in enumerate([2, 10, 40, 300] * 3)
    ]
    briefs = [(f"Brief {i}", prose(i, 2)) for i in range(10)]
    pages = [
        ("//mixed.example", f"<main><p>{article}</p>{notice}</main>")
        for article in articles
    ]
    pages += [
        ("//briefs.example", f"<main><h1>{title}</h1><p>{text}</p>{notice}</main>")
        for title, text in briefs
    ]
    assert extract_page_texts(spark, pages) == articles + list(map("\n".join, briefs))


def test_republished_article_is_preserved_and_not_counted_as_boilerplate(spark):
    versions = [
        [
            prose(line_index, 30) + " again" * (line_index == edited_index)
            for line_index in range(10)
        ]
        for edited_index in range(10)
    ]
    pages = [
        f"<div>Daily Example</div><article><h1>Title</h1><p>{'<p>'.join(lines)}</article>"
        for lines in versions
    ]
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(page_id, "//edits.example", page) for page_id, page in enumerate(pages)],
    )
    expected = [
        (page_id, "\n".join(["Title", *lines]), 1)
        for page_id, lines in enumerate(versions)
    ]
    assert (
        collect_sorted(
            extract_main_text(pages_df), "page_id", "text", "template_blocks"
        )
        == expected
    )


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(None, None, "<p>é😀"), (1, "//a", "x"), (1, "//a", "x")],
    )
    assert collect_sorted(extract_main_text(pages_df), "page_id", "n_chars") == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_input_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(
        queries.page_texts(spark, sample_dir).drop("template_blocks")
    ) == sorted(expected)
