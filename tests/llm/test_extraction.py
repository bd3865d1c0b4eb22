"""Tests for main text extraction on synthetic sites with known article text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliospark.llm.extraction import extract_main_text
from heliospark.llm.page_copies import (
    PASSAGE,
    deduplicate_articles,
    deduplicate_pages,
    extract_passages,
)
from heliospark.llm.page_trees import parse_page
from heliospark.llm.working_tables import working_tables
from heliospark.llm.wrappers import extract_main_texts
from tests.llm.support import (
    PAGES_SCHEMA,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, shuffled_bytes

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>var a = "</p>";</script></head><body>
        <header><h1>The Site</h1></header><nav><ul><li><a href=/>{noise}</a></ul></nav>
        <div class="ad">{noise}</div><main><article><header><h1>{title}</h1></header>{body}
        <div class="share-buttons">{noise}</div><form><label>{noise}</label></form></article>
        <section id="comments"><article><p>{long_noise}</p></article></section></main>
        <aside>{long_noise}</aside><footer>{noise}</footer>""",
    "meaningless names": """<div class=k1><a href=/a>{noise}</a> <a href=/b>More</a></div>
        <div class=k2><div class=k3><h1>{title}</h1><div class=k4>{body}
        <div class=k5>Thank you for reading.</div></div>
        <div class=k6><div class=k7><b>Reader</b><p>{noise}</div>
        <div class=k7><b>Other</b><p>{noise}</div></div></div>
        <div class=k8><p>{constant}</div></div><div class=k9>{noise}</div>""",
    "bare boxes": """<div>Welcome</div><div><h2>{title}</h2>{body}</div>
        <div><p>{constant}</p></div><div>{noise}</div>""",
    "comments in the body": """<div class=a1>{noise}</div><div class=a2><h1>{title}</h1>{body}
        <div class=a3><h3>Have your say</h3><div class=a4><div>Ann</div><p>{long_noise}</p></div>
        <div class=a4><div>Bo</div><p>{noise}</p></div></div></div>""",
    "boxes as paragraphs": """<div><a href=/>Home</a></div><div><h1>{title}</h1>{boxes}</div>
        <div><p>{noise}<p>{noise} {noise}<p>{constant}</div>""",
    "table": """<table><tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{body}<td>{constant}
        <tr><td>Printed {noise}</table>""",
    "all in a form": """<form><div class="page has-sidebar"><div role=navigation>{noise}</div>
        <article class="post tag-menu"><h1>{title}</h1>{body}<p>{constant}</p></article></div>""",
    "comments as a list": """<div class=b><h1>{title}</h1>{body}
        <ol><li><div>Ann</div><p>{long_noise}</p><li><div>Bo</div><p>{noise}</p></ol></div>""",
    "comments under a count": """<article><h1>{title}</h1>{body}<div class=z>
        <h3>{number} Comments</h3><div class=y><p><b>Ann</b>: {long_noise}</div></div></article>""",
    "cut by an advert": """<div><h1>{title}</h1><div><p>{first}</p></div><div class=ad>{noise}</div>
        <div>{rest}</div></div><div><p>{constant}</p></div>""",
    "with a lead": """<main><h1>{title}</h1><div class=u>{first}</div><div class=v>{rest}</div>
        <div class=w>{noise}</div></main>""",
    "title in a header": """<header><h1>The Site</h1></header><div class=post>
        <header><h1>{title}</h1><p>{noise}</header><div class=v>{body}</div></div>""",
    "names made up per page": """<div class=c{number}x>{noise}</div><div class=c{number}y>
        <h1>{title}</h1>{body}<div class=c{number}z>{constant}</div></div>""",
    "anchors and further links": """<article><h1 id=social-life>{title}</h1>{body}<div class=r>
        <h3>Other readers also liked these stories</h3><ul><li><a href=/>{noise}</a></ul></div>""",
}


def site(layout, num_pages, seed=9):
    """Yield (html, expected text) pairs for pages with the given layout."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 120)
    for page_index in range(num_pages):
        title = generate_text(rng, 5)
        paragraphs = (
            [generate_text(rng, 40) for _ in range(rng.randint(1, 6))]
            if page_index
            else [generate_text(rng, 2)]
        )
        html = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            number=page_index,
            first=paragraphs[0],
            rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
            boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            noise=generate_text(rng, 12),
            long_noise=generate_text(rng, 300),
            constant=boilerplate,
        )
        yield html, "\n".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, articles = zip(*site(layout, 12))
    assert extract_main_texts(pages) == list(articles)


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate():
    rng = random.Random(4)
    text = generate_text(rng, 200)
    bodies = [text, text, *(replace_random_words(rng, text, 2) for _ in range(8))]
    layout = "<nav>{}</nav><div><h1>Same</h1><p>Also<p>{}</div>"
    pages = [layout.format(*indexed_body) for indexed_body in enumerate(bodies)]
    assert extract_main_texts(pages) == [f"Same\nAlso\n{body}" for body in bodies]


def test_single_page_drops_site_name_and_keeps_responses_section():
    html = """<header><h1>The Site</h1></header>
        <div><p>What was said first<section><h2>Responses</h2><p>None</section></div>"""
    assert extract_main_texts([html]) == ["What was said first\nResponses\nNone"]


def test_decodes_entities_and_preserves_document_order():
    html = """<article><h1> A &amp;\n b </h1><p><b>bo</b>ld &#233;&lt;p&gt;<br><p>next<!-- no -->
        <ul><li>one<li><a href=/>two</a></ul>loose<style>p {}</style> end<p hidden>unseen</p>
        <table><tr><td>cell</table><p>next</article>"""
    assert extract_main_texts([html]) == [
        "A & b\nbold é<p>\nnext\none\ntwo\nloose end\ncell\nnext"
    ]


def test_keeps_table_headers_and_lines_shared_by_only_some_articles():
    rng = random.Random(5)
    rows = [
        (
            generate_text(rng, 30),
            "Often" if n % 3 else generate_text(rng, 3),
            "Name",
            str(n),
        )
        for n in range(9)
    ]
    layout = (
        "<div><p class=t>{}<p class=t>{}</p><table><tr><th>{}<tr><td>{}</table></div>"
    )
    assert extract_main_texts([layout.format(*row) for row in rows]) == [
        "\n".join(row) for row in rows
    ]


def test_deep_and_wide_pages_are_not_truncated():
    wide_pages = [
        "".join(f"<h2>{page} {n}</h2><p>{n} {page}" for n in range(3000))
        for page in "ab"
    ]
    deep_text, *wide_texts = extract_main_texts(["<div>" * 5000 + "deep", *wide_pages])
    assert deep_text == "deep"
    assert [text.count("\n") for text in wide_texts] == [5999, 5999]


@pytest.mark.parametrize("place", [0, 4, 12])
def test_wide_page_does_not_affect_extraction_of_short_pages(place):
    rng = random.Random(6)
    articles = [
        [("h1", generate_text(rng, 5)), ("p", generate_text(rng, 60))]
        for _ in range(13)
    ]
    articles[place] += [
        (tag, generate_text(rng, 8)) for _ in range(200) for tag in ("h2", "p")
    ]
    layout = "<div class=a>{}<div class=b>Thank you for reading.</div><div class=c>Bye.</div></div>"
    pages = [
        layout.format("".join(f"<{tag}>{text}</{tag}>" for tag, text in article))
        for article in articles
    ]
    assert extract_main_texts(pages) == [
        "\n".join(text for _, text in article) for article in articles
    ]


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a href> </a> <nav> <article> <h1> <![x <!-- <script> &# < x"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=30).map("".join),
        max_size=4,
    )
)
def test_handles_malformed_html(pages):
    assert len(extract_main_texts(pages)) == len(pages)


def test_learns_templates_per_host_and_splits_large_hosts(spark, as_if_large):
    page_counts = {"meaningless names": 200, "table": 10, "semantic": 1}
    cases = [
        (f"https://{layout.split()[0]}.example/{n}", html, text)
        for layout, count in page_counts.items()
        for n, (html, text) in enumerate(site(layout, count))
    ]
    cases += [
        (None, None, ""),
        (None, "plain", "plain"),
        ("x", "", ""),
        ("x", "<nav>a</nav>", ""),
    ]
    rows = [
        *((n, *page) for n, page in enumerate(cases)),
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "host group groups text"
    )
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert collect_sorted_rows(extract_main_text(pages, group_pages=25)) == sort_rows(
        expected
    )


def make_articles_with_boilerplate(rng, count, css_class="story"):
    """Yield (html, expected text) pairs of varying structure with unmarked inline boilerplate."""
    for page_index in range(count):
        elements = [
            (tag, generate_text(rng, 20))
            for tag in ["h1", "p", *["h3", "p"] * (page_index % 7)]
        ]
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in elements)
        html = f"<div class={css_class}>{body}<address>Thanks for reading this {css_class}.</address></div>"
        yield html, "\n".join(text for _, text in elements)


def assert_extracted(spark, cases, **options):
    rows = [(n, f"https://site.example/{n}", html) for n, (html, _) in enumerate(cases)]
    texts = extract_main_text(table(spark, PAGES_SCHEMA, rows), **options)
    assert collect_sorted_rows(texts, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]


def test_detects_boilerplate_despite_heavily_duplicated_page(spark):
    cases = list(make_articles_with_boilerplate(random.Random(7), 21))
    assert_extracted(spark, cases + cases[:1] * 3000)


@pytest.mark.parametrize("group_pages", [3, 64])
def test_removes_boilerplate_from_rare_layout_on_large_host(spark, group_pages):
    rng = random.Random(8)
    cases = [
        *make_articles_with_boilerplate(rng, 600),
        *make_articles_with_boilerplate(rng, 5, "recipe"),
    ]
    assert_extracted(spark, cases, group_pages=group_pages)


def test_extracts_article_from_each_layout_using_host_level_counts(spark):
    rows = [
        (n, f"https://site{host}.example/{n}", html, text)
        for host, layout in enumerate(LAYOUTS)
        for n, (html, text) in enumerate(site(layout, 12))
    ]
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert collect_sorted_rows(
        extract_main_text(table(spark, PAGES_SCHEMA, rows), 4)
    ) == sort_rows(expected)


def short_articles():
    rng = random.Random(10)
    boilerplate = generate_text(rng, 500)
    for _ in range(12):
        title = generate_text(rng, 4)
        body = generate_text(rng, 28)
        yield f"<div><h2>{title}</h2><p>{body}</div><div><p>{boilerplate}</div>", f"{title}\n{body}"


def articles_that_open_alike():
    rng = random.Random(11)
    for _ in range(12):
        body = f"From our own correspondent: {generate_text(rng, 80)}"
        yield f"<div><p>{body}<address>Thanks for reading.</address></div>", body


def copies_beside_varying_text():
    rng = random.Random(12)
    title = generate_text(rng, 4)
    body = generate_text(rng, 500)
    for _ in range(12):
        html = f"<div><h1>{title}</h1><p>{body}</div><div><p>{generate_text(rng, 25)}</div>"
        yield html, f"{title}\n{body}"


@pytest.mark.parametrize(
    "make", [short_articles, articles_that_open_alike, copies_beside_varying_text]
)
def test_distinguishes_distinct_articles_from_near_duplicates(spark, make):
    cases = list(make())
    assert extract_main_texts([html for html, _ in cases]) == [
        text for _, text in cases
    ]
    assert_extracted(spark, cases)


def test_near_duplicate_detection_bounds_shuffle_size_per_step(spark):
    rng = random.Random(13)
    articles = [[generate_text(rng, 60) for _ in range(20)] for _ in range(30)]
    articles += [
        [replace_random_words(rng, paragraph, 1) for paragraph in article]
        for article in articles[:10]
    ]
    trees = [parse_page("<p>".join(article)) for article in articles]
    rows = [(0, page_id, extract_passages(tree)) for page_id, tree in enumerate(trees)]
    num_hashes = sum(
        len(passage.marks) for *_, passages in rows for passage in passages
    )
    schema = f"host long, page long, passages array<{PASSAGE}>"
    pages = spark.createDataFrame(rows + rows[:3], schema)
    shuffle_sizes = []
    with working_tables(spark) as store:

        def measure_and_store(df):
            shuffle_sizes.append(shuffled_bytes(df))
            return store(df)

        actual = collect_sorted_rows(
            measure_and_store(deduplicate_pages(pages, measure_and_store))
        )
    assert actual == [(trees.index(tree),) for tree in deduplicate_articles(trees)]
    assert len(actual) == 30
    assert max(shuffle_sizes) < 32 * num_hashes


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []
