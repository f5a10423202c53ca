"""All sites and pages in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.html_extraction import (
    infer_templates,
    extract_main_text,
    extract_article_text,
)
from tallyhouse.llm.html_tokens import END, TEXT, tokenize_html
from tallyhouse.llm.plans import page_texts
from tests.llm.support import generate_sentence
from tests.support import make_df, read_landing_table, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_without_template(page: str) -> str:
    return extract_article_text(page, (), (), 0.6)


def generate_article(seed: int) -> list[str]:
    return [
        generate_sentence(seed, 4),
        *(
            generate_sentence(100 * seed + n, 3 if seed == 1 else 60)
            for n in range(seed)
        ),
    ]


def make_unlabelled_page(seed: int) -> str:
    """Build a page without semantic markup, so detecting its boilerplate requires sibling pages."""
    title, *paragraphs = generate_article(seed)
    return f"""<div class=a><a href=/>Home</a> <a href=/{seed}>{generate_sentence(-seed, 2)}</a></div>
        <div class=b><div class=c>{generate_sentence(1000 + seed, 20)}</div>
        <div class=d><h2>{title}</h2>{"".join(f"<p>{text}" for text in paragraphs)}
        <div class=e>Tell your friends about this story</div></div></div>
        <div class=f><p>{generate_sentence(999, 150)}</p></div>"""


def make_site_df(spark, pages: list[str]):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://Site.test:80/{n}", page) for n, page in enumerate(pages, 1)],
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_inferred_template_extracts_article_when_single_page_extraction_fails(
    spark, request, hot_keys
):
    if hot_keys:
        request.getfixturevalue("tiny_tasks")
    seeds = range(1, 13)
    extracted_df = extract_main_text(
        make_site_df(spark, [make_unlabelled_page(seed) for seed in seeds])
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
        (n, "\n".join(generate_article(n))) for n in seeds
    ]
    assert extract_without_template(make_unlabelled_page(1)) != "\n".join(
        generate_article(1)
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_infers_template_for_rare_layout_on_large_host(spark, request, hot_keys):
    if hot_keys:
        request.getfixturevalue("tiny_tasks")
    pages = {
        make_unlabelled_page(seed): "\n".join(generate_article(seed))
        for seed in range(1, 13)
    }
    for n in range(228):
        layout = "x" * (1 + n % 20 if n < 60 else 30)
        text = generate_sentence(5000 + n, 9)
        pages[
            f"<div class={layout}><p>{text}</div><p>{generate_sentence(len(layout), 50)}"
        ] = text
    extracted_df = extract_main_text(make_site_df(spark, list(pages)))
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == list(
        enumerate(pages.values(), 1)
    )


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_keeps_lead_and_links_without_article_tag(spark, heading):
    page_template = """<div class=top><h1>Site</h1></div><div class=side>{0}</div><div class=post>
        <{h}>{1}</{h}><div class=lead>{2}</div><div class=body><p>{3}<p><a href=x>{4}</a></div>
        <div class=end>{5}</div><div class=box>Tell your friends</div></div>"""
    sizes = list(enumerate((5, 4, 25, 150, 3, 9)))
    texts = [
        [generate_sentence(10 * n + i, size) for i, size in sizes] for n in range(4)
    ]
    extracted_df = extract_main_text(
        make_site_df(
            spark, [page_template.format(*blocks, h=heading) for blocks in texts]
        )
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
        (n, "\n".join(blocks[1:])) for n, blocks in enumerate(texts, 1)
    ]


@pytest.mark.parametrize(
    "form",
    [
        "<div><h1>{}</h1><section>{}</section><section>{}</section></div>",
        "<section class=a><div><h1>{}</h1>{}</div></section><section class=b>{}</section>",
        "<div class=part><h2>{}</h2>{}</div><div class=part>{}</div>",
        "<div><div class=a>{}</div><div class=b>{}</div><div class=c>{}</div></div>",
        "<div class=a><a href=/>Home</a></div><h1>{}</h1><div>{}</div><p><a href=x>{}</a>",
    ],
)
def test_keeps_siblings_of_long_section(form):
    blocks = generate_sentence(1, 4), generate_sentence(2, 70), generate_sentence(3, 25)
    assert extract_without_template(form.format(*blocks)) == "\n".join(blocks)


def test_repeated_equivalence_class_is_nested_in_root_class(spark):
    pages = [
        f"<div><h2>{n}</h2>{f'<p>{generate_sentence(n, 9)}</p>' * n}</div>Imprint"
        for n in (2, 3, 4)
    ]
    tokens = infer_templates(make_site_df(spark, pages)).collect()
    root_class = sorted(
        (row for row in tokens if not row.parents), key=lambda row: row.rank
    )
    assert [row.kind for row in root_class if row.kind <= END] == [END, END, TEXT, END]
    assert [row.parents for row in tokens if row.parents] == [[root_class[3].token]] * 2
    assert [row.rank for row in root_class if row.is_main] == [0, 1]


@pytest.mark.parametrize(
    "optional",
    [
        ["<h3></h3><h4></h4>{}"] * 2 + ["<h4></h4><h3></h3>{}"],
        ["<h3></h3>{}<h4></h4>"] * 3,
        ["<h3></h3><h3></h3><h4></h4><h4></h4>{}"] * 3,
    ],
    ids=["two orders", "crossing", "not in turns"],
)
def test_template_excludes_unordered_and_improperly_nested_classes(spark, optional):
    pages = [
        page_template.format(f"<div>{generate_sentence(n, 9)}</div>")
        for n, page_template in enumerate([*optional, "{}"])
    ]
    assert collect_sorted_tuples(
        infer_templates(make_site_df(spark, pages)), "rank"
    ) == [(0,), (1,), (2,), (3,)]


def test_keeps_article_text_shared_across_host(spark):
    pages = [
        f"<article><h1>Same</h1><p>Shared</p><p>Own {n}</p></article>" for n in range(5)
    ]
    extracted_df = extract_main_text(make_site_df(spark, pages))
    assert collect_sorted_tuples(extracted_df, "text") == [
        (f"Same\nShared\nOwn {n}",) for n in range(5)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P>a &amp;\n\t b&nbsp;&#x1F600;<B>c</B>d<BR>e &lt;p&gt; 1 < 2",
            "a & b 😀cd\ne <p> 1 < 2",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><style>p{}</style>a<svg/>b",
            "ab",
        ),
        ('<p title="a>b">x</p></div></p><p>y<a href="unclosed', "x\ny"),
        (
            "<nav>n</nav><header>h</header><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        (
            "<div class='top-ad'>long advert</div><div id=cookieNotice>c</div><p hidden>h<p>x",
            "x",
        ),
        (
            "<div class=has-sidebar><p>x</p><div class=sidebar>long sidebar</div></div>",
            "x",
        ),
        (
            "<article><header><h1>T</h1></header><div><p>long text<ul><li><a href=x>l</a><li>m</ul>"
            "</div><section id=comments><article>a longer comment</article></section></article>z",
            "T\nlong text\nl\nm",
        ),
        ("<div>a long unlabelled advert</div><article><h1>T</h1>x</article>", "T\nx"),
        ("<form><div>menu</div><main><p>x</p></main></form>", "x"),
        pytest.param("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep", id="deep"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long references"
        ),
    ],
)
def test_parses_html_like_a_browser(page, text):
    assert extract_without_template(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &!-", "<div", "<p>", "</div>", "<main>", "<svg", "x"]
        )
    )
)
def test_tokens_are_balanced_for_arbitrary_input(parts):
    kinds = tokenize_html("".join(parts)).kinds
    assert kinds.count(END) == sum(kind > END for kind in kinds)
    extract_without_template("".join(parts))


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_sentence(1, 100_000)
    duplicates = [(3, "http://copies.test/", "<p>Only copies</p>")] * 5
    rows = [
        (None, None, None),
        (1, "no host", ""),
        (2, None, f"<p>{long_text}"),
        *duplicates,
    ]
    extracted_df = extract_main_text(
        make_df(spark, PAGES_SCHEMA, rows).withColumn("host", F.lit(1))
    )
    assert collect_sorted_tuples(extracted_df) == [
        (None, None, ""),
        (1, "no host", ""),
        (2, None, long_text),
        *[(3, "http://copies.test/", "Only copies")] * 5,
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page in read_landing_table(data_root / "sf0.1", "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, str(data_root / "sf0.1"))) == sorted(
        expected
    )
