import html
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignals.llm import queries
from barsignals.llm.html_blocks import FURNITURE, page_blocks
from barsignals.llm.main_text import BoilerplateConfig, extract_main_text
from barsignals.llm.suffix_array import TokenStream, build_suffix_array
from barsignals.llm.tables import PAGES_SCHEMA, read_pages
from tests.llm.corpora import create_df, generate_text, with_conflicting_columns

# All pages in this file are synthetic test data.
COOKIE_NOTICE = (
    "This site stores small files on your device so that it can remember your choices"
)
SHARE_PROMPT = (
    "If you liked this story then please consider telling all of your friends about it"
)


def collect_extracted_text(spark, rows, config=BoilerplateConfig()):
    result = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA)), config
    ).collect()
    return Counter((row.page_id, row.text) for row in result)


def make_unmarked_page(page_id: int, paragraphs: list[str], teaser: str = "") -> tuple:
    """Build a page row with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = f"""<div><div>Home</div><div>About us</div></div><div>{COOKIE_NOTICE}</div><div>{teaser}</div>
        <div>{body}</div><div><div>A reader says {generate_text(3000 + page_id, 20)}</div></div>
        <div>{page_id} visitors have been here since we began to count them</div>"""
    return page_id, f"https://a.test/{page_id}", page


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 35))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    suffixes, _ = build_suffix_array(np.array(tokens, np.int32), depth)
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=6), max_size=3), max_size=5)
)
def test_repeated_ngram_counts_match_brute_force(pages):
    def get_ngrams(page):
        return {
            block[i : i + 3] for block in page for i in range(max(len(block) - 2, 1))
        }

    counts = Counter(ngram for page in pages for ngram in get_ngrams(page))
    block_texts = pa.array(
        [list(map(" ".join, page)) for page in pages], pa.list_(pa.string())
    )
    _, actual = TokenStream.of(block_texts, 3).repeats(2)
    assert sorted(actual) == sorted(n for n in counts.values() if n >= 2)


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a\n <b>b</b>c&amp;lt;&#233;<br>d<p>e", ["a bc&lt;é", "d", "e"]),
        ("<script>x='</p>'</script><!-- <p>no --><STYLE>p{}</style>yes", ["yes"]),
        ("<p title='a>b'>1 < 2</p></div></b>", ["1 < 2"]),
        (
            "<p>one <span class=ad>buy <b>now</b></span> two<button>x</button></p>",
            ["one two"],
        ),
        ("<p class='cookie-notice'>no<p>yes<div hidden>no</div>", ["yes"]),
        (
            "<div class='has-sidebar'><p>yes</div><ul id=mainMenu><li>no<li>no</ul>",
            ["yes"],
        ),
        (
            "<header><h1>no</h1></header><article><header><h1>yes</h1>no</header>",
            ["yes"],
        ),
        ("<form>no<article>yes<form>no</form></article></form>", ["yes"]),
        (
            "<section class=comments><article>no</article></section><nav>no<main>yes",
            ["yes"],
        ),
        (
            "yes <span class=ad><div>no</div>no</span><script>never closed <p>no",
            ["yes"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_visible_blocks(page, texts):
    assert [
        block.text for block in page_blocks(page) if block.zone != FURNITURE
    ] == texts


@given(
    st.lists(
        st.sampled_from(
            "< > / = ' a p div nav <p> </p> <a <svg> <!-- &".split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_blocks(fragments):
    assert all(
        b.text == " ".join(b.text.split()) != ""
        for b in page_blocks("".join(fragments))
    )


def test_removes_unmarked_boilerplate_regardless_of_sharding(spark, cramped):
    articles = [
        [generate_text(page_id, 40), generate_text(1000 + page_id, 30)]
        for page_id in range(120)
    ]
    articles[1] = articles[2] = articles[0]
    rows = [
        make_unmarked_page(
            page_id,
            [first, f"{second} {SHARE_PROMPT}"],
            teaser=generate_text(2000 + page_id % 12, 12),
        )
        for page_id, (first, second) in enumerate(articles)
    ]
    rows.append((500, "https://b.test/", f"<p>{COOKIE_NOTICE}</p>"))
    expected = Counter([*enumerate(map("\n".join, articles)), (500, COOKIE_NOTICE)])
    # Each teaser appears on exactly min_pages pages.
    config = BoilerplateConfig(min_pages=10)
    assert collect_extracted_text(spark, rows, config) == expected
    assert (
        collect_extracted_text(spark, rows, replace(config, shard_pages=30)) == expected
    )
    assert (
        collect_extracted_text(cramped, rows, replace(config, shard_pages=1))
        == expected
    )


@pytest.mark.parametrize("size", [40, 800])
def test_removes_passage_shared_by_two_pages_regardless_of_host_size(spark, size):
    texts = [generate_text(page_id, 40) for page_id in range(size)]
    shared_teasers = [generate_text(2000 + page_id // 2, 12) for page_id in range(10)]
    excerpts = [" ".join(text.split()[:12]) for text in texts[-10:]]
    unique_teaser = generate_text(2500, 12)
    teasers = [*shared_teasers, *excerpts, unique_teaser]
    rows = [
        make_unmarked_page(n, [texts[n]], teaser) for n, teaser in enumerate(teasers)
    ]
    rows += [
        (n, f"https://a.test/{n}", f"<article>{texts[n]}</article>")
        for n in range(len(rows), size)
    ]
    texts[20] = f"{unique_teaser}\n{texts[20]}"
    assert collect_extracted_text(spark, rows) == Counter(enumerate(texts))


def test_removes_template_text_from_article_tags_at_exact_threshold(spark):
    def make_paragraphs(n: int) -> list[str]:
        return [
            generate_text(n, 40),
            *[COOKIE_NOTICE] * (n < 29),
            *[SHARE_PROMPT] * (n < 30),
        ]

    rows = [
        (n, f"https://a.test/{n}", "<article>" + "<p>".join(make_paragraphs(n)))
        for n in range(50)
    ]
    expected = Counter(
        (n, "\n".join(p for p in make_paragraphs(n) if p != SHARE_PROMPT))
        for n in range(50)
    )
    assert (
        collect_extracted_text(spark, rows, BoilerplateConfig(shard_pages=10))
        == expected
    )


def test_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(1, 200_000)
    duplicate_text = generate_text(2, 30)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, None, "<nav>menu"),
        (3, "x", f"<p>{long_text}"),
    ]
    rows += [
        (4, "https://a.test/", f"<article>{duplicate_text}</article><p>{COOKIE_NOTICE}")
    ] * 6
    assert collect_extracted_text(spark, rows) == Counter(
        [(1, ""), (2, ""), (None, ""), (3, long_text), *[(4, duplicate_text)] * 6]
    )
    assert not collect_extracted_text(spark, [])


def test_extracted_text_matches_sample_articles(standard, sample_tables):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_pages(standard, sample_tables).collect()
    result = queries.page_texts(standard, sample_tables).collect()
    assert {row.page_id: row.text for row in result} == {
        p.page_id: extract_article(p.html) for p in pages
    }
    assert all(row.n_chars == len(row.text) for row in result)
