"""Tests for main text extraction on synthetic sites, where boilerplate is detected by repetition or by markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelake.llm.boilerplate import (
    TemplateRule,
    extract_main_text,
    extract_host_texts,
    count_pages_per_ngram,
)
from forgelake.llm.html_blocks import blocks_of
from forgelake.llm.queries import main_text
from tests.comparing import counting_scratch_bytes, collect_rows
from tests.llm.corpus import generate_text, stored, table, with_conflicting_columns

NOTICE = "We bake fresh bread every morning and deliver it to your door."


def texts(*html_pages: str) -> list[str]:
    return [
        text
        for text, _, _ in extract_host_texts(
            [blocks_of(page) for page in html_pages], TemplateRule()
        )
    ]


def make_non_semantic_html(body: str) -> str:
    return f"<div>Home</div><div>About us</div><div>Shop</div><div>{body}</div><div>{NOTICE}</div>"


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id="int64", url="string", html="string")
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>caf&eacute; &amp;amp; <b>t</b>ea&#33;<br>next\n\t line<p>last &am",
            "café &amp; tea! next line last &am",
        ),
        (
            '<title>T</title><script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p>a < b',
            "a < b",
        ),
        (
            "<nav>menu</nav><header>site</header><p>text</p><aside>more</aside><form>ask</form><footer>end",
            "text",
        ),
        (
            '<p>text</p><div class="cookieNotice">ok</div><div id="comments"><article>reply</article></div>',
            "text",
        ),
        (
            "<div>other</div><article><header><h1>Title</h1>byline</header><p>body</p></article>",
            "Title body",
        ),
        (
            '<article><p>one</p><div class="ad">buy</div><p hidden>no</p><p><a href="/">two</a></p></article>',
            "one two",
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><p><a>Home</a> | <a>Shop</a></p></i></b>text',
            "text",
        ),
        pytest.param(
            f"<![unknown[x]]><p>text &#{'9' * 5_000};", "text \ufffd", id="nonsense"
        ),
    ],
)
def test_extracts_single_page_text_from_markup(page, expected):
    assert texts(page) == [expected]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;='\"? a",
                "p",
                "script",
                "article",
                "CDATA",
                "x110000",
                "9" * 5_000,
            ]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    texts("".join(fragments))


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3)), min_size=1),
    st.integers(1, 7),
)
def test_suffix_array_counts_pages_per_ngram(token_page_pairs, ngram_size):
    tokens, page_ids = zip(*token_page_pairs)
    ngrams = [tokens[start : start + ngram_size] for start in range(len(tokens))]
    expected = [
        len(
            {
                page_id
                for other, page_id in zip(ngrams, page_ids, strict=True)
                if other == ngram
            }
        )
        for ngram in ngrams
    ]
    assert (
        count_pages_per_ngram(np.array(tokens), np.array(page_ids), ngram_size).tolist()
        == expected
    )


def test_removes_unmarked_template_even_within_a_block():
    bodies = [f"The {generate_text(seed, 40)}" for seed in range(3)]
    assert (
        texts(
            *(
                make_non_semantic_html(f"{body} Follow us for more stories like this.")
                for body in bodies
            )
        )
        == bodies
    )


def test_removes_unmarked_rotating_ads_but_keeps_rare_quote():
    bodies = [
        generate_text(seed, 60) + (f" {generate_text(99, 20)}" if seed < 4 else "")
        for seed in range(40)
    ]
    ads = (
        f'<div class="c1">{generate_text(100 + seed % 10, 8)}</div>'
        for seed in range(40)
    )
    assert (
        texts(*(f'{ad}<div class="c2">{body}</div>' for ad, body in zip(ads, bodies)))
        == bodies
    )


def test_removes_text_shared_by_all_articles_but_keeps_quotes_and_duplicates():
    bodies = [
        generate_text(seed, 60) + (f" {generate_text(99, 30)}" if seed < 5 else "")
        for seed in range(10)
    ] + [generate_text(0, 60)] * 30
    assert (
        texts(*(f"<article><p>{body}</p><p>{NOTICE}</p></article>" for body in bodies))
        == bodies
    )
    near_duplicates = [f"{generate_text(1, 200)} {suffix}" for suffix in range(10)]
    assert (
        texts(*(f"<article>{body}</article>" for body in near_duplicates))
        == near_duplicates
    )


def test_processes_hosts_independently_and_shards_large_host(spark):
    bodies = [generate_text(seed, 30_000 if seed == 0 else 30) for seed in range(120)]
    rows = [
        (
            page_id,
            f"https://user@Big.example:80/{page_id}",
            make_non_semantic_html(body),
        )
        for page_id, body in enumerate(bodies)
    ]
    rows += [
        (200, "http://small.example/", NOTICE),
        (201, None, f"one {NOTICE}"),
        (202, None, f"two {NOTICE}"),
    ]
    rows += [
        (203, "http://big.example/none", None),
        (204, "?", ""),
        (None, "x", "twice"),
        (None, "x", "twice"),
    ]
    expected_edge_cases = [
        (200, NOTICE),
        (201, f"one {NOTICE}"),
        (202, f"two {NOTICE}"),
        (203, ""),
        (204, ""),
    ]
    result_df = extract_main_text(pages(spark, rows), shard_pages=20)
    assert collect_rows(result_df, "page_id", "text") == [
        (None, "twice"),
        (None, "twice"),
        *enumerate(bodies),
        *expected_edge_cases,
    ]
    assert collect_rows(result_df.filter("page_id = 1"), "n_repeated", "n_marked") == [
        (16, 0)
    ]


def test_removes_ads_repeated_across_host_but_rare_within_a_shard(spark):
    bodies = [generate_text(seed, 30) for seed in range(300)]
    html_pages = (
        f'<div class="c1">{generate_text(1_000 + i % 100, 8)}</div><p>{body}</p>'
        for i, body in enumerate(bodies)
    )
    rows = [
        (page_id, f"http://big.example/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    assert collect_rows(
        extract_main_text(pages(spark, rows), shard_pages=20), "page_id", "text"
    ) == list(enumerate(bodies))


@pytest.mark.parametrize("shard_pages", [4, 30])
def test_sharded_result_matches_unsharded_with_many_duplicates(spark, shard_pages):
    def make_article(seed: int) -> str:
        return f"<article><p>{generate_text(seed, 40)}<p>{NOTICE * (seed > 4)}<p>{generate_text(900, 9) * (seed > 12)}</article>"

    html_pages = [
        f"<aside>{generate_text(seed + 1, 12 if seed % 4 else 3)}</aside>{make_article(seed)}"
        for seed in range(60)
    ]
    html_pages += [
        f"<nav>{generate_text(500 + i % 50, 8)}</nav>{make_article(0)}"
        for i in range(100)
    ]
    html_pages += [
        make_non_semantic_html(generate_text(seed, 20)) for seed in (7, 700)
    ] + [""]
    rows = [
        (page_id, f"http://big.example/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    expected = [
        (page_id, *result)
        for page_id, result in enumerate(
            extract_host_texts(list(map(blocks_of, html_pages)), TemplateRule())
        )
    ]
    result_df = extract_main_text(pages(spark, rows), shard_pages=shard_pages)
    assert (
        collect_rows(result_df, "page_id", "text", "n_repeated", "n_marked") == expected
    )


def test_large_host_scratch_usage_is_below_input_size(spark):
    bodies = [generate_text(seed, 600) for seed in range(600)]
    html_pages = [f"<div>{NOTICE}</div><article>{body}</article>" for body in bodies]
    rows = [
        (page_id, f"http://big.example/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    with counting_scratch_bytes(spark) as scratch_bytes:
        result_df = extract_main_text(pages(spark, rows)).select(
            "page_id", "text", "n_repeated"
        )
        actual = sorted(map(tuple, result_df.collect()))
    assert actual == [
        (page_id, body, len(NOTICE.split())) for page_id, body in enumerate(bodies)
    ]
    assert 0 < scratch_bytes.total() < sum(map(len, html_pages))


def test_saturated_ngram_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr("forgelake.llm.boilerplate._MOST_FILTER_WORDS", 1)
    bodies = [
        generate_text(seed, 40) + (f" {generate_text(99, 20)}" if seed < 30 else "")
        for seed in range(60)
    ]
    html_pages = (
        f"<aside>{generate_text(200 + i, 30)}</aside><article>{body}<p>{NOTICE}"
        for i, body in enumerate(bodies)
    )
    rows = [
        (page_id, f"http://big.example/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    assert collect_rows(
        extract_main_text(pages(spark, rows), shard_pages=10), "page_id", "text"
    ) == list(enumerate(bodies))


def test_empty_input_returns_empty_result(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_exact_article_text_from_sample(spark, sample_export):
    expected = []
    for page_id, url, page in sorted(
        stored(sample_export, "pages", "page_id", "url", "html")
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_rows(
            main_text(spark, sample_export), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
