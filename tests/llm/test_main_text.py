import html
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm import jobs, main_text
from rowferry.llm.html_blocks import Zone, extract_blocks
from rowferry.llm.main_text import TemplateRule, extract_main_text
from rowferry.llm.suffix_array import SuffixArray
from tests.llm.support import (
    index_by_id,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(host_seed: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return (
        f"<div class=a>{generate_text(host_seed, 6)}</div><div class=b><div>Start</div><div>News</div><div>About us</div></div>"
        f"<div class=c>{''.join(f'<p>{paragraph}</p>' for paragraph in paragraphs)}</div>"
        f"<div class=d>{generate_text(host_seed + 1, 30)}</div>"
    )


def test_job_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    results = index_by_id(jobs.page_texts(spark, sample_data))

    for page in read_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = results[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize("shard_bytes", [2**22, 20_000])
def test_removes_template_by_frequency_but_keeps_duplicate_articles_and_quotes(
    frame, shard_bytes
):
    quote = generate_text(7, 40)
    articles = [
        [generate_text(100 + n, 25), generate_text(900 + n, 3), *[quote][: n % 40 == 0]]
        for n in range(200)
    ]
    articles_with_duplicates = articles + articles[1:3]
    rows = [
        (n, f"https://Big.example/{n}", make_non_semantic_page(1, article))
        for n, article in enumerate(articles_with_duplicates)
    ]
    rows += [
        (
            300 + n,
            f"http://small.example:80/{n}",
            make_non_semantic_page(3, articles[1 + n // 2]),
        )
        for n in range(2, 6)
    ]
    rows += [
        (
            400 + n,
            f"http://small.example/{n}",
            make_non_semantic_page(3, articles[10 + n]),
        )
        for n in range(2)
    ]

    results = index_by_id(
        extract_main_text(frame(PAGE_SCHEMA, rows), shard_bytes=shard_bytes)
    )

    for page_id, _, page in rows:
        assert results[page_id]["text"] == " ".join(re.findall("<p>(.*?)</p>", page))
        assert results[page_id]["template_words"] == 40


def test_removes_line_repeated_in_every_article_of_a_host(frame):
    boilerplate = "Please tell all of your friends about this fine site"
    rows = [
        (
            n,
            "http://a.example/",
            f"<article><p>{generate_text(n, 20)}<p>{boilerplate}</article>",
        )
        for n in range(12)
    ]

    assert to_multiset(
        extract_main_text(frame(PAGE_SCHEMA, rows)).select("text")
    ) == to_multiset([generate_text(n, 20) for n in range(12)])


def test_removes_repeated_line_with_few_pages_per_shard(frame):
    boilerplate = "Please tell all of your friends about this fine site"
    script = f"<script>{'x' * 2**20}</script>"
    rows = [
        (
            n,
            "http://a.example/",
            f"{script}<article><p>{generate_text(n, 20)}<p>{boilerplate}</article>",
        )
        for n in range(12)
    ]

    assert to_multiset(
        extract_main_text(frame(PAGE_SCHEMA, rows)).select("text")
    ) == to_multiset([generate_text(n, 20) for n in range(12)])


@pytest.mark.parametrize("shard_bytes", [2**22, 5_000, 1])
def test_thresholds_apply_per_host_regardless_of_shard_size(
    frame, many_partitions, shard_bytes
):
    # The 18 unique articles and both "twin" rows count towards the threshold; the duplicated articles do not.
    # The notice appears in exactly a quarter of the counted pages, and the quote in one page fewer.
    notice = generate_text(5, 30)
    quote = generate_text(6, 30)
    articles = [
        [generate_text(100 + n, 25), *[notice][: n < 5], *[quote][: 5 <= n < 9]]
        for n in range(18)
    ]
    articles += [[generate_text(99, 25), quote]] * 6
    rows = [
        (n, "http://a.example/", make_non_semantic_page(1, article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (50, "http://a.example/", None),
        (None, "http://a.example/", "twin"),
        (None, "http://a.example/", "twin"),
    ]
    rows += [
        (60 + n, "http://b.example/", make_non_semantic_page(3, articles[4 + n]))
        for n in range(2)
    ]

    result_df = extract_main_text(
        frame(PAGE_SCHEMA, rows), shard_bytes=shard_bytes
    ).drop("url")

    expected = [
        (n, articles[n][0], 70) if n < 5 else (n, " ".join(articles[n]), 40)
        for n in range(len(articles))
    ]
    expected += [(50, "", 0), (None, "twin", 0), (None, "twin", 0)]
    expected += [(60 + n, " ".join(articles[4 + n]), 40) for n in range(2)]
    assert to_multiset(result_df) == to_multiset(expected)


def test_keeps_main_content_with_boilerplate_like_class_names_and_ids(frame):
    content = generate_text(1, 30)
    comments = f"<p>{generate_text(2, 60)}</p><p>{generate_text(3, 60)}</p>"
    expected_by_page = {
        f'<article class="post comments-open"><p>{content}</p></article>': content,
        f'<div>Acme Inc</div><div class="content-with-sidebar"><article><p>{content}</p></article></div>': content,
        f'<div>Acme Inc</div><div class="sidebar-wrapper"><article>{content}</article><p class=ad>Buy</p></div>': content,
        f'<div>Acme Inc</div><article class="sponsored"><p>{content}</p></article>': content,
        '<article><h2 id="related-work">Work</h2><section id="social-history">Past</section></article>': "Work Past",
        '<article><pre><code>x = 1 <span class="token comment"># why</span></code></pre></article>': "x = 1 # why",
        f"<body><form><nav>Home</nav><div><p>{content}</p></div><label>Mail</label></form></body>": content,
        f'<div>Acme Inc</div><div class="sidebar-layout"><h1>Title</h1><p>{content}</p></div>': f"Acme Inc Title {content}",
        f'<article><p>{content}</p><div class="related-posts">{comments}</div></article>': content,
        f'<p>{content}</p><div class="reader-comments"><article>{comments}</article></div>': content,
        f'<article></article><div class="ad">{comments}</div><form><label>Mail</label></form>': "",
    }
    rows = [
        (n, f"http://host{n}.example/", page) for n, page in enumerate(expected_by_page)
    ]

    results = index_by_id(extract_main_text(frame(PAGE_SCHEMA, rows)))

    assert [results[n]["text"] for n in range(len(expected_by_page))] == list(
        expected_by_page.values()
    )


def reference_remove_boilerplate(pages: list[str]) -> list[str]:
    """Apply the default template rule to non-semantic pages by counting the pages containing each token 8-gram."""

    def extract_ngrams(page: str) -> list[tuple]:
        tokens = [
            token
            for block in extract_blocks(page)
            for token in f"{block.markup} {block.text}".split()
        ]
        return [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]

    def count_pages_per_ngram(corpus: list[str]) -> Counter:
        return Counter(ngram for page in corpus for ngram in set(extract_ngrams(page)))

    def get_content_words(page: str, counts: Counter, min_pages: float) -> list[str]:
        template_positions = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(page))
            if counts[ngram] >= min_pages
            for offset in range(8)
        }
        content_words, end = [], 0
        for block in extract_blocks(page):
            words, start = block.text.split(), end + len(block.markup.split())
            end = start + len(words)
            content_words += (
                words
                if len(template_positions.intersection(range(start, end)))
                < 0.6 * len(words)
                else []
            )
        return content_words

    all_page_counts = count_pages_per_ngram(pages)
    unique_pages = [
        page
        for page in pages
        if len(get_content_words(page, all_page_counts, 2))
        > 0.1 * len(get_content_words(page, Counter(), 1))
    ]
    unique_page_counts = count_pages_per_ngram(unique_pages)
    return [
        " ".join(
            get_content_words(page, unique_page_counts, max(2, len(unique_pages) / 4))
        )
        for page in pages
    ]


@pytest.mark.parametrize("shard_bytes", [2**22, 4000])
def test_template_removal_matches_brute_force(frame, shard_bytes):
    rng = Random(0)
    snippet_probs = {
        generate_text(n, 2 + 2 * n): prob
        for n, prob in enumerate([0.9, 0.2, 0.8, 0.25, 0.3] * 2)
    }
    pages = []
    for n in range(60):
        parts = [
            f"{text} {generate_text(n + 500, rng.randrange(9))}"
            for text in snippet_probs
            if rng.random() < snippet_probs[text]
        ]
        parts.insert(
            rng.randrange(len(parts) + 1), generate_text(n + 100, rng.randrange(30))
        )
        pages += ["".join(f"<div><p>{part}</p></div>" for part in parts)] * (
            3 if n % 20 == 0 else 1
        )

    pages_df = frame(
        PAGE_SCHEMA, [(n, "http://a.example/", page) for n, page in enumerate(pages)]
    )
    results = index_by_id(extract_main_text(pages_df, shard_bytes=shard_bytes))

    assert [
        results[n]["text"] for n in range(len(pages))
    ] == reference_remove_boilerplate(pages)
    assert any(row["template_words"] for row in results.values())


def make_shard(pages: list[str]) -> pa.Table:
    """Tokenize the pages as one of a host's two shards."""
    shard_metadata = {
        "host": "host",
        "host_bytes": 2**20,
        "lanes": 2,
        "shard": "host/0",
    }
    return pa.table(
        main_text._tokenize(
            pa.RecordBatch.from_pylist(
                [{"html": page, **shard_metadata} for page in pages]
            )
        )
    )


def test_short_hash_prefilter_does_not_build_suffix_array(monkeypatch):
    monkeypatch.delattr(main_text, "SuffixArray")
    shard_table = make_shard(
        [make_non_semantic_page(1, [generate_text(seed, 40)]) for seed in range(3)]
    )

    assert main_text._count_short_hashes(shard_table, TemplateRule())[
        "lane"
    ].tolist() == [0, 1]


@pytest.mark.parametrize("min_tokens", [1, 3, 8, 11])
@pytest.mark.parametrize(
    "pages",
    [
        [""],
        ["short", ""],
        ["", "a b " * 30, "short", "a b " * 30, generate_text(1, 50)],
    ],
)
def test_prefilter_and_counting_produce_one_hash_per_distinct_substring(
    pages, min_tokens
):
    page_tokens = [
        " ".join(
            f"{block.markup} {block.text}" for block in extract_blocks(page)
        ).split()
        for page in pages
    ]
    substrings = {
        tuple(tokens[start : start + min_tokens])
        for tokens in page_tokens
        for start in range(len(tokens) - min_tokens + 1)
    }

    shard = main_text._Shard(make_shard(pages), TemplateRule(min_tokens=min_tokens))

    assert shard.distinct_hashes().tolist() == shard.hashes.tolist()
    assert len(shard.hashes) == 1 + len(substrings)


def test_edge_case_rows_are_preserved_in_multi_shard_host(frame):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, None, "twin"),
        (3, None, "twin"),
        (None, None, generate_text(1, 50)),
    ]

    result_df = extract_main_text(frame(PAGE_SCHEMA, rows), shard_bytes=100).select(
        "page_id", "text"
    )

    assert to_multiset(result_df) == to_multiset(
        [(1, ""), (2, ""), (3, "twin"), (3, "twin"), (None, generate_text(1, 50))]
    )


def test_edge_case_rows_are_preserved_and_single_page_host_falls_back_to_markup(frame):
    single_page = """
        <header>Site</header><div id="cookie-notice">We use cookies</div><main class="has-sidebar"><article><header>
        <h1>Title</h1></header><p>One <a href="/x">link</a>.<div class="ad">Buy</div><p><a href="/y">All link</a></p>
        <form><label>Mail</label></form><section id="comments"><article>First!</article></section></article>
        <aside>More</aside></main><footer>End</footer>
    """
    long_text = generate_text(1, 100_000)
    rows = [(1, None, None), (2, "", ""), (3, "junk", "twin"), (3, "junk", "twin")]
    rows += [(None, "http://a/", single_page), (4, None, long_text)]

    result_df = extract_main_text(
        with_conflicting_columns(frame(PAGE_SCHEMA, rows))
    ).select("page_id", "text")

    expected = [
        (1, ""),
        (2, ""),
        (3, "twin"),
        (3, "twin"),
        (None, "Title One link. All link"),
        (4, long_text),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>un<b>broken</b> \n word<br>next", ["unbroken word", "next"]),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE >x<!-- <p>y -->z",
            ["xz"],
        ),
        (
            "&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&bogus; &#0000000000065;",
            ["<b> &amp; é\U0001f600 &bogus; A"],
        ),
        ("<p title='a>b'>1 < 2</i></p></div>tail<p", ["1 < 2", "tail"]),
        ("<p class=ad>buy<p>text <span class=share>share</span>on", ["text", "on"]),
        (
            "<ul><li class=menu-item>a<li>b</ul><div hidden>c</div><script>never closed",
            ["b"],
        ),
        ("&#" + "9" * 5000 + "; " + "<div>" * 20_000 + "deep", ["\ufffd", "deep"]),
    ],
    ids=[
        "inline",
        "not text",
        "references",
        "broken",
        "implied ends",
        "hidden",
        "extreme",
    ],
)
def test_parses_html_into_text_blocks(page, texts):
    assert [
        block.text for block in extract_blocks(page) if block.zone != Zone.FURNITURE
    ] == texts


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_counts_pages_containing_each_substring(depth):
    rng = np.random.default_rng(depth)
    pages = ["".join(rng.choice(list("01"), size)) for size in (60, 0, 3, 90, 41)]
    page_mask = np.array([True, True, True, False, True])
    concatenated = "".join(pages)

    suffix_array = SuffixArray(
        np.array(list(concatenated), int), np.array(list(map(len, pages))), depth
    )

    prefixes = [concatenated[start : start + depth] for start in suffix_array.order]
    assert prefixes == sorted(prefixes)
    assert suffix_array.by_position(
        suffix_array.pages_by_interval(page_mask)
    ).tolist() == [
        sum(
            start + depth <= len(page) and page[start : start + depth] in other
            for other in np.array(pages)[page_mask]
        )
        for page in pages
        for start in range(len(page))
    ]
