"""Tests for the suffix array and main text extraction. All pages are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from cinefold.llm.host_part import BoilerplateThresholds
from cinefold.llm.main_text import extract_main_text
from cinefold.llm.suffix_array import find_repeated_substrings, suffix_array
from cinefold.llm.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def make_paragraph(seed: int, n_words: int = 40) -> str:
    return " ".join(generate_text(seed, n_words).split())


def make_nonsemantic_page(host: int, page: int, body: str) -> str:
    """Build a page without semantic markup, so its boilerplate is detectable only by repetition."""
    return (
        f'<div class="t"><div>Home</div><div>{make_paragraph(9_000 + host, 8)}</div></div>'
        f'<div class="x{page}">{make_paragraph(8_000 + page % 4, 12)}</div><div class="c">{body}</div>'
        f'<div class="z">{make_paragraph(7_000 + host, 20)} Page {page}</div>'
    )


def run_extraction(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], SCHEMAS["pages"]
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize(
    "n_tokens, alphabet", [(0, 1), (1, 1), (50, 1), (300, 2), (300, 40)]
)
def test_suffix_array_is_sorted(n_tokens, alphabet):
    tokens = np.random.default_rng(0).integers(alphabet, size=n_tokens)
    assert suffix_array(tokens).tolist() == sorted(
        range(n_tokens), key=lambda n: tokens[n:].tolist()
    )


@pytest.mark.parametrize("length", [1, 6, 40])
@pytest.mark.parametrize(
    "n_tokens, alphabet", [(0, 1), (1, 1), (300, 2), (3_000, 1 << 64)]
)
def test_suffixes_are_sorted_up_to_prefix_length(n_tokens, alphabet, length):
    tokens = np.random.default_rng(0).integers(alphabet, size=n_tokens, dtype=np.uint64)
    tokens = np.concatenate([tokens, *(tokens[:n] for n in range(50))])
    prefixes = [tokens[n : n + length].tolist() for n in range(len(tokens))]
    assert [prefixes[n] for n in suffix_array(tokens, length)] == sorted(prefixes)


@pytest.mark.parametrize("n_tokens", [20, 5_000])
def test_sort_count_is_independent_of_repeat_length(n_tokens):
    tokens = np.tile(np.arange(n_tokens), 3)
    remaining_lengths = np.tile(np.arange(n_tokens, 0, -1), 3)
    with patch.object(np, "argsort", wraps=np.argsort) as argsort_spy:
        repeats = find_repeated_substrings(tokens, remaining_lengths, 6)
    assert np.bincount(repeats.intervals).tolist() == [3] * (n_tokens - 5)
    assert argsort_spy.call_count == 4


@pytest.mark.parametrize("min_streams", [2, 3])
def test_coverage_matches_brute_force(min_streams):
    tokens = np.random.default_rng(1).integers(4, size=400)
    stream_ids = np.arange(400) // 40
    remaining_lengths = 40 - np.arange(400) % 40
    stream_mask = np.arange(10) != 3
    ngrams = {
        n: tuple(tokens[n : n + 4]) for n in np.flatnonzero(remaining_lengths >= 4)
    }
    streams_by_ngram = defaultdict(set)
    for n, ngram in ngrams.items():
        streams_by_ngram[ngram] |= {stream_ids[n]} - {3}
    expected = {
        n + k
        for n, ngram in ngrams.items()
        if len(streams_by_ngram[ngram]) >= min_streams
        for k in range(4)
    }
    repeats = find_repeated_substrings(tokens, remaining_lengths, 4)
    covered = repeats.covered(
        repeats.support(stream_ids, stream_mask) >= min_streams, len(tokens)
    )
    assert set(np.flatnonzero(covered)) == expected


@pytest.mark.parametrize("part_bytes", [1 << 22, 40_000])
def test_removes_boilerplate_by_repetition_and_keeps_duplicate_paragraphs(
    spark, part_bytes
):
    hosts = [0] * 200 + [1] * 16 + [2] * 16
    articles = [
        (make_paragraph(n - n % 2 if n % 16 < 2 else n), make_paragraph(1_000 + n))
        for n in range(len(hosts))
    ]
    pages = [
        (
            f"https://H{host}.example/{n}",
            make_nonsemantic_page(host, n, "<p>{}<p>{}".format(*articles[n])),
        )
        for n, host in enumerate(hosts)
    ]
    assert run_extraction(spark, pages, part_bytes=part_bytes) == list(
        map(" ".join, articles)
    )


def make_borderline_site(spark):
    """Build one host with notes shared by 2 to 121 of 240 pages, plus duplicate, near-duplicate and empty pages."""

    def page(n: int) -> str:
        notes = [
            make_paragraph(3_000 + n // size + 300 * size, 8)
            for size in (2, 12, 13, 14, 119, 121)
        ]
        notes_html = "".join(
            f'<div class="{"n" * (k + 1)}">{note}</div>' for k, note in enumerate(notes)
        )
        return make_nonsemantic_page(
            0,
            n,
            f"<p>{make_paragraph(n)}</p>{notes_html}<p>{make_paragraph(1_000 + n)}",
        )

    duplicates = [page(0)] * 100 + [f"{page(1)}<!-- {n} -->" for n in range(15)]
    html_pages = [*map(page, range(240)), *duplicates, None, ""]
    return spark.createDataFrame(
        [(n, "//a.example", html) for n, html in enumerate(html_pages)],
        SCHEMAS["pages"],
    )


@pytest.mark.parametrize("min_share, part_pages", [(0.005, 2), (0.05, 130)])
def test_partitioned_host_matches_unpartitioned_host(spark, min_share, part_pages):
    pages_df = make_borderline_site(spark)
    thresholds = BoilerplateThresholds(repeated=(2, min_share))
    unpartitioned = sorted(extract_main_text(pages_df, thresholds).collect())
    assert (make_paragraph(3_000 + 10 + 600, 8) in unpartitioned[20].text) == (
        min_share == 0.05
    )
    assert (
        sorted(extract_main_text(pages_df, thresholds, part_pages=part_pages).collect())
        == unpartitioned
    )


@pytest.mark.parametrize("part_pages", [2_000, 100])
def test_removes_notice_shared_by_two_pages_regardless_of_host_size(spark, part_pages):
    articles = [(make_paragraph(n), make_paragraph(1_000 + n)) for n in range(900)]
    notices = [
        f'<div class="n">{make_paragraph(3_000 + n // 2, 12)}</div>' for n in range(900)
    ]
    bodies = [
        f"<p>{first}</p>{notice}<p>{second}"
        for (first, second), notice in zip(articles, notices)
    ]
    pages = [
        ("//a.example", make_nonsemantic_page(0, n, body))
        for n, body in enumerate(bodies)
    ]
    assert run_extraction(spark, pages, part_pages=part_pages) == list(
        map(" ".join, articles)
    )


def test_partitions_without_repeats_count_towards_host_size(spark):
    articles = [
        [make_paragraph(n), *[make_paragraph(500, 9)] * (n < 3)] for n in range(24)
    ]
    pages = [("//a.example", "<p>" + "<p>".join(article)) for article in articles]
    assert run_extraction(spark, pages, part_pages=1) == list(map(" ".join, articles))


def test_excludes_unmarked_teasers_and_comments(spark):
    def page(n: int) -> str:
        title, lead, first, second, item, teaser, comment = page_blocks[n]
        body = f"<section><p>{first}</section><section><p>{second}<ul><li>{item}</ul></section>"
        comments_html = f'<div class="k"><div><p>{comment}</div></div>'
        article = f"<h1>{title}</h1><p>{lead}<div>{body}</div>"
        return f'<div class="s"><p>{teaser}</div><div>{article}{comments_html}</div>'

    word_counts = [(5, 15, 60 if n else 4, 60 if n else 4, 6, 20, 45) for n in range(5)]
    page_blocks = [
        [make_paragraph(10 * n + k, n_words) for k, n_words in enumerate(counts)]
        for n, counts in enumerate(word_counts)
    ]
    actual = run_extraction(spark, [("http://a.example", page(n)) for n in range(5)])
    assert actual == [" ".join(blocks[:5]) for blocks in page_blocks]


def test_removes_sitewide_line_and_keeps_line_below_threshold(spark):
    boilerplate = make_paragraph(500, 9)
    quote = make_paragraph(501, 9)
    articles = [
        f"{make_paragraph(n)} {quote}" if n % 2 else make_paragraph(n)
        for n in range(12)
    ]
    bodies = [article.replace(quote, f"<p>{quote}") for article in articles]
    assert (
        run_extraction(
            spark,
            [
                ("//a.example", f"<article><p>{body}<p>{boilerplate}</article>")
                for body in bodies
            ],
        )
        == articles
    )


@pytest.mark.parametrize("part_pages", [2_000, 5])
def test_removes_advert_in_dedicated_slot_and_keeps_near_duplicates(spark, part_pages):
    def page(
        title: str, first: str, second: str, quote: str = "", advert: str = ""
    ) -> str:
        body = f'<p>{first}</p><div class="k">{advert}</div><p>{second}</p><blockquote>{quote}</blockquote>'
        return f"<article><h1>{title}</h1>{body}</article>"

    articles = [
        (make_paragraph(100 + n // 2, 6), make_paragraph(n), make_paragraph(200 + n))
        for n in range(20)
    ]
    near_duplicates = [
        (*articles[0][:2], make_paragraph(300 + n, 10), make_paragraph(400, 15))
        for n in range(2)
    ]
    adverts = [make_paragraph(500 + n % 3, 12) if n % 2 else "" for n in range(22)]
    pages = [
        ("//a.example", page(*blocks, advert=advert))
        for blocks, advert in zip(articles + near_duplicates, adverts)
    ]
    pages += [("//b.example", page(*blocks)) for blocks in near_duplicates]
    assert run_extraction(spark, pages, part_pages=part_pages) == list(
        map(" ".join, articles + 2 * near_duplicates)
    )


def test_parses_markup_and_character_references_on_single_page_hosts(spark):
    cases = {
        "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c --><p>a<b>b</b><br>c": "ab c",
        "<header>h</header><nav>n</nav><article><h1>T</h1><p>x</article><aside>s</aside><p>rest": "T x",
        "<article>x<div class='ad'>buy</div><form>f</form><section id=comments><article>me": "x",
        "<body class=sidebar><div class='has-sidebar'>x</div><div class='cookie-notice'>c</div>": "x",
        "<ul><li><a>Home</a><li><a>News</a></ul><p>Some words <a>here</a><p hidden>h": "Some words here",
        "<p> a &amp;&amp;\n\t&lt;b&gt; &#233;&#x1F600; </p></div>": "a && <b> é\U0001f600",
        "&amp;amp; 1 < 2": "&amp; 1 < 2",
        "<![odd]>x &#" + "9" * 5_000 + ";": "x \ufffd",
        "<div>" * 5_000 + "deep " * 100_000: ("deep " * 100_000).strip(),
    }
    assert run_extraction(
        spark, [(f"http://{n}.example", html) for n, html in enumerate(cases)]
    ) == [*cases.values()]


def test_handles_duplicate_null_and_empty_rows(spark):
    text = make_paragraph(1)
    rows = [(1, "http://a.example/", f"<p>{text}")] * 6 + [
        (None, None, None),
        (2, "", ""),
        (3, "b", "<p> "),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["pages"]))
    expected = [
        (page_id, url, text if page_id == 1 else "", 0, 0) for page_id, url, _ in rows
    ]
    assert_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


# Each layout has placeholders for a title, two paragraphs and one block of non-article text.
LAYOUTS = (
    '<div class="content-sidebar-wrap"><article><h1>{}</h1><p>{}<p>{}</article><div class=sidebar>{}</div>',
    '<div class="content-sidebar-wrap"><div><h2>{}</h2><p>{}<p>{}</div><div class="sidebar">{}</div></div>',
    '<article class="post comments-open"><h1>{}</h1><p>{}<p>{}</p><div id="comments"><p>{}</div></article>',
    "<form><div><h1>{}</h1><p>{}<p>{}</div><aside>{}</aside></form>",
    "<nav><a>Home</a><article><h1>{}</h1><p>{}<p>{}</article><footer>{}</footer>",
    '<div class="post allow-comments"><h1>{}</h1><p>{}<p>{}</div><aside>{}</aside>',
    "<main><header><h1>{}</h1></header><article><p>{}<p>{}</article></main><aside>{}</aside>",
    "<main><h1>{}</h1><p>{}<p>{}</main><article><p>{}</article>",
    "<main><h2>{}</h2><p>{}<p>{}</p><article><p>{}</article></main>",
    "<article><h1>{}</h1><p>{}<section id=related-work><p>{}</section><div class=related-posts>{}</article>",
    "<article><header><h1>{}</h1></header><p>{}<p>{}</p><section><article><p>{}</article></section>",
)


@pytest.mark.parametrize("n_pages", [1, 12])
def test_extracts_article_despite_wrappers_and_teasers(spark, n_pages):
    articles = [
        (make_paragraph(n, 6), make_paragraph(100 + n), make_paragraph(200 + n))
        for n in range(n_pages)
    ]
    pages = [
        (f"//{host}.example", layout.format(*article, make_paragraph(300 + n, 25)))
        for host, layout in enumerate(LAYOUTS)
        for n, article in enumerate(articles)
    ]
    assert run_extraction(spark, pages) == list(map(" ".join, articles)) * len(LAYOUTS)


def test_keeps_short_text_inside_common_wrappers(spark):
    pages = [
        "<form><nav>Home</nav><div><p>Back in May.</div><button>Send</button></form>",
        '<div class="content-sidebar-wrap"><div><p>Back in May.</div><div class="sidebar">About me</div>',
    ]
    assert (
        run_extraction(
            spark, [(f"//{n}.example", page) for n, page in enumerate(pages)]
        )
        == ["Back in May."] * 2
    )


def test_ignores_long_comments_and_returns_empty_text_for_boilerplate_only_page(spark):
    comments = f'<ol class="comment-list"><li><p>{make_paragraph(1, 400)}</ol>'
    pages = [
        f"<div><p>{make_paragraph(0, 12)}</div>{comments}",
        f"<nav>Home</nav>{comments}<footer>Imprint</footer>",
    ]
    assert run_extraction(
        spark, [(f"//{n}.example", page) for n, page in enumerate(pages)]
    ) == [make_paragraph(0, 12), ""]


@pytest.mark.parametrize("part_pages", [2_000, 40])
def test_keeps_repeated_headings_table_cells_and_quotes_in_articles(spark, part_pages):
    def make_text_blocks(n: int) -> list[str]:
        return [
            make_paragraph(n),
            "Ingredients",
            *[make_paragraph(999, 20)] * (n < 2),
            make_paragraph(500 + n),
            "Vegan",
            "Yes",
        ]

    def render_body(n: int) -> str:
        quote = "<blockquote><p>{}</blockquote>" * (n < 2)
        return f"<p>{{}}<h2>{{}}</h2>{quote}<p>{{}}<table><tr><th>{{}}<td>{{}}</table>".format(
            *make_text_blocks(n)
        )

    pages = [
        ("//a.example", f"<article>{render_body(n)}</article>") for n in range(100)
    ]
    pages += [
        ("//b.example", make_nonsemantic_page(0, n, render_body(n))) for n in range(100)
    ]
    assert (
        run_extraction(spark, pages, part_pages=part_pages)
        == [" ".join(make_text_blocks(n)) for n in range(100)] * 2
    )


def reference_extraction(pages: list[list[tuple[str, str]]]) -> list[str]:
    """Apply the extraction rules by brute force, block by block, to one host's distinct pages.

    Each page is a list of ``(slot, text)`` blocks inside an ``<article>``.
    """
    streams = [
        [
            (n, token)
            for n, (slot, text) in enumerate(page)
            for token in ((slot,), *text.split())
        ]
        for page in pages
    ]
    ngrams = [
        [tuple(t for _, t in stream[pos : pos + 6]) for pos in range(len(stream) - 5)]
        for stream in streams
    ]

    def find_repeated_blocks(
        page_ids: list[int], min_pages: float
    ) -> set[tuple[int, int]]:
        support = Counter(ngram for n in page_ids for ngram in set(ngrams[n]))
        covered_words = Counter()
        for n, stream in enumerate(streams):
            covered_positions = {
                pos + k
                for pos, ngram in enumerate(ngrams[n])
                if support[ngram] >= min_pages
                for k in range(6)
            }
            covered_words.update(
                (n, stream[pos][0])
                for pos in covered_positions
                if isinstance(stream[pos][1], str)
            )
        return {
            block
            for block, n_words in covered_words.items()
            if 2 * n_words > block_sizes[block]
        }

    block_sizes = {
        (n, k): len(text.split())
        for n, page in enumerate(pages)
        for k, (_, text) in enumerate(page)
    }
    original_page_ids = sorted(
        {n for n, _ in block_sizes.keys() - find_repeated_blocks(range(len(pages)), 2)}
    )
    repeated = find_repeated_blocks(original_page_ids, 2)
    sitewide = find_repeated_blocks(
        original_page_ids, max(5, 0.8 * len(original_page_ids))
    )
    net_repeated_words = Counter()
    words_by_slot = Counter()
    repeated_words_by_slot = Counter()
    for n, k in block_sizes.keys() - sitewide:
        net_repeated_words[n] += block_sizes[n, k] * (1 if (n, k) in repeated else -1)
    for n, k in (block for block in block_sizes if net_repeated_words[block[0]] <= 0):
        words_by_slot[pages[n][k][0]] += block_sizes[n, k]
        repeated_words_by_slot[pages[n][k][0]] += block_sizes[n, k] * (
            (n, k) in repeated
        )
    template_slots = {
        slot
        for slot, n_words in words_by_slot.items()
        if repeated_words_by_slot[slot] >= 0.7 * n_words
    }
    boilerplate_blocks = sitewide | {
        (n, k) for n, k in repeated if pages[n][k][0] in template_slots
    }
    return [
        " ".join(
            text for k, (_, text) in enumerate(page) if (n, k) not in boilerplate_blocks
        )
        for n, page in enumerate(pages)
    ]


@pytest.mark.parametrize("part_pages", [2_000, 9])
def test_repetition_based_extraction_matches_brute_force(spark, part_pages):
    rng, pages, expected = random.Random(4), [], []
    for host in range(8):
        slot_cardinalities = {
            slot: rng.choice([1, 3, 15, 40, 10_000]) for slot in "abcde"
        }
        site = [
            [("own", make_paragraph(n, rng.choice([8, 60])))]
            + [
                (slot, make_paragraph(ord(slot) * 10_000 + rng.randrange(k), 9))
                for slot, k in slot_cardinalities.items()
            ]
            for n in range(rng.randrange(3, 40))
        ]
        expected += reference_extraction(site)
        for page in site:
            pages.append(
                (
                    f"//{host}.example",
                    "<article>" + "".join(f"<p class={s}>{t}" for s, t in page),
                )
            )
    assert len({len(text.split()) for text in expected}) > 6
    assert run_extraction(spark, pages, part_pages=part_pages) == expected
