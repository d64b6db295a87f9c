"""Test HTML block parsing, LSTM gradients against finite differences, and text extraction on held-out pages."""

import html
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymill.llm.pages import lstm
from tallymill.llm.pages.blocks import PATH_BITS, parse_blocks
from tallymill.llm.pages.extraction import extract_main_text, train_labeller
from tallymill.llm.pages.features import block_vectors
from tallymill.llm.pages.layouts import LayoutGenerator
from tallymill.llm.reports import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.llm.sites import SITE_TEMPLATES, generate_page
from tests.support import assert_same_rows, collect_rows

# The article and the pages that embed it are synthetic test data.
ARTICLE_TEXT_BLOCKS = [
    "Harbour wall to be rebuilt",
    "The council agreed on Monday to rebuild the old harbour wall, which two winters of storms have left unsafe.",
    "Work should begin in spring and take about a year, during which the fishing boats will moor up the river.",
    "Nobody objected.",
    "The cost is put at three million, half of which the region has promised to pay if the old stones are used again.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_TEXT_BLOCKS[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE_TEXT_BLOCKS[1:]
)
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = "<div><a href=/u>reader7</a></div><p>About time too, I have been saying so to all who listen for years.</p>"
COOKIE_BANNER_HTML = "<p>We use cookies to improve your visit and to show you offers.</p><button>Accept</button>"
PAGES = [
    f"<header><h1><a href=/>The Gazette</a></h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2><article>{COMMENT_HTML}</article></section></main><aside><h3>About us</h3>"
    "<p>The Gazette has served the town and its farms for a century.</p></aside><footer>All rights reserved.</footer>",
    f"<div class=cookieBar>{COOKIE_BANNER_HTML}</div><div id=top-menu>{MENU_HTML}</div><div class='post'>"
    + ARTICLE_HTML.replace(
        "<p>Nobody",
        "<div class=ad-slot>Buy two pairs of boots and pay for one.</div><p>Nobody",
    )
    + f"</div><div class=comment>{COMMENT_HTML}</div><form><p>Get our weekly letter.</p><input><button>Join</button></form>",
    f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3><h3>More</h3>{MENU_HTML}</div>"
    f"<div class=x4><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div><div class=x5>&copy; The Gazette</div>",
]


@pytest.fixture(scope="module")
def labeller(spark, typical):
    return train_labeller(read_table(spark, typical, "pages"))


def run_text_extraction(spark, labeller, pages) -> list[tuple]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id bigint, html string")
    )
    return collect_rows(
        extract_main_text(pages_df.withColumnRenamed("kept", "text"), labeller).select(
            "page_id", "text"
        )
    )


def test_parser_decodes_entities_collapses_whitespace_and_skips_hidden_content():
    page = (
        "<title>t</title><script>var p = '<p>no</p>'</script><!-- <p>no</p> --><nav><ul><li>a<li>b</nav>"
        "<p>Fish &amp;\n\t<b>chi</b>ps<br>&#8364;5 <span hidden>no</span><p><i>1 < 2<p style='display: none'>no"
        f"<div>x&#{'9' * 5000};</div>tail<a href='"
    )
    blocks = parse_blocks(page)
    assert [block.text for block in blocks] == [
        "a",
        "b",
        "Fish & chips €5",
        "1 < 2",
        "x�",
        "tail",
    ]
    assert [bool(block.path & PATH_BITS["nav"]) for block in blocks] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_parser_tolerates_malformed_html():
    assert [
        block.text for block in parse_blocks("a<![x[ no ]]>b<![>c<![endif]>d<![e")
    ] == ["abcd"]
    fragments = "<p> </p> <br> <b> </b> <h1> <li> <td> <script> </script> <!-- --> <![ CDATA[ ]]> <! <? < > & &#xD800; x"
    rng, fragments = Random(0), [
        *fragments.split(),
        "<span class=ad>",
        "<i class>",
        " ",
        "\xa0",
        "\0",
    ]
    for _ in range(5000):
        assert all(
            block.text.encode()
            for block in parse_blocks("".join(rng.choices(fragments, k=12)))
        )


def test_double_line_break_splits_blocks():
    assert [
        block.text for block in parse_blocks("<td>a<br>b<br> <br/><br>c<br>d</td>")
    ] == ["a b", "c d"]


def test_inline_elements_set_path_bits_only_when_wrapping_all_block_text():
    page = "<p><span class=ad>a</span> <a class=adBox>b</a><p><span class=ad>c</span> d<p class='load address'>e"
    assert [
        bool(block.path & PATH_BITS[".advert"]) for block in parse_blocks(page)
    ] == [True, False, False]


def test_gradients_match_finite_differences_and_batched_sequences_are_independent():
    rng = np.random.default_rng(0)
    model = lstm.Labeller(
        *[5 * weights.astype(float) for weights in lstm.init_labeller(5, 3, rng)]
    )
    batch = lstm.Batch(
        rng.normal(size=(8, 5)), np.array([2, 0, 5, 1]), rng.random(8) < 0.5
    )

    def compute_loss(weights: lstm.Labeller) -> float:
        logits = lstm.predict_logits(weights, batch.vectors, batch.lengths)
        return np.logaddexp(0, np.where(batch.labels, -logits, logits)).mean()

    for name, gradient in lstm.compute_gradients(model, batch)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = [
            compute_loss(model._replace(**{name: getattr(model, name) + sign * step}))
            for sign in (1, -1)
        ]
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
    unbatched_logits = lstm.predict_logits(model, batch.vectors[2:7], np.array([5]))
    assert lstm.predict_logits(model, batch.vectors, batch.lengths)[
        2:7
    ] == pytest.approx(unbatched_logits)


def test_extracts_exact_articles_from_larger_crawl(spark, data_dir, labeller):
    def extract_expected_article(page: str) -> str:
        article_html = re.sub(
            r"<[^>]*\Z", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = [
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>", article_html)
        ]
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages = collect_rows(
        pq.read_table(f"{data_dir}/sf0.1/pages.parquet", columns=["page_id", "html"])
    )
    assert_same_rows(
        run_text_extraction(spark, labeller, pages),
        [(page_id, extract_expected_article(page)) for page_id, page in pages],
    )


def test_extracts_article_from_handwritten_layouts(spark, labeller):
    assert run_text_extraction(spark, labeller, [(1, page) for page in PAGES]) == [
        (1, "\n\n".join(ARTICLE_TEXT_BLOCKS))
    ] * len(PAGES)


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_exact_articles_from_common_site_templates(spark, labeller, site):
    pages, articles = zip(*[generate_page(site, Random(seed)) for seed in range(40)])
    extracted = run_text_extraction(spark, labeller, list(enumerate(pages)))
    assert sum(text == articles[page_id] for page_id, text in extracted) >= 38


def test_teasers_in_article_elements_are_not_learned_as_main_text(spark):
    pages, articles = zip(
        *[generate_page("teasers", Random(seed)) for seed in range(240)]
    )
    train_df = spark.createDataFrame(list(zip(pages[40:])), "html string")
    extracted = run_text_extraction(
        spark, train_labeller(train_df, layout_pages=1000), list(enumerate(pages[:40]))
    )
    assert sum(text == articles[page_id] for page_id, text in extracted) >= 38


def test_labeller_generalizes_to_held_out_layouts_and_vocabulary(labeller):
    generator = LayoutGenerator(" ".join(ARTICLE_TEXT_BLOCKS * 9).split(), seed=99)
    pages, labels = zip(*[generator.page() for _ in range(500)])
    is_main = (
        lstm.predict_logits(
            labeller, block_vectors(pages), np.array(list(map(len, pages)))
        )
        > 0
    )
    assert (is_main == np.concatenate(labels)).mean() > 0.98


def test_empty_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{MENU_HTML}</nav><article><h1>{ARTICLE_TEXT_BLOCKS[0]}</h1>{f'<p><b>{ARTICLE_TEXT_BLOCKS[1]}' * 9000}</article><footer>End"
    pages = [(1, None), (2, ""), (None, f"<nav>{MENU_HTML}</nav>"), (4, long_page)]
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (4, "\n\n".join([ARTICLE_TEXT_BLOCKS[0], *[ARTICLE_TEXT_BLOCKS[1]] * 9000])),
    ]
    assert_same_rows(run_text_extraction(spark, labeller, pages), expected)


def test_training_prefers_ground_truth_over_markup_and_accepts_empty_input(spark):
    page = (
        f"<div>{ARTICLE_TEXT_BLOCKS[1]}</div><footer>{ARTICLE_TEXT_BLOCKS[2]}</footer>"
    )
    labelled_df = spark.createDataFrame(
        [(f"{page}<!--{n}-->", ARTICLE_TEXT_BLOCKS[2]) for n in range(200)],
        "html string, truth string",
    )
    assert run_text_extraction(
        spark, train_labeller(labelled_df, "truth", layout_pages=0), [(1, page)]
    ) == [(1, ARTICLE_TEXT_BLOCKS[2])]
    assert (
        run_text_extraction(
            spark, train_labeller(labelled_df.limit(0), layout_pages=20), []
        )
        == []
    )
