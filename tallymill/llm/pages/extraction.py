"""Extract the main text of web pages with a recurrent block labeller (based on Leonhardt et al., "BoilerNet", 2020).

Each page is split into blocks, and a bidirectional LSTM processes their tag paths and hashed words, so every block is
classified with full-page context. The model is trained on a bounded sample and is tens of kilobytes in size.
Extraction is a single pass over all pages with no shuffle.

Edge cases: null or empty HTML and pages with no main text produce an empty string. Malformed HTML is parsed on a
best-effort basis, and long pages are not truncated. Every row gets a result, including rows with a null or duplicate
id. Other columns pass through unless an output column has the same name. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.pages import lstm
from tallymill.llm.pages.blocks import PATH_BITS, ROLE_WORDS, Block, parse_blocks
from tallymill.llm.pages.features import block_vectors
from tallymill.llm.pages.layouts import LayoutGenerator
from tallymill.llm.rows import text_or_empty, utf8_bytes

Example = tuple[list[Block], list[bool]]

_ARTICLE = PATH_BITS["article"]
_BOILERPLATE_ROLES = [
    f".{role}" for role in ROLE_WORDS if role not in ("content", "header")
]
_BOILERPLATE_MASK = sum(
    PATH_BITS[token]
    for token in ("aside", "footer", "form", "nav", *_BOILERPLATE_ROLES)
)
_STATE_SIZE, _EPOCHS, _PAGES_PER_STEP = 24, 5, 24
_BLOCKS_PER_BATCH = 4096


def train_labeller(
    pages: DataFrame,
    main_text: str | None = None,
    sample_pages: int = 300,
    sample_page_bytes: int = 200_000,
    layout_pages: int = 3000,
    seed: int = 0,
) -> lstm.Labeller:
    """Train the labeller on up to ``sample_pages`` pages whose ``html`` is at most ``sample_page_bytes`` bytes.

    If ``main_text`` names a column of ground-truth article text, labels come from that column. Otherwise they are
    inferred from pages with exactly one ``article`` element, since additional ones may be teasers or comments. The
    training set is augmented with ``layout_pages`` synthetic pages that reuse the sample's words in other layouts.
    """
    fraction = min(4 * sample_pages / max(pages.count(), 1), 1.0)
    ground_truth = (
        F.lit(None).cast("string") if main_text is None else text_or_empty(main_text)
    )
    candidates = pages.select(
        utf8_bytes("html").alias("html"), ground_truth.alias("known")
    )
    candidates = candidates.withColumn(
        "draw", F.xxhash64(F.lit(seed), "html") / 2.0**64 + 0.5
    )
    eligible = candidates.filter(
        (F.col("draw") <= fraction) & F.length("html").between(1, sample_page_bytes)
    )
    sample = eligible.distinct().orderBy("draw", "known").take(sample_pages)

    examples = [
        _label_blocks(row.html.decode(errors="replace"), row.known) for row in sample
    ]
    layouts = LayoutGenerator(
        [
            word
            for blocks, _ in examples
            for block in blocks
            for word in block.text.split()
        ],
        seed,
    )
    examples = [(blocks, labels) for blocks, labels in examples if any(labels)]
    examples += [layouts.page() for _ in range(layout_pages)]
    return lstm.fit(list(_training_batches(examples)), _STATE_SIZE, _EPOCHS, seed)


def extract_main_text(pages: DataFrame, labeller: lstm.Labeller) -> DataFrame:
    """Replace the ``html`` column with ``text``: the predicted main-content blocks, separated by blank lines."""

    def extract(html_batch: pa.Array) -> pa.Array:
        parsed = (
            parse_blocks(html.as_py().decode(errors="replace")) for html in html_batch
        )
        return pa.array(
            [
                text
                for batch in _batch_pages(parsed)
                for text in _predict_main_texts(labeller, batch)
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string")(utf8_bytes("html"))
    ).drop("html")


def _label_blocks(html: str, ground_truth: str | None) -> Example:
    blocks = parse_blocks(html)
    if ground_truth is None:
        has_one_article = html.lower().count("<article") == 1
        return blocks, [
            bool(
                has_one_article
                and block.path & _ARTICLE
                and not block.path & _BOILERPLATE_MASK
            )
            for block in blocks
        ]
    ground_truth_lines = {" ".join(line.split()) for line in ground_truth.splitlines()}
    return blocks, [block.text in ground_truth_lines for block in blocks]


def _training_batches(examples: list[Example]) -> Iterator[lstm.Batch]:
    examples = sorted(
        (example for example in examples if example[0]),
        key=lambda example: len(example[0]),
    )
    for start in range(0, len(examples), _PAGES_PER_STEP):
        pages, labels = zip(*examples[start : start + _PAGES_PER_STEP])
        yield lstm.Batch(
            block_vectors(pages),
            np.array(list(map(len, pages))),
            np.concatenate(labels),
        )


def _batch_pages(pages: Iterable[list[Block]]) -> Iterator[list[list[Block]]]:
    """Group consecutive whole pages into batches large enough to amortize NumPy overhead."""
    batch, n_blocks = [], 0
    for blocks in pages:
        batch.append(blocks)
        n_blocks += len(blocks)
        if n_blocks >= _BLOCKS_PER_BATCH:
            yield batch
            batch, n_blocks = [], 0
    yield batch


def _predict_main_texts(labeller: lstm.Labeller, pages: list[list[Block]]) -> list[str]:
    if not any(pages):
        return [""] * len(pages)
    is_main = iter(
        lstm.predict_logits(
            labeller, block_vectors(pages), np.array(list(map(len, pages)))
        )
        > 0
    )
    return [
        "\n\n".join(block.text for block in blocks if next(is_main)) for blocks in pages
    ]
