"""Extract article text from web pages by sequence labelling of their text blocks.

A bidirectional LSTM reads a page's blocks in order, so each is classified in the context of the
whole page: a short line is kept between two paragraphs but dropped between two menus. See Leonhardt,
Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", WWW 2020.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, compress
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.batches import map_slices, sizes_to_offsets, text_or_empty
from maltlake.llm.html_blocks import Block, extract_block_features, split_blocks
from maltlake.llm.lstm import SequenceLabeller, TrainingConfig, train_labeller
from maltlake.llm.page_layouts import generate_page
from maltlake.llm.samples import bounded_sample

SAMPLE_PAGES = 200
TRAINING_PAGES = 3_000

_FALLBACK_TEXT = "Any sentence will do where the crawl has no text of its own to lend."


def train_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    training_pages: int = TRAINING_PAGES,
    config: TrainingConfig = TrainingConfig(),
) -> SequenceLabeller:
    """Train a labeller on ``training_pages`` synthetic pages built from unlabelled crawl text.

    Only ``sample_pages`` pages, sampled by hash, are collected to the driver. If labelled pages are
    available, use :func:`fit_extractor`.
    """
    pages = pages.select("page_id", text_or_empty("html").alias("html"))
    sample = bounded_sample(pages, sample_pages).collect()
    texts = [block.text for _, html in sample for block in split_blocks(html)] or [
        _FALLBACK_TEXT
    ]
    rng = Random(config.seed)
    return fit_extractor(
        [generate_page(texts, rng) for _ in range(training_pages)], config
    )


def fit_extractor(
    examples: Sequence[tuple[Sequence[Block], Sequence[bool]]],
    config: TrainingConfig = TrainingConfig(),
) -> SequenceLabeller:
    """Train a labeller on pages whose blocks are labelled as article text or boilerplate."""
    pages, labels = zip(*examples)
    offsets = sizes_to_offsets([len(blocks) for blocks in pages])
    is_article = np.fromiter(chain.from_iterable(labels), np.float32)
    return train_labeller(extract_block_features(pages), offsets, is_article, config)


def extract_articles(pages: DataFrame, model: SequenceLabeller) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every row, without a shuffle.

    The text contains the article's blocks in page order, one per line, from the entire ``html``. A
    null or empty page yields an empty string. Null ids and urls are passed through, duplicate rows
    are preserved, and other columns are ignored.
    """
    articles = map_slices(
        pages.select("page_id", "url", text_or_empty("html").alias("html")),
        lambda ids, urls, htmls: (
            ids,
            urls,
            extract_article_texts(htmls.to_pylist(), model),
        ),
        "page_id long, url string, text string",
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article_texts(htmls: Sequence[str], model: SequenceLabeller) -> list[str]:
    """Return the article text of each HTML page."""
    pages = [split_blocks(html) for html in htmls]
    offsets = sizes_to_offsets([len(blocks) for blocks in pages])
    is_article = model.probabilities(extract_block_features(pages), offsets) >= 0.5
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(pages, np.split(is_article, offsets[1:-1]))
    ]
