"""Extracts the main text of web pages using a recurrent network that labels each page's leaf blocks.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
"""

from __future__ import annotations

import io
import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tickmood.llm import block_network
from tickmood.llm.arrays import Ragged, slices
from tickmood.llm.block_network import TrainingConfig, Weights
from tickmood.llm.html_blocks import (
    vectorize_leaves,
    extract_leaves,
    extract_page_terms,
)
from tickmood.llm.page_layouts import generate_labelled_pages
from tickmood.sources import files

_PARSE_BATCH_SIZE = 100


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier, consisting of a tag-path vocabulary and network weights."""

    vocabulary: dict[str, int]
    weights: Weights

    @classmethod
    def fit(
        cls,
        html_pages: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
        max_terms: int = 512,
    ) -> BlockLabeller:
        """Train on pages where ``data-main="1"`` marks main content and ``data-main="0"`` marks nested boilerplate."""
        top_terms = Counter(
            term for page in html_pages for term in sorted(extract_page_terms(page))
        ).most_common(max_terms)
        vocabulary = {term: index for index, (term, _) in enumerate(top_terms)}
        batch_starts = range(0, max(len(html_pages), 1), _PARSE_BATCH_SIZE)
        batches = [
            _build_training_examples(
                html_pages[start : start + _PARSE_BATCH_SIZE], vocabulary
            )
            for start in batch_starts
        ]
        features, lengths, labels = map(np.concatenate, zip(*batches))
        return cls(vocabulary, block_network.fit(features, lengths, labels, config))

    def main_texts(self, html_pages: Sequence[str]) -> list[str]:
        """For each page, return the blocks with a main-text probability above 0.5, joined by spaces."""
        pages = [extract_leaves(html, self.vocabulary) for html in html_pages]
        logits = block_network.predict(
            self.weights,
            vectorize_leaves(pages, len(self.vocabulary)),
            _count_leaves(pages),
        )
        main_masks = Ragged.of_lengths(logits > 0, _count_leaves(pages))
        return [
            " ".join(leaf.text for leaf in itertools.compress(page, mask))
            for page, mask in zip(pages, main_masks)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the labeller to a new file containing only numeric and string arrays (no pickled objects)."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            terms=np.array(sorted(self.vocabulary, key=self.vocabulary.get), str),
            **self.weights,
        )
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockLabeller:
        """Read a saved labeller."""
        arrays = dict(
            np.load(io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False)
        )
        return cls(
            {term: index for index, term in enumerate(arrays.pop("terms").tolist())},
            arrays,
        )


def _count_leaves(pages: Sequence[Sequence]) -> np.ndarray:
    return np.array(list(map(len, pages)), np.int64)


def _build_training_examples(
    html_pages: Sequence[str], vocabulary: dict[str, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaf feature vectors, per-page leaf counts and leaf labels for labelled pages."""
    pages = [extract_leaves(html, vocabulary) for html in html_pages]
    labels = np.array(
        [leaf.element.labelled_main for page in pages for leaf in page], np.float32
    )
    return vectorize_leaves(pages, len(vocabulary)), _count_leaves(pages), labels


def fit_labeller(
    layouts: int = 5000, config: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Train a labeller on ``layouts`` synthetic pages, for use when no labelled data is available.

    Training uses no crawl data, so the labeller can be trained once, saved and reused across crawls.
    """
    return BlockLabeller.fit(generate_labelled_pages(layouts, config.seed), config)


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add or replace ``output_col`` with the main text of each full page, preserving all rows and other columns.

    Character references are decoded and whitespace is collapsed to single spaces. Null or empty pages, and pages
    with no main text, produce ``""``. The result depends only on the page, regardless of its length or nesting
    depth, so duplicate rows get the same text. Empty input gives an empty result.
    """

    @arrow_udf("string")
    def main_text_udf(html_pages: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"html": html_pages.fill_null("")})], "html")
        return pa.array(
            [
                text
                for batch in batches
                for text in labeller.main_texts(batch[0].to_pylist())
            ],
            pa.string(),
        )

    return pages.withColumn(output_col, main_text_udf(html_col))
