"""Extracts a page's main text by labelling all its blocks jointly with a minimum cut.

A linear classifier scores each block with its log-odds of being content, which become its capacity to the source or
the sink. Adjacent blocks, and sibling blocks of the same type, are connected by edges that penalise different labels.
For adjacent blocks the penalty decreases with their distance in the element tree. This smoothing keeps a short line
between paragraphs and drops a long entry in a link list, even where the classifier alone would decide otherwise.

The classifier is weakly supervised: it trains on pages whose markup identifies the article, with no manual labels.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from operator import mul
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.html_blocks import HEADINGS, Block, Page, tree_distance
from clickledger.llm.min_cut import min_cut_source_side
from clickledger.llm.outline import Outline
from clickledger.llm.sampling import sample_by_id
from clickledger.llm.tasks import to_utf8_bytes, map_batches, with_computed_columns

# Tags that contain prose, and sentence-ending punctuation.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
SENTENCE_ENDS = tuple('.!?…。！？"”')

MAX_TREE_DISTANCE = 12
NEWTON_STEPS = 50
# Pages from one site share a template, so a sample of any size counts as at most this many independent blocks.
EFFECTIVE_SAMPLE_SIZE = 500
_CAPACITY_UNITS = 100


class Features(NamedTuple):
    """A block's feature vector, or the corresponding classifier weights.

    ``is_loose`` flags a block in a non-prose container when the article has paragraphs. The outline's *core* is the
    fallback on pages without article markup. The last five features are fractions of the block's characters.
    """

    bias: float
    log_length: float
    ends_sentence: float
    is_heading: float
    is_loose: float
    in_core: float
    beside_core: float
    in_link: float
    in_furniture: float
    in_named_content: float
    in_article: float
    beside_article: float


# Default weights, also used as the prior mean during training.
PRIOR_WEIGHTS = Features(
    bias=-2.0,
    log_length=0.6,
    ends_sentence=1.0,
    is_heading=1.0,
    is_loose=0.0,
    in_core=2.5,
    beside_core=-2.5,
    in_link=-7.0,
    in_furniture=-20.0,
    in_named_content=2.0,
    in_article=6.0,
    beside_article=-7.0,
)
_EXAMPLES = pa.schema(dict.fromkeys([*Features._fields, "is_content"], pa.float64()))


@dataclass(frozen=True)
class MainText:
    """Removes boilerplate. ``adjacency`` and ``kinship`` weight the adjacent and sibling edges, in log-odds."""

    weights: Features = PRIOR_WEIGHTS
    adjacency: float = 1.5
    kinship: float = 0.75

    @classmethod
    def fit(cls, pages: DataFrame, max_pages: int = 2000, seed: int = 0) -> Self:
        """Fit a logistic regression on the blocks of a seeded sample of ``max_pages`` rows (``page_id``, ``html``).

        Only counts of rounded feature vectors are collected to the driver. The weights are initialised to and
        regularised towards ``PRIOR_WEIGHTS``, so they are unchanged if no page has article markup.
        """
        sample = sample_by_id(pages, pages.select("page_id"), max_pages, seed).select(
            F.col("html").cast("string")
        )
        counts_df = (
            map_batches(sample, _build_training_examples, _EXAMPLES)
            .groupBy(_EXAMPLES.names)
            .count()
        )
        examples = np.array(sorted(counts_df.collect())).reshape(
            -1, len(counts_df.columns)
        )
        return cls(
            Features(
                *_fit_map_weights(
                    examples[:, :-2], examples[:, -2], examples[:, -1]
                ).tolist()
            )
        )

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add or replace the ``text``, ``n_blocks`` and ``n_kept_blocks`` columns, without a shuffle.

        Character references are decoded, whitespace within a block is collapsed to one space, and content blocks are
        joined in page order with a blank line. A null page, or one without content, yields empty text. Pages are
        parsed in full regardless of length or depth, and a block is dropped if the cut is tied on it. Rows are
        processed independently, so duplicates and nulls in other columns pass through and empty input stays empty.
        """
        schema = pa.schema(
            {"text": pa.string(), "n_blocks": pa.int64(), "n_kept_blocks": pa.int64()}
        )
        return with_computed_columns(pages, self._extract, schema, html)

    def label(self, page: Page) -> list[bool]:
        """Return a mask of the page's content blocks."""
        log_odds = [
            sum(map(mul, self.weights, features)) for features in block_features(page)
        ]
        edges = [
            (u, v, round(weight * _CAPACITY_UNITS))
            for u, v, weight in self._edges(page.blocks)
        ]
        return min_cut_source_side(
            [round(value * _CAPACITY_UNITS) for value in log_odds], edges
        )

    def _edges(self, blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
        last_index_by_key = {}
        for index, block in enumerate(blocks):
            if index:
                distance = tree_distance(
                    blocks[index - 1].box, block.box, MAX_TREE_DISTANCE
                )
                yield index - 1, index, self.adjacency / max(distance - 1, 1)
            sibling_key = block.box.box, block.box.tag, block.box.names
            if last_index_by_key.get(sibling_key, index) < index - 1:
                yield last_index_by_key[sibling_key], index, self.kinship
            last_index_by_key[sibling_key] = index

    def _extract(self, pages: Sequence[bytes]) -> dict:
        result = {"text": [], "n_blocks": [], "n_kept_blocks": []}
        for page in map(_parse_html, pages):
            content_texts = [
                block.text for block in compress(page.blocks, self.label(page))
            ]
            result["text"].append("\n\n".join(content_texts))
            result["n_blocks"].append(len(page.blocks))
            result["n_kept_blocks"].append(len(content_texts))
        return result


def _parse_html(html: bytes) -> Page:
    return Page(html.decode("utf-8-sig", errors="replace"))


def _build_training_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield two examples per block for pages with article markup: one with the markup features and one without.

    Links inside the article are skipped because their label is ambiguous.
    """
    for page in (
        _parse_html(html) for batch in batches for html in to_utf8_bytes(batch["html"])
    ):
        rows = []
        for marked, unmarked in zip(
            block_features(page), block_features(page, heed_marks=False), strict=True
        ):
            is_content = marked.in_article > 0.5 > marked.in_furniture
            if marked.in_article + marked.beside_article and not (
                is_content and marked.in_link > 0.5
            ):
                rows += [
                    (*marked, is_content),
                    (*unmarked._replace(in_furniture=0), is_content),
                ]
        rounded = np.round(np.reshape(rows, (-1, len(_EXAMPLES))) * 4) / 4
        yield dict(zip(_EXAMPLES.names, rounded.T, strict=True))


def _fit_map_weights(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the MAP weights with damped Newton steps, under a unit-variance Gaussian prior."""
    weights = prior = np.array(PRIOR_WEIGHTS)
    counts = counts / max(counts.sum() / EFFECTIVE_SAMPLE_SIZE, 1)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + weights - prior
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(np.abs(step).max(), 1)
    return weights


def block_features(page: Page, heed_marks: bool = True) -> list[Features]:
    """Compute the feature vector of each block.

    The article is the page's <article> elements if they contain enough of its prose, otherwise its <main>, if any.
    An article without a title uses the <h1> of <main>, and its title counts as prose even if it is a link.
    """
    outline, prose_sizes = Outline(page), Counter()
    for context, size in (run for block in page.blocks for run in outline.prose(block)):
        prose_sizes[context.article, context.main] += size
    article_size = prose_sizes[True, False] + prose_sizes[True, True]
    has_articles = article_size > 0 and article_size * 4 >= prose_sizes[False, True]
    use_markup = heed_marks and (has_articles or prose_sizes[False, True] > 0)
    contexts = outline.settings
    core = set() if use_markup else outline.core
    lacks_title = not any(contexts[title].article for title in outline.titles)
    paragraphs = (
        block.box
        for block in page.blocks
        if block.box.tag == "p" and not contexts[block.box].furniture
    )
    has_paragraphs = any(box in core or not core for box in paragraphs)

    features = []
    for block in page.blocks:
        box, total, link, boilerplate, named, article = (
            block.box,
            sum([size for _, size in block.sizes]),
            0,
            0,
            0,
            0,
        )
        use_main = not has_articles or lacks_title and box.tag == "h1"
        for element, size in block.sizes:
            context = contexts[element]
            fraction = size / total
            in_article = use_markup and (
                has_articles and context.article or use_main and context.main
            )
            link += fraction * (
                context.link and not (in_article and box in outline.titles)
            )
            boilerplate += fraction * context.furniture
            named += fraction * (context.named_content and not use_markup)
            article += fraction * in_article
        shape = (
            min(math.log2(1 + len(block.text) / 6), 6),
            block.text.endswith(SENTENCE_ENDS),
            box.tag in HEADINGS,
        )
        layout = (
            has_paragraphs and box.tag not in PROSE_TAGS,
            box in core,
            bool(core) and box not in core,
        )
        features.append(
            Features(
                1,
                *shape,
                *layout,
                link,
                boilerplate,
                named,
                article,
                use_markup * (1 - article)
            )
        )
    return features
