"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio. Per-line ratios are smoothed with a Gaussian kernel, and 2-means
clustering sets a per-page threshold between dense and sparse lines. The dense lines in a container form
a region. The highest-scoring region is selected as the article and expanded to its enclosing element to
retain the title and short paragraphs. Adjacent dense sibling containers are then merged into it.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxbeat.llm.blocks import Columns, with_arrow_columns
from rxbeat.llm.corpus import text_or_empty
from rxbeat.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Line,
    parse_lines,
)

# Standard deviation of the smoothing kernel, in lines.
SIGMA = 1.0
# Weight multiplier per markup signal: inside an article, in the headline's container, or in the region after the headline.
MARKUP_BONUS = 4
# Lines above this link density are treated as navigation, unless they are paragraphs or isolated links.
LINK_DENSITY_THRESHOLD = 0.6
# Maximum lines to prepend when the headline, lead and byline are in a separate container before the article.
HEAD_LINES = 3
# A sibling container is treated as a side note if it is shorter than both this limit and half of the article.
NOTE_CHARS = 150


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the edges."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask for the upper cluster of the two-way split that minimizes within-cluster variance.

    A zero is appended to the values so that a page containing only content is not split.
    """
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    sums = np.cumsum(sorted_values)
    separation = (
        sums[:-1] ** 2 / lower_sizes + (sums[-1] - sums[:-1]) ** 2 / lower_sizes[::-1]
    )
    return values >= sorted_values[1 + separation.argmax()]


def _non_boilerplate_mask(
    lines: list[Line], elements: list[Element], non_link_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines outside all elements marked up as boilerplate (menus, ads, comments, etc.).

    A class such as "has-sidebar", or a form wrapping the whole page, would be a false positive. An element is
    therefore exempt if it contains the main element, or both the headline and most of the text.
    """
    char_offsets = np.concatenate([[0], np.cumsum(non_link_chars)])
    headline_counts = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    main = next(
        (
            element
            for element in elements
            if element.tag == "main" and element.start < element.stop
        ),
        None,
    )
    depth_deltas = np.zeros(len(lines) + 1, int)
    for element in elements:
        start, stop = element.start, element.stop
        if element.furniture and start < stop:
            text_fraction = (char_offsets[stop] - char_offsets[start]) / max(
                char_offsets[-1], 1
            )
            may_wrap_article = (
                headline_counts[stop] > headline_counts[start]
                or element.tag == "form"
                and text_fraction == 1
            )
            has_most_text = (
                text_fraction > 0.5 or element.tag == "article"
            ) and stop - start > 1
            contains_main = (
                main
                and start <= main.start
                and main.stop <= stop
                and not element.article
            )
            if not (
                may_wrap_article
                and has_most_text
                and element.tag != "header"
                or contains_main
            ):
                depth_deltas[start] += 1
                depth_deltas[stop] -= 1
    return np.cumsum(depth_deltas[:-1]) == 0


def _find_main_region(
    lines: list[Line], weights: dict[int, int], headline: int | None
) -> tuple[Element, list[int]]:
    """Return the article's enclosing element and the indices of its dense lines.

    Sibling containers of the same type are scored as one region.
    """

    def get_region_key(index: int) -> tuple:
        container = lines[index].block.box
        if container.article and container.article.tag != "main":
            return container.article, None
        return (
            (container.parent, container.tag, container.classes)
            if container.classes or container.tag == "section"
            else (container, None)
        )

    body_indices = (
        []
        if headline is None
        else [
            i
            for i in weights
            if i > headline and lines[i].block.tag not in HEADING_TAGS
        ]
    )
    # A container with only a lead paragraph below the headline is the article's header, not its body.
    header_indices = [i for i in body_indices if i < lines[headline].block.box.stop]
    body_indices = (
        body_indices[1:]
        if len(header_indices) == 1 and not lines[headline].block.article
        else body_indices
    )
    scores: Counter[tuple] = Counter()
    for index, weight in weights.items():
        in_headline_container = (
            len(header_indices) > 1 and headline <= index <= header_indices[-1]
        )
        in_first_body_region = bool(body_indices) and get_region_key(
            index
        ) == get_region_key(body_indices[0])
        num_signals = (
            bool(lines[index].block.article)
            + in_headline_container
            + in_first_body_region
        )
        scores[get_region_key(index)] += weight * MARKUP_BONUS**num_signals
    best_key = max(scores, key=scores.get)
    region = [index for index in weights if get_region_key(index) == best_key]
    article_root = best_key[0] if best_key[1] is None else lines[region[0]].block.box
    return (
        article_root if article_root.stop > region[-1] else article_root.parent
    ), region


def _expand_region(
    lines: list[Line],
    article_root: Element,
    region: list[int],
    is_candidate: np.ndarray,
    headline: int | None,
) -> range:
    """Expand the region to the whole article element, or otherwise to the surrounding prose lines."""
    if article_root is article_root.article and article_root.tag != "main":
        return range(article_root.start, article_root.stop)
    container_types = {
        (lines[index].block.box.tag, lines[index].block.box.classes) for index in region
    }

    def is_article_line(index: int) -> bool:
        block = lines[index].block
        matches_region = (
            block.box.tag,
            block.box.classes,
        ) in container_types or block.tag in TABLE_TAGS
        return matches_region or block.box is article_root and block.tag in PROSE_TAGS

    matches = [
        index
        for index in range(article_root.start, article_root.stop)
        if is_candidate[index] and is_article_line(index)
    ]
    first = min(region + matches)
    last = max(region + matches)
    return range(
        (
            headline
            if headline is not None and article_root.start <= headline < first
            else first
        ),
        last + 1,
    )


def _merge_sibling_containers(
    lines: list[Line],
    article_root: Element,
    article: range,
    non_boilerplate: np.ndarray,
    is_candidate: np.ndarray,
    weights: dict[int, int],
) -> range:
    """Extend the article over adjacent dense containers, stopping at a headline, a menu or nested containers.

    Side notes, subheadings and boilerplate in between do not stop the merge. If each paragraph below a headline
    has its own container, short containers of the same type are included too.
    """

    @cache
    def get_outer_wrapper(element: Element) -> Element:
        while element.parent and (element.parent.start, element.parent.stop) == (
            element.start,
            element.stop,
        ):
            element = element.parent
        return element

    main_container = get_outer_wrapper(
        lines[max(article, key=lambda index: weights.get(index, 0))].block.box
    )
    parent = main_container.parent
    if (
        parent is None
        or article_root is article_root.article
        and (
            article_root.tag != "main"
            or main_container is get_outer_wrapper(article_root)
        )
    ):
        return article
    container_chars: Counter[Element] = Counter()
    for index, weight in weights.items():
        if lines[index].block.tag not in HEADING_TAGS:
            container_chars[get_outer_wrapper(lines[index].block.box)] += weight
    min_chars = min(NOTE_CHARS, sum(weights.get(index, 0) for index in article) / 2)
    preceding_blocks = (
        line.block for line in lines[parent.start : main_container.start]
    )
    has_wrapped_paragraphs = main_container.stop - main_container.start == 1 and any(
        b.tag == "h1" and get_outer_wrapper(b).parent is parent
        for b in preceding_blocks
    )

    def extend_boundary(boundary: int, indices: range) -> int:
        consecutive_links = 0
        for index in (index for index in indices if non_boilerplate[index]):
            block = lines[index].block
            container = get_outer_wrapper(lines[index].block.box)
            consecutive_links = 0 if is_candidate[index] else consecutive_links + 1
            is_nested = container.parent is not parent and block.box is not parent.box
            if (
                block.tag == "h1"
                or consecutive_links > 1
                or is_nested
                and index in weights
            ):
                break
            is_paragraph = has_wrapped_paragraphs and (
                container.tag,
                container.classes,
            ) == (main_container.tag, main_container.classes)
            if (
                is_candidate[index]
                and container.parent is parent
                and (is_paragraph or container_chars[container] >= min_chars)
            ):
                boundary = index
        return boundary

    first, last = article[0], article[-1]
    if not any(lines[index].block.tag == "h1" for index in article):
        first = extend_boundary(first, range(first - 1, parent.start - 1, -1))
    return range(first, extend_boundary(last, range(last + 1, parent.stop)) + 1)


def extract_main_text(html: str) -> str:
    """Extract the article text from a page, with one line per block element."""
    lines, elements = parse_lines(html)
    total_chars, link_chars, tag_counts = (
        np.array([(len(line.text), line.link_chars, line.tags) for line in lines])
        .reshape(-1, 3)
        .T
    )
    non_link_chars = np.maximum(total_chars - link_chars, 0)
    non_boilerplate = _non_boilerplate_mask(lines, elements, non_link_chars)
    is_link_heavy = link_chars > LINK_DENSITY_THRESHOLD * total_chars
    is_candidate = non_boilerplate & ~is_link_heavy
    if not is_candidate.any():
        return ""

    # Use a log scale so that one very long paragraph cannot push the threshold above typical paragraphs.
    density = smooth(
        np.log1p(
            np.where(non_boilerplate, non_link_chars / np.maximum(tag_counts, 1), 0)
        )
    )
    is_dense = upper_cluster_mask(np.where(is_candidate, density, 0))
    headlines = [
        index
        for index, line in enumerate(lines)
        if line.block.tag == "h1" and is_candidate[index]
    ]
    # Always consider paragraphs in the headline's container: a short article can look sparse next to long comments.
    headline_container = lines[headlines[0]].block.box if headlines else None
    is_dense |= is_candidate & [
        line.block.box is headline_container and line.block.tag == "p" for line in lines
    ]
    weights = {
        int(index): int(non_link_chars[index]) for index in np.flatnonzero(is_dense)
    }
    article_root, region = _find_main_region(
        lines, weights, headlines[0] if headlines else None
    )
    headline = max((index for index in headlines if index <= region[0]), default=None)
    article = _expand_region(lines, article_root, region, is_candidate, headline)
    article = _merge_sibling_containers(
        lines, article_root, article, non_boilerplate, is_candidate, weights
    )

    def is_citation(index: int) -> bool:
        tag = lines[index].block.tag
        is_isolated = (
            is_link_heavy[max(index - 1, article.start) : index + 2].sum() == 1
        )
        return non_boilerplate[index] and (
            tag == "p"
            or tag in HEADING_TAGS
            or is_isolated
            and tag in PROSE_TAGS | TABLE_TAGS
        )

    selected_indices = [
        index for index in article if is_candidate[index] or is_citation(index)
    ]
    is_missing_title = (
        headline is not None
        and lines[selected_indices[0]].block.tag not in HEADING_TAGS
    )
    if is_missing_title and 0 < article.start - headline <= HEAD_LINES:
        selected_indices = [
            index for index in range(headline, article.start) if is_candidate[index]
        ] + selected_indices
    return "\n".join(lines[index].text for index in selected_indices)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from each row's full ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are
    joined with newlines. The text is empty if the page is null or has no article.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        return {"text": [extract_main_text(html) for html in batch.to_pylist()]}

    extracted_df = with_arrow_columns(
        pages, extract_batch, "text string", text_or_empty("html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
