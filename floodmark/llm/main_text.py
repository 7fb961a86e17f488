"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Per-line ratios are
smoothed with a Gaussian kernel and clustered to find a threshold. The high-density lines are then used
to select a region of the page, so that an article keeps its headings and short paragraphs.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import lengths_to_offsets, to_string_list
from floodmark.llm.frames import apply_corpus_settings
from floodmark.llm.html_lines import HEADING_TAGS, Element, Line, parse_html_lines

# Elements that can contain a whole article, unlike a paragraph, list or quotation.
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())

_SMOOTHING_SIGMA = 1.0
_SMOOTHING_RADIUS = 3

# Extra weight for text that is marked as content or starts within _TITLE_LINES lines of a title.
_PREFERENCE_WEIGHT = 3
_TITLE_LINES = 5
# Length limit, in characters, for a byline with just a name and a date.
_SHORT_LINE = 60

_MARKUP_KEY = attrgetter("parent", "tag", "classes")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` and ``n_chars``, overwriting any columns with those names.

    The text has one line per block, in page order, with character references decoded and whitespace
    collapsed. Null HTML and boilerplate-only pages produce an empty string. Malformed markup is parsed
    on a best-effort basis. Ties between equally dense regions go to the first. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(map(main_text, to_string_list(html)), pa.string())

    texts = apply_corpus_settings(pages).withColumn("text", extract("html"))
    return texts.withColumn("n_chars", F.length("text").cast("long")).drop("html")


def main_text(html: str) -> str:
    lines, elements = parse_html_lines(html)
    prose_chars = np.array(
        [max(0, len(line.text) - line.link_characters) for line in lines], np.int64
    )
    keep_mask = ~_find_boilerplate_lines(elements, prose_chars)
    prose_chars *= keep_mask
    if not prose_chars.any():
        return ""
    ratios = smooth(
        np.log1p(prose_chars / np.maximum([line.tags for line in lines], 1))
    )
    dense_chars = prose_chars * (ratios >= threshold(ratios))
    keep_mask &= _Page(
        lines, elements, prose_chars, dense_chars if dense_chars.any() else prose_chars
    ).content()
    return "\n".join(line.text for line in compress(lines, keep_mask))


def smooth(values: np.ndarray) -> np.ndarray:
    kernel = np.exp(
        -0.5
        * (np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) / _SMOOTHING_SIGMA) ** 2
    )
    return np.convolve(values, kernel / kernel.sum())[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ]


def threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the low-density centroid fixed at zero."""
    boundary = values.max() / 2
    while (new_boundary := values[values >= boundary].mean() / 2) < boundary:
        boundary = new_boundary
    return boundary


def _find_boilerplate_lines(
    elements: list[Element], prose_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of lines in boilerplate elements. Wrappers of the main content are exempt, regardless of name."""
    offsets = lengths_to_offsets(prose_chars).tolist()
    wraps_content = [element.tag in ("body", "html") for element in elements]
    depth_deltas = np.zeros(len(prose_chars) + 1, np.int64)
    for index in range(len(elements) - 1, 0, -1):
        element = elements[index]
        wraps_content[element.parent] |= wraps_content[index] or element.tag in (
            "main",
            "h1",
        )
        is_wrapper = (
            wraps_content[index]
            and offsets[element.end] - offsets[element.first] > 0.8 * offsets[-1]
        )
        if element.is_furniture and not (is_wrapper and element.tag in _CONTAINER_TAGS):
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


class _Page:
    """A page's lines and containers, with per-line counts of non-link (``prose``) and high-density (``dense``) characters."""

    def __init__(
        self,
        lines: list[Line],
        elements: list[Element],
        prose_chars: np.ndarray,
        dense_chars: np.ndarray,
    ):
        self.lines = lines
        self.elements = elements
        self.prose = prose_chars
        self.dense = dense_chars
        self.tags = [elements[line.element].tag for line in lines]
        # Track each element's nearest enclosing multi-line or content container, and nearest enclosing article.
        self.holders, self.articles = [0], [None]
        for index, element in enumerate(elements[1:], 1):
            is_container = element.tag in _CONTAINER_TAGS and (
                element.is_content or element.end - element.first > 1
            )
            self.holders.append(index if is_container else self.holders[element.parent])
            self.articles.append(
                index if element.tag == "article" else self.articles[element.parent]
            )

    def content(self) -> np.ndarray:
        """Return a line mask for the container with the most dense text, including its title and continuations."""
        best = self._densest()
        link_list_mask = self._link_lists()
        if (article := self.articles[best]) is not None:
            start = self.elements[article].first
            end = self.elements[article].end
        elif self.elements[best].tag in ("body", "html"):
            start, end = self._dense_run(link_list_mask.cumsum())
        else:
            start, end = self._with_twins(self.elements[best])
            start = (
                start
                if (title_index := self._title_before(start)) is None
                else title_index
            )
        content_mask = np.zeros(len(self.lines), bool)
        content_mask[start:end] = True
        for record_span in self._record_lists(self.elements[best], end):
            content_mask[record_span] = False
        return content_mask & ~link_list_mask

    def _densest(self) -> int:
        """Return the top-scoring container, favouring titled and early ones since articles precede reader comments."""
        weights = Counter()
        dense_offsets = lengths_to_offsets(self.dense)
        for i in np.flatnonzero(self.prose):
            container = self.holders[self.lines[i].element]
            weights[container] += (
                self.dense[i]
                + _PREFERENCE_WEIGHT
                * self.prose[i]
                * self.elements[container].in_content
            )
        titled_articles = {
            self.articles[line.element]
            for line, tag in zip(self.lines, self.tags)
            if tag == "h1"
        } - {None}

        def score_container(index: int) -> tuple[bool, float]:
            element = self.elements[index]
            position_decay = 1 - dense_offsets[element.first] / (2 * dense_offsets[-1])
            has_title = (
                element.tag not in ("body", "html")
                and self._title_before(element.first) is not None
            )
            return self.articles[index] in titled_articles, weights[
                index
            ] * position_decay * (1 + _PREFERENCE_WEIGHT * has_title)

        return max(weights, key=score_container)

    def _title_before(self, start: int) -> int | None:
        """Return the index of a title line at or shortly before ``start``, with at most one paragraph in between."""
        for i in range(start, max(start - _TITLE_LINES, -1), -1):
            if self.tags[i] == "h1" and self.prose[i]:
                return (
                    i
                    if np.count_nonzero(self.prose[i + 1 : start] >= _SHORT_LINE) <= 1
                    else None
                )
        return None

    def _link_lists(self) -> np.ndarray:
        """Return a mask of lines that are mostly links, excluding headings and isolated paragraphs."""
        is_link_heavy = np.array(
            [line.link_characters > 0.6 * len(line.text) for line in self.lines]
        )
        is_link_heavy &= np.array([tag not in HEADING_TAGS for tag in self.tags])
        has_adjacent_links = np.append(is_link_heavy[1:], False) | np.append(
            False, is_link_heavy[:-1]
        )
        return is_link_heavy & (has_adjacent_links | (np.array(self.tags) != "p"))

    def _dense_run(self, segment_ids: np.ndarray) -> tuple[int, int]:
        """Return the span for a page with no container: dense lines of text-heavy segments between menus, plus adjacent prose."""

        def is_prose(index: int) -> bool:
            is_paragraph = 0 <= index < len(self.lines) and self.tags[index] != "div"
            return is_paragraph and 2 * self.prose[index] > len(self.lines[index].text)

        weights = np.bincount(segment_ids, self.dense)
        first, last = np.flatnonzero(
            self.dense * (4 * weights[segment_ids] >= weights.max())
        )[[0, -1]]
        while is_prose(first - 1):
            first -= 1
        while is_prose(last + 1):
            last += 1
        return first, last + 1

    def _with_twins(self, container: Element) -> tuple[int, int]:
        """Extend the span to siblings with the same classes, or else heading level, as an article may be split across them."""
        siblings = [
            other
            for other in self.elements
            if _MARKUP_KEY(other) == _MARKUP_KEY(container) and other.end > other.first
        ]
        if not container.classes and container.tag != "section":
            first_tag = self.tags[container.first]
            siblings = [
                other
                for other in siblings
                if other is container
                or self.tags[other.first] == first_tag in HEADING_TAGS
            ]
        return siblings[0].first, siblings[-1].end

    def _record_lists(self, container: Element, end: int) -> Iterator[slice]:
        """Yield spans of unlabelled comments and teasers: trailing blocks with the same markup and short first lines."""
        blocks_by_markup = defaultdict(list)
        for element in self.elements:
            if (
                element.tag in ("article", "div")
                and container.first < element.first < element.end - 1 < end
            ):
                blocks_by_markup[_MARKUP_KEY(element)].append(element)
        for markup, blocks in blocks_by_markup.items():
            first_lines = [
                (self.tags[block.first], len(self.lines[block.first].text))
                for block in blocks
            ]
            are_records = len(blocks) > 1 and all(
                tag not in HEADING_TAGS and size < _SHORT_LINE
                for tag, size in first_lines
            )
            if (
                are_records
                and markup != _MARKUP_KEY(container)
                and not self.dense[blocks[-1].end : end].any()
            ):
                parent = self.elements[blocks[0].parent]
                yield slice(
                    (
                        parent.first
                        if container.first < parent.first == blocks[0].first - 1
                        else blocks[0].first
                    ),
                    end,
                )
