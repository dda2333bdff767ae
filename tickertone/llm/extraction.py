"""Main content extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Article paragraphs share a root-to-leaf tag path with a high density of text and punctuation per container
element. Menus, teasers and comments have little text, or spread it over many containers. For each page:

1. Sum text length and punctuation count per tag path, and divide by the number of containers.
2. Smooth both ratios across neighbouring paths in the tree, so that an article's headings, lists, quotations
   and tables are retained even when short.
3. Combine the ratios with the fraction of non-link text and the hints from the path's element names.
4. Select the blocks whose paths score at least a given fraction of the maximum score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.llm.html_blocks import Block, Element, parse_blocks
from tickertone.llm.page_parts import (
    ARTICLE_CONTENT_TAGS,
    find_article_scope,
    holder_of,
    remove_boilerplate,
    remove_orphan_headings,
)
from tickertone.llm.runtime import Columns, add_columns, as_strings

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
# Decay applied to a ratio at each element boundary, and the weight of paths outside the article scope.
_BORDER_FACTOR = 0.4
_OUTSIDE_FACTOR = 0.02


@dataclass(frozen=True)
class _TagPath:
    """Statistics for one tag path: a representative element, a prior from link density and scope, and both ratios."""

    leaf: Element
    repeats: bool
    holders: int
    prior: float
    length_ratio: float
    punctuation_ratio: float

    @classmethod
    def of(cls, blocks: Sequence[Block], in_scope: bool) -> _TagPath:
        elements = {block.element for block in blocks}
        length = sum(len(block.text) for block in blocks)
        non_link_ratio = 1 - sum(block.link_chars for block in blocks) / length
        prior = min(1, 2 * non_link_ratio) * (1 if in_scope else _OUTSIDE_FACTOR)
        n_containers = len(set(map(holder_of, elements)))
        weight = prior / n_containers
        punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
        return cls(
            blocks[0].element,
            len(elements) > 1,
            n_containers,
            prior,
            weight * length,
            weight * punct_count,
        )

    def _reach(
        self, is_decay_exempt: Callable[[Element], bool]
    ) -> Iterator[tuple[int, float]]:
        """Yield each path id from leaf to root, with the cumulative decay from the element boundaries crossed."""
        decay = 1.0
        for element in self.leaf.lineage():
            yield element.path, decay
            decay *= 1 if is_decay_exempt(element) else _BORDER_FACTOR

    def lends(self) -> Iterator[tuple[int, float]]:
        """Return the path ids and decay factors for propagating this path's ratios to its ancestors.

        Repeated leaves count as paragraphs regardless of tag. A cell containing paragraphs is a layout column.
        """

        def is_decay_exempt(element: Element) -> bool:
            return element.tag != "td" and (
                element.tag in ARTICLE_CONTENT_TAGS
                or (element is self.leaf and self.repeats)
            )

        return self._reach(is_decay_exempt)

    def borrows(self) -> Iterator[tuple[int, float]]:
        return self._reach(lambda element: element.tag in ARTICLE_CONTENT_TAGS)

    def may_stand_apart(self, has_article_tag: bool) -> bool:
        """Return whether the path may have its own wrapper, as is common for an h1 or an article's lead or callout."""
        return self.leaf.tag == "h1" or (
            has_article_tag
            and self.leaf.tag in ARTICLE_CONTENT_TAGS
            and self.holders == 1
        )


def _smooth_path_ratios(
    paths: Sequence[_TagPath], ratios: Sequence[float]
) -> list[float]:
    """Raise each path's ratio to the maximum decayed ratio propagated from any path through a common ancestor."""
    max_ratios: dict[int, float] = defaultdict(float)
    for path, ratio in zip(paths, ratios):
        for ancestor, decay in path.lends():
            max_ratios[ancestor] = max(max_ratios[ancestor], ratio * decay)
    return [
        max(max_ratios[ancestor] * decay for ancestor, decay in path.borrows())
        for path in paths
    ]


def select_content(page_blocks: Sequence[Block], threshold: float) -> list[Block]:
    """Return the blocks whose tag path scores at least ``threshold`` times the maximum score.

    For paths that may have their own wrapper, the cutoff is lowered to offset the decay of two element boundaries.
    """
    blocks = remove_boilerplate(page_blocks)
    scope = set(find_article_scope(blocks))
    keys = [
        (block.element.path, not (scope and scope.isdisjoint(block.element.lineage())))
        for block in blocks
    ]
    blocks_by_path: dict[tuple[int, bool], list[Block]] = defaultdict(list)
    for key, block in zip(keys, blocks):
        blocks_by_path[key].append(block)

    paths = [
        _TagPath.of(path_blocks, in_scope)
        for (_, in_scope), path_blocks in blocks_by_path.items()
    ]
    length_ratios = _smooth_path_ratios(paths, [path.length_ratio for path in paths])
    punct_ratios = _smooth_path_ratios(
        paths, [path.punctuation_ratio for path in paths]
    )
    scores = [
        sqrt(length * punct) * path.prior
        for path, length, punct in zip(paths, length_ratios, punct_ratios)
    ]
    base_cutoff = threshold * max(scores, default=0)
    has_article_tag = any(element.tag == "article" for element in scope)
    cutoffs = [
        (
            base_cutoff * _BORDER_FACTOR**2
            if path.may_stand_apart(has_article_tag)
            else base_cutoff
        )
        for path in paths
    ]
    selected_keys = {
        key
        for key, score, cutoff in zip(blocks_by_path, scores, cutoffs)
        if score >= cutoff > 0
    }
    return remove_orphan_headings(
        [block for key, block in zip(keys, blocks) if key in selected_keys], page_blocks
    )


def _extract_main_texts(threshold: float, pages: pa.Array) -> Columns:
    content = (
        select_content(parse_blocks(html), threshold) for html in as_strings(pages)
    )
    texts = ["\n\n".join(block.text for block in blocks) for blocks in content]
    return texts, [len(text) for text in texts]


def with_main_text(pages: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Extract the main content of each full ``html`` page as ``text``, with its code point count as ``n_chars``.

    Blocks are joined in document order, separated by a blank line. Malformed and truncated markup is tolerated.
    The text is empty if the page is null, empty or entirely boilerplate. Tied paths are all included. Rows are
    processed independently, with no deduplication or shuffle. Output columns overwrite input columns of the same name.
    """
    return add_columns(
        pages,
        ["html"],
        partial(_extract_main_texts, threshold),
        "text string, n_chars long",
    )
