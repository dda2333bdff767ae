"""Classify the parts of a page as boilerplate or article content, based on markup and headings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

from tickertone.llm.html_blocks import ADVERT_NAMES, HEADINGS, Block, Element

# Tags and class, id and role keywords that identify boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert aria-hidden banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing sidebar sidenav "
    "signup social subscribe toolbar topbar topnav trending widget".split()
)
# Boilerplate tags that some sites wrap around the whole page or leave unclosed.
WRAPPING_TAGS = frozenset("form header".split())
# Class and id keywords that distinguish an article header from the site header.
ARTICLE_NAMES = frozenset("article entry post story".split())
# Elements that structure an article.
ARTICLE_CONTENT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Matches the headings of comment sections and related-article lists.
APPENDIX_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?'? |user )?comments|comentarios|commentaires|kommentare|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like)[\W\d]*+|\d++ (?:comment|replies|responses)",
    re.IGNORECASE,
)

# This many blocks of this length count as body text, regardless of the size of the rest of the page.
_MIN_ARTICLE_PARAGRAPHS = 3
_MIN_PARAGRAPH_CHARS = 80


def holder_of(leaf: Element) -> Element:
    """Return the nearest ancestor that is a list item or not an article content tag, falling back to ``leaf``."""
    ancestors = (node for node in leaf.lineage() if node is not leaf)
    return next(
        (
            node
            for node in ancestors
            if node.tag == "li" or node.tag not in ARTICLE_CONTENT_TAGS
        ),
        leaf,
    )


def _is_paragraph(block: Block) -> bool:
    return (
        block.element.tag not in HEADINGS and block.plain_chars >= _MIN_PARAGRAPH_CHARS
    )


def _find_enclosing_article(element: Element) -> Element | None:
    return next(
        (
            node
            for node in element.lineage()
            if node is not element and node.tag == "article"
        ),
        None,
    )


def _find_article_wrappers(chars: Counter[Element]) -> Iterator[Element]:
    """Yield the elements that contain the article or its header, even if they are named like boilerplate."""
    page_chars = max(chars.values(), default=0)
    titled_articles = []
    for element in chars:
        if element.tag in ("body", "main"):
            yield from element.lineage()
        elif element.tag == "h1":
            yield from (
                node
                for node in element.lineage()
                if node.tag == "article" or 2 * chars[node] > page_chars
            )
            titled_articles.append(_find_enclosing_article(element))
        if element.tag == "header" or element.names & BOILERPLATE_NAMES == {"header"}:
            if any(
                node.tag in ("article", "main") or node.names & ARTICLE_NAMES
                for node in element.lineage()
            ):
                yield element
    if article := max(filter(None, titled_articles), key=chars.get, default=None):
        yield from (
            node
            for node in article.lineage()
            if node.tag not in BOILERPLATE_TAGS - WRAPPING_TAGS
        )


def _find_boilerplate(blocks: Sequence[Block]) -> set[Element]:
    """Return elements marked as boilerplate, plus articles nested in an article that has its own paragraphs.

    A form or header is exempt if it has several paragraphs and the page would otherwise have none left.
    """
    chars: Counter[Element] = Counter()
    for block in blocks:
        chars.update(dict.fromkeys(block.element.lineage(), len(block.text)))
    paragraphs = [block.element for block in blocks if _is_paragraph(block)]
    text_articles = set(filter(None, map(_find_enclosing_article, paragraphs)))
    boilerplate = {
        node
        for node in chars
        if node.tag in BOILERPLATE_TAGS or node.names & BOILERPLATE_NAMES
    }
    boilerplate |= {
        node
        for node in chars
        if node.tag == "article" and _find_enclosing_article(node) in text_articles
    }
    boilerplate.difference_update(_find_article_wrappers(chars))
    if any(boilerplate.isdisjoint(paragraph.lineage()) for paragraph in paragraphs):
        return boilerplate
    paragraph_counts = Counter(
        frozenset(boilerplate.intersection(paragraph.lineage()))
        for paragraph in paragraphs
    )
    for ancestors, count in paragraph_counts.items():
        if count >= _MIN_ARTICLE_PARAGRAPHS and all(
            node.tag in WRAPPING_TAGS for node in ancestors
        ):
            boilerplate -= ancestors
    return boilerplate


def _iter_sections(blocks: Sequence[Block]) -> Iterator[tuple[Block, list[Block]]]:
    """Yield each heading and its blocks, up to the next heading of equal or higher rank or the end of the wrapper."""
    for index, heading in enumerate(blocks):
        if heading.element.tag in HEADINGS:
            heading_lineage, wrapper, section = set(heading.element.lineage()), None, []
            for block in map(blocks.__getitem__, range(index + 1, len(blocks))):
                wrapper = wrapper or next(
                    node for node in block.element.lineage() if node in heading_lineage
                )
                starts_new_section = (
                    block.element.tag in HEADINGS
                    and block.element.tag <= heading.element.tag
                )
                if starts_new_section or wrapper not in block.element.lineage():
                    break
                section.append(block)
            yield heading, section


def remove_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    """Remove boilerplate blocks and any comment or related-article sections that follow body text."""
    boilerplate = _find_boilerplate(blocks)
    appendix_blocks = set()
    content_blocks = [
        block for block in blocks if boilerplate.isdisjoint(block.element.lineage())
    ]
    if first_paragraph := next(filter(_is_paragraph, content_blocks), None):
        for heading, section in _iter_sections(blocks[blocks.index(first_paragraph) :]):
            if heading.element.tag != "h1" and APPENDIX_HEADING.fullmatch(heading.text):
                appendix_blocks.update(
                    [heading],
                    (
                        section
                        if boilerplate.isdisjoint(heading.element.lineage())
                        else ()
                    ),
                )
    return [block for block in content_blocks if block not in appendix_blocks]


def remove_orphan_headings(
    selected: Sequence[Block], blocks: Sequence[Block]
) -> list[Block]:
    """Remove subheadings from ``selected`` whose sections in ``blocks`` were filtered out entirely."""
    selected_set = set(selected)
    orphans = {
        heading
        for heading, section in _iter_sections(blocks)
        if section and selected_set.isdisjoint(section)
    }
    return [
        block for block in selected if block not in orphans or block.element.tag == "h1"
    ]


def find_article_scope(blocks: Sequence[Block]) -> list[Element]:
    """Return the element that the markup identifies as the main article, if any, plus an ``h1`` that precedes it.

    Prefers the article containing the ``h1``, then one with a unique path, then the longest. That choice is overridden
    by the innermost element in which the ``h1`` has its own body text, or by the ``main`` element.
    """
    text_chars: Counter[Element] = Counter()
    direct_chars: Counter[Element] = Counter()
    for block in blocks:
        if block.element.tag not in HEADINGS:
            text_chars.update(dict.fromkeys(block.element.lineage(), block.plain_chars))
            direct_chars[holder_of(block.element)] += block.plain_chars
    paragraphs = Counter(
        holder_of(block.element) for block in blocks if _is_paragraph(block)
    )
    headlines = [
        block.element
        for block in blocks
        if block.element.tag == "h1" and not block.link_chars
    ]
    h1_ancestors = {node for headline in headlines for node in headline.lineage()}

    cutoff = max(direct_chars.values(), default=0) / 2
    text_nodes = [
        node
        for node in text_chars
        if text_chars[node] > cutoff or paragraphs[node] >= _MIN_ARTICLE_PARAGRAPHS
    ]
    candidates = [
        node for node in text_nodes if node in h1_ancestors or node.tag == "main"
    ]
    innermost = max(candidates, key=lambda node: node.depth, default=None)
    articles = [node for node in text_chars if node.tag == "article"]
    if not articles:
        return [innermost] if innermost else []
    path_counts = Counter(article.path for article in articles)
    article = max(
        articles,
        key=lambda node: (
            node in h1_ancestors,
            path_counts[node.path] == 1,
            text_chars[node],
        ),
    )
    if article in h1_ancestors or innermost not in h1_ancestors:
        return [article]
    if (
        innermost not in article.lineage()
        or direct_chars[innermost] > text_chars[article]
    ):
        return [innermost]
    sibling_headlines = [
        headline for headline in headlines if holder_of(headline) is article.parent
    ]
    return (
        [article]
        if article.parent.tag in ("html", "body")
        else [article, *sibling_headlines]
    )
