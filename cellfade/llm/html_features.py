"""Feature extraction for the block classifier, based on each block's text and surrounding markup."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from cellfade.llm.html_blocks import Block, Element

# Tags and class, id or role tokens that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_COMMENT_SECTION_NAMES = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
_BOILERPLATE_NAMES = _COMMENT_SECTION_NAMES | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice overlay pager pagination popup promo recommended related search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ROOT_TAGS = ("#page", "html", "body")
_TEXT_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())


class BlockFeatures(NamedTuple):
    """A block's feature vector, or the corresponding classifier weights."""

    constant: float
    doubled_length: float
    ends_sentence: float
    text_tag: float
    headline: float
    link_share: float
    furniture_share: float
    in_core: float


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    """Yield the features of each block in a parsed page. Length is ``log2(n_chars / 50)``, clipped to [-2, 4]."""
    boilerplate = _find_boilerplate_elements(blocks, elements)
    article_scores = _score_article_membership(blocks, elements, boilerplate)
    headings = [
        block
        for block in blocks
        if block.box.tag == "h1" and block.box not in boilerplate
    ]
    headline = max(headings, key=lambda block: article_scores[block.box], default=None)
    for block in blocks:
        n_chars = block.holds.total()
        yield BlockFeatures(
            constant=1.0,
            doubled_length=min(max(math.log2(n_chars / 50), -2), 4),
            ends_sentence=block.text[-1] in ".!?…。",
            text_tag=block.box.tag in _TEXT_TAGS,
            headline=block is headline,
            link_share=sum(n for element, n in block.holds.items() if element.is_link)
            / n_chars,
            furniture_share=sum(
                n for element, n in block.holds.items() if element in boilerplate
            )
            / n_chars,
            in_core=article_scores[block.box],
        )


def _count_non_link_chars(
    blocks: list[Block], elements: list[Element], excluded: set[Element]
) -> Counter:
    """Count the characters in each element's subtree, skipping links and ``excluded`` elements."""
    char_counts = Counter()
    for block in blocks:
        for element, n_chars in block.holds.items():
            if not element.is_link and element not in excluded:
                char_counts[element] += n_chars
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the elements marked up as boilerplate (menus, ads, comments, etc.) and their descendants."""
    headline_ancestors = _with_ancestors(_filter_by_tag(elements, "h1", "main"))
    comment_sections = {
        element for element in elements if element.names & _COMMENT_SECTION_NAMES
    } - headline_ancestors
    boilerplate = comment_sections | _filter_by_tag(elements, *_BOILERPLATE_TAGS)

    char_counts = _count_non_link_chars(
        blocks, elements, _with_descendants(boilerplate, elements)
    )
    articles = _filter_by_tag(elements, "article")
    in_article = _with_descendants(articles, elements)
    in_main = _with_descendants(_filter_by_tag(elements, "main"), elements)
    article_ancestors = headline_ancestors | _with_ancestors(articles)
    for element in elements:
        is_header = element.tag == "header" or "header" in element.names
        is_page_header = (
            is_header and element not in in_article and element not in in_main
        )
        # Per the HTML spec, a nested <article> is a comment on the outer article or other related content.
        is_nested = element in articles and element.parent in in_article
        is_candidate = (
            is_page_header
            or is_nested
            or element.tag == "form"
            or element.names & _BOILERPLATE_NAMES
        )
        # Don't flag content wrappers, such as a page-wide form or an article container with class "has-sidebar".
        is_content_wrapper = (
            element in article_ancestors
            and 2 * char_counts[element] > char_counts[elements[0]]
        )
        if (
            is_candidate
            and not is_content_wrapper
            and element.tag not in (*_ROOT_TAGS, "main")
        ):
            boilerplate.add(element)
    return _with_descendants(boilerplate, elements)


def _filter_by_tag(elements: list[Element], *tags: str) -> set[Element]:
    return {element for element in elements if element.tag in tags}


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants among the page's ``elements``."""
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _score_article_membership(
    blocks: list[Block], elements: list[Element], boilerplate: set[Element]
) -> dict[Element, float]:
    """Score each element from -1 to 1 by the confidence that it belongs to the article.

    The article root is the best ``article`` (else ``main``) by headline, then text length, with a heuristic fallback.
    """
    char_counts = _count_non_link_chars(blocks, elements, boilerplate)
    text_elements = [element for element in elements if char_counts[element]]
    articles = [element for element in text_elements if element.tag == "article"]
    if candidates := articles or [
        element for element in text_elements if element.tag == "main"
    ]:
        headline_ancestors = _with_ancestors(_filter_by_tag(text_elements, "h1"))
        article_root = max(
            candidates,
            key=lambda element: (element in headline_ancestors, char_counts[element]),
        )
        inside_score = 1.0
        outside_score = -1.0
    else:
        article_root = (
            _find_article_candidate(
                [block for block in blocks if char_counts[block.box]],
                text_elements,
                char_counts,
            )
            or elements[0]
        )
        inside_score, outside_score = 0.5, -0.8

    scores = {None: outside_score}
    for element in elements:
        scores[element] = (
            inside_score if element is article_root else scores[element.parent]
        )
    return scores


def _find_article_candidate(
    blocks: list[Block], elements: list[Element], char_counts: Counter
) -> Element | None:
    """Return the innermost element containing the headline and enough text or, failing that, most of the page text."""
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.box.parent] += min(
            block.holds.total(), char_counts[block.box]
        )
    if headlines := [element for element in elements if element.tag == "h1"]:
        min_chars = char_counts[headlines[-1]] + max(chars_by_parent.values()) / 4
        headline_ancestors = _with_ancestors(headlines[-1:])
        candidates = [
            element
            for element in elements
            if element in headline_ancestors and char_counts[element] > min_chars
        ]
        if candidates and candidates[-1].tag not in _ROOT_TAGS:
            return candidates[-1]
    fallback_min_chars = max(
        [0.7 * chars_by_parent.total(), *(block.holds.total() for block in blocks)]
    )
    return next(
        (
            element
            for element in reversed(elements)
            if char_counts[element] > fallback_min_chars
        ),
        None,
    )
