"""Extract a page's article text using the wrapper learned for its host.

The wrapper identifies template text, slots that contain links or prose, and elements that repeat
as records, such as comments and teasers. Each block is weighted by its slot's average text length,
so short and long articles are located in the same region.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import dropwhile

from ladderlake.llm.markup import HEADINGS, PROSE_TAGS, TEXT, Element, contains_article
from ladderlake.llm.wrappers import Term, digest

# A slot is treated as a menu if the fraction of its characters inside links exceeds this threshold.
_MENU_LINK_DENSITY = 0.7

# Weight ratio at which one part of a page dominates another. Also the weight multiplier for having a headline.
_DOMINANCE_RATIO = 4


@dataclass(slots=True)
class _Match:
    """An element paired with its wrapper term and the ``weight`` of the prose in its subtree."""

    element: Element
    term: Term
    weight: float
    children: list["_Match"] = field(default_factory=list)
    has_headline: bool = False


def _iter_subtree(element: Element) -> Iterator[Element]:
    stack = [element]
    while stack:
        yield (element := stack.pop())
        stack += reversed(element.children)


def _non_link_text_length(element: Element) -> int:
    return sum(len(node.text) - node.link_chars for node in _iter_subtree(element))


def _is_boilerplate(element: Element, page_length: int) -> bool:
    """Check whether an element is boilerplate.

    Suspect elements, such as forms or those named ``has-sidebar``, are kept if they contain the article.
    """
    if element.hint != "suspect":
        return element.hint == "furniture"
    return not contains_article(
        {node.tag for node in _iter_subtree(element)},
        _non_link_text_length(element),
        page_length,
    )


def content_digest(page: Element) -> int:
    """Hash a page's text excluding marked boilerplate, so that duplicates aren't mistaken for a template."""

    def collect_text(element: Element) -> str:
        return element.text + "".join(
            collect_text(child)
            for child in element.children
            if not _is_boilerplate(child, page_length)
        )

    page_length = _non_link_text_length(page)
    return digest(collect_text(page))


def _is_menu(slot: Term) -> bool:
    return slot.link_chars > _MENU_LINK_DENSITY * slot.chars


def _is_record(match: _Match) -> bool:
    is_candidate = match.term.repeated and (
        match.element.tag == "li" or match.element.tag not in PROSE_TAGS
    )
    return is_candidate and any(child.element.tag != TEXT for child in match.children)


def _term_covers_element(term: Term, element: Element) -> bool:
    terms = {child_term.label: child_term for child_term in term.content}
    return all(
        child.label in terms and _term_covers_element(terms[child.label], child)
        for child in element.children
    )


def _fit_wrapper(wrapper: Term, page: Element) -> Term:
    """Return the wrapper, extended with terms learned from the page for any elements it doesn't cover."""
    return (
        wrapper
        if _term_covers_element(wrapper, page)
        else wrapper.completed(Term().learn(page, 0))
    )


def _match_element(element: Element, term: Term, page_length: int) -> _Match:
    if element.tag == TEXT:
        return _Match(
            element,
            term,
            0 if term.is_fixed or _is_menu(term) else term.chars / term.blocks,
        )
    terms = {child_term.label: child_term for child_term in term.content}
    children = [
        _match_element(child, terms[child.label], page_length)
        for child in element.children
        if not _is_boilerplate(child, page_length)
    ]
    # Count only the highest-weighted record, so that a list's weight doesn't grow with its length.
    max_record_weight = max(
        (child.weight for child in children if _is_record(child)), default=0
    )
    weight = max_record_weight + sum(
        child.weight for child in children if not _is_record(child)
    )
    is_headline = element.tag == "h1" and any(
        not child.term.is_fixed for child in children
    )
    return _Match(
        element,
        term,
        weight,
        children,
        is_headline or any(child.has_headline for child in children),
    )


def _find_outermost(match: _Match, tag: str) -> list[_Match]:
    if match.element.tag == tag:
        return [match]
    return [
        descendant
        for child in match.children
        for descendant in _find_outermost(child, tag)
    ]


def _is_whole_article(candidate: _Match, siblings: list[_Match]) -> bool:
    """Check whether the highest-weighted child contains the whole article without its siblings."""
    sibling_prose_weight = sum(
        sibling.weight
        for sibling in siblings
        if sibling.element.tag in (TEXT, *PROSE_TAGS)
    )
    has_same_term_sibling = any(
        sibling.weight and sibling.term is candidate.term for sibling in siblings
    )
    if candidate.element.tag in (TEXT, *PROSE_TAGS):
        return False
    if candidate.has_headline:
        is_continued = has_same_term_sibling and candidate.element.tag == "section"
        return (
            _has_prose(candidate)
            and candidate.weight >= _DOMINANCE_RATIO * sibling_prose_weight
            and not is_continued
        )
    return not (
        sibling_prose_weight
        or has_same_term_sibling
        or any(sibling.has_headline for sibling in siblings)
    )


def _has_prose(match: _Match) -> bool:
    """Check whether the wrapper expects body text here: repeated blocks, or far more text than the headings."""
    if match.element.tag in HEADINGS or not match.weight:
        return False
    heading_weight = sum(
        child.weight for child in match.children if child.element.tag in HEADINGS
    )
    return (
        any(
            child.term.repeated and child.weight and not child.has_headline
            for child in match.children
        )
        or 0 < _DOMINANCE_RATIO * heading_weight < match.weight
        or any(map(_has_prose, match.children))
    )


def _narrow_to_article(match: _Match) -> _Match:
    """Recurse into the highest-weighted child until doing so would exclude part of the article."""
    candidates = [
        child
        for child in match.children
        if child.weight and child.element.hint != "header"
    ]
    best = max(
        candidates,
        key=lambda child: child.weight
        * (_DOMINANCE_RATIO if child.has_headline else 1),
        default=None,
    )
    # Only the page-level header is excluded; nested headers may be part of the article.
    siblings = [
        child
        for child in (match.children if match.element.tag else candidates)
        if child is not best
    ]
    return (
        _narrow_to_article(best)
        if best and _is_whole_article(best, siblings)
        else match
    )


def _is_comment_thread(match: _Match) -> bool:
    """Check whether the subtree contains only untitled multi-field records, such as an author and a comment."""
    if _is_record(match):
        tags = {child.element.tag for child in match.children}
        has_mixed_labels = len({child.element.label for child in match.children}) > 1
        return (
            match.element.tag == "article"
            or match.element.tag == "div"
            and has_mixed_labels
            and not tags & HEADINGS
        )
    content_children = [
        child
        for child in match.children
        if child.weight and child.element.tag not in HEADINGS
    ]
    expects_records = any(
        term.repeated and term.label.startswith("div") for term in match.term.content
    )
    return (
        all(map(_is_comment_thread, content_children))
        if content_children
        else expects_records
    )


def _remove_comments(region: _Match) -> _Match:
    """Remove comment threads that follow the body text, detecting them by structure rather than by name."""
    body = list(
        dropwhile(
            lambda child: not child.weight or _is_comment_thread(child),
            reversed(region.children),
        )
    )
    article = replace(
        region, children=body[::-1], weight=sum(child.weight for child in body)
    )
    trailing_children = [
        child for child in region.children[len(body) :] if not _is_comment_thread(child)
    ]
    return (
        replace(article, children=article.children + trailing_children)
        if _has_prose(article)
        else region
    )


def _find_article_region(page: _Match) -> _Match:
    """Locate the article via a non-teaser ``article`` or ``main`` element, falling back to prose weight."""
    for tag in ("article", "main"):
        candidate = max(
            _find_outermost(page, tag),
            key=lambda match: (match.has_headline, match.weight),
            default=None,
        )
        if candidate and (
            candidate.has_headline or 3 * candidate.weight >= page.weight
        ):
            if tag == "main":
                return _narrow_to_article(candidate)
            titled_mains = [
                main for main in _find_outermost(page, "main") if main.has_headline
            ]
            return (
                candidate
                if candidate.has_headline or not titled_mains
                else _narrow_to_article(titled_mains[0])
            )
    return _narrow_to_article(page)


def _iter_article_blocks(match: _Match, in_article: bool) -> Iterator[str]:
    element = match.element
    in_article |= element.tag == "article"
    # Keep plain body text even if it is identical on every page and, inside <article>, even if it is all links.
    is_body_text = (
        element.label in (*PROSE_TAGS, "td:text", "th")
        if in_article
        else element.label in ("p", "h1")
    )
    for child in match.children:
        block = child.element
        if block.tag != TEXT:
            if element.tag or block.hint != "header":
                yield from _iter_article_blocks(child, in_article)
        elif (child.weight or is_body_text) and (
            in_article or block.link_chars <= _MENU_LINK_DENSITY * len(block.text)
        ):
            yield block.text
        elif element.tag == "h1" and match.has_headline:
            yield block.text


def extract_article_text(page: Element, wrapper: Term | None) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    region = _find_article_region(
        _match_element(
            page, _fit_wrapper(wrapper or Term(), page), _non_link_text_length(page)
        )
    )
    return "\n\n".join(_iter_article_blocks(_remove_comments(region), False))
