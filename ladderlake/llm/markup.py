"""Parse possibly malformed HTML into a well-nested tree of block elements and text blocks.

Inline markup is merged into the surrounding text. Every step runs in time linear in the page size.
"""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# Number of levels preserved below the root and above the leaves. Levels in between are flattened.
_MAX_DEPTH = 48

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{8})[0-9]*")

# HTML elements that end a text block: prose elements, grouping containers, and boilerplate
# elements that are never part of an article.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)
_GROUPING_TAGS = frozenset(
    "div section article main header hgroup address center details summary fieldset form hr "
    "table thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside footer dialog".split())
_BLOCK_TAGS = PROSE_TAGS | _GROUPING_TAGS | _BOILERPLATE_TAGS

# Elements that mark the location of the article.
_ARTICLE_MARKER_TAGS = frozenset("article main h1".split())

# Controls and embedded content, which can appear mid-sentence.
_NON_TEXT_TAGS = frozenset(
    "button select datalist noscript noembed template svg iframe object video audio canvas".split()
)
_EMPTY_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)

# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate adverts and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "banner masthead footer foot contentinfo sidebar side aside complementary widget related recommended "
    "notice cookie cookies consent gdpr popup modal alert disclaimer copyright "
    "newsletter subscribe signup login search share sharing social comment comments reply replies".split()
)


@dataclass(slots=True)
class Element:
    """A block element, or a text block if the tag is ``TEXT``. Alignment compares elements by label.

    ``hint`` classifies the element from its markup: ``furniture`` (boilerplate), ``suspect`` (possible
    boilerplate, based only on a name), ``header``, or empty.
    """

    tag: str
    label: str
    hint: str = ""
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def add(self, child: "Element") -> None:
        """Append a child. The label of an unnamed ``div`` or ``td`` is qualified by its first child's tag."""
        if self.label in ("div", "td"):
            self.label += f":{child.tag.lstrip('#')}"
        self.children.append(child)


def _parse_element(tag: str, raw_attributes: str) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('role', '')}"
    # A heading's id repeats its text, so it carries no layout information.
    if tag not in HEADINGS:
        names += f" {attrs.get('id', '')}"
    first_name = "".join(names.split()[:1])
    # Use only an article's first class, since the others list its topics and settings.
    hint_names = first_name if tag == "article" else names
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_names)}
    is_hidden = "hidden" in attrs or "display:none" in "".join(
        attrs.get("style", "").lower().split()
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or tag in _NON_TEXT_TAGS:
        hint = "furniture"
    elif tag == "form" or words & (
        _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _ADVERT_WORDS
    ):
        hint = "suspect"
    else:
        hint = (
            "header"
            if tag == "header" or "header" in words and tag in _GROUPING_TAGS
            else ""
        )
    name = re.sub("[0-9]+", "", first_name)
    return Element(
        "main" if attrs.get("role") == "main" else tag,
        f"{tag}.{name}" if name else tag,
        hint,
    )


def contains_article(tags: Container[str], text_length: int, page_length: int) -> bool:
    """Return whether a subtree contains the article, given its tags and non-link text length."""
    return (
        "main" in tags
        or "h1" in tags
        and ("article" in tags or "p" in tags and 4 * text_length > page_length)
    )


def _limit_depth(root: Element) -> None:
    """Flatten a deeply nested tree enough for recursive traversal, preserving all text and its order.

    Within the flattened levels, the outermost element of each kind keeps its children, so content
    stays inside its article, header or boilerplate ancestor. Each chain of other elements is
    collapsed into a single element.
    """
    elements = [root]
    for element in elements:
        elements += element.children
    heights, lengths, tags = {}, {}, {}
    for element in reversed(elements):
        key = id(element)
        child_keys = [id(child) for child in element.children]
        heights[key] = 1 + max(map(heights.get, child_keys), default=0)
        lengths[key] = (
            len(element.text) - element.link_chars + sum(map(lengths.get, child_keys))
        )
        tags[key] = {element.tag}.union(*map(tags.get, child_keys))
    # Resolve "suspect" hints before flattening removes any descendant tags.
    for element in elements:
        if element.hint == "suspect":
            has_article = contains_article(
                tags[id(element)], lengths[id(element)], lengths[id(root)]
            )
            element.hint = "" if has_article else "furniture"
    stack = [(root, 0, frozenset(), False)]
    while stack:
        parent, depth, seen_kinds, in_chain = stack.pop()
        pending, parent.children = parent.children[::-1], []
        while pending:
            child = pending.pop()
            kind = (child.hint, _ARTICLE_MARKER_TAGS & {child.tag})
            is_mid_level = depth >= _MAX_DEPTH and heights[id(child)] > _MAX_DEPTH
            is_collapsible = is_mid_level and kind in seen_kinds
            if in_chain and is_collapsible:
                pending += reversed(child.children)
            else:
                parent.children.append(child)
                stack.append(
                    (
                        child,
                        depth + 1,
                        seen_kinds | {kind} if is_mid_level else seen_kinds,
                        is_collapsible,
                    )
                )


class _TreeBuilder:
    """Builds the element tree incrementally from tag and text tokens."""

    def __init__(self):
        self.root = Element("", "")
        self.depth = 0
        self._open: list[tuple[str, Element]] = [("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._mute: list[str] = []
        self._mute_depth = 0
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0
        self._at_line_start = False

    def text(self, raw_text: str) -> None:
        if not self._mute:
            text = (
                unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._link_chars += self._in_link * len(text)
            self._at_line_start &= text.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Element(
                TEXT, TEXT, text=text, link_chars=min(self._link_chars, len(text))
            )
            self._open[-1][1].add(block)
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if self._mute and tag == self._mute[0]:
            self._mute.append(tag)
        elif self._mute and (self._mute[0] in _NON_TEXT_TAGS or tag not in _BLOCK_TAGS):
            if tag in _BLOCK_TAGS:
                self._push(tag, self._open[-1][1])
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "br":
            self._break_line()
        elif tag not in _EMPTY_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            if _parse_element(tag, attributes).hint:
                self._mute, self._mute_depth = [tag], len(self._open)
            elif tag == "a":
                self._in_link = "href" in attributes.lower()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and an empty line as the end of the block."""
        if self._at_line_start:
            self.end_block()
        self._parts.append(" ")
        self._at_line_start = True

    def _start_block(self, tag: str, attributes: str) -> None:
        self._mute = []
        self.end_block()
        while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()
        if tag not in _EMPTY_TAGS:
            element = _parse_element(tag, attributes)
            self._open[-1][1].add(element)
            self.depth = max(self.depth, len(self._open))
            self._push(tag, element)

    def end(self, tag: str) -> None:
        if self._mute and tag == self._mute[0]:
            self._mute.pop()
            while not self._mute and len(self._open) > self._mute_depth:
                self._pop()
        elif tag == "a":
            self._in_link = False
        elif tag == "br":
            self.start(tag, "")
        elif tag in _BLOCK_TAGS:
            if not self._mute or len(self._open) <= self._mute_depth:
                self._mute = []
                self.end_block()
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def _push(self, tag: str, element: Element) -> None:
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def read_page(html: str) -> Element:
    """Parse a page and return its root, with character references decoded and whitespace collapsed."""
    builder, pos = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > pos:
            builder.text(html[pos : token.start()])
        pos, (_, is_end_tag, tag, attributes) = token.end(), token.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[pos:])
    builder.end_block()
    if builder.depth > 2 * _MAX_DEPTH:
        _limit_depth(builder.root)
    return builder.root
