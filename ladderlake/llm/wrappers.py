"""Wrapper induction: learn a union-free regular expression that matches all pages of a host.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page initializes the wrapper, and
each subsequent page is aligned with it. A tag mismatch makes terms optional or repeated, and a
text mismatch turns fixed text into a slot. Labels are unique within a term's content, so alignment
needs no backtracking and the same algorithm can align two wrappers.

An element name used by only one page, such as a slug, is treated as data. Such names are collapsed into one
generic term per tag, such as ``*div``, to keep the wrapper small. All other names keep their own terms.
"""

import json
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, fields, replace
from itertools import pairwise

from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from ladderlake.llm.markup import TEXT, Element

# Sentinel that replaces a hash once two different values have been seen.
_VARIES = -1


def digest(text: str) -> int:
    """Return a 64-bit hash of the text, used to detect changes."""
    return xxh3_64_intdigest(text.encode())


def _merge_value(current: int | None, incoming: int | None) -> int | None:
    return incoming if current in (None, incoming) else _VARIES


def _is_named(label: str) -> bool:
    return "." in label


def _generic_label(label: str) -> str:
    return "*" + label.partition(".")[0] if _is_named(label) else label


def named_elements(page: Element) -> Iterator[tuple[str, Element]]:
    """Yield ``(hash, element)`` for each named element, hashing its tag path and label."""
    stack = [("", page)]
    while stack:
        path, element = stack.pop()
        if _is_named(element.label):
            yield xxh3_64_hexdigest(f"{path} {element.label}".encode()), element
        stack += [
            (f"{path}/{child.tag}", child)
            for child in element.children
            if child.tag != TEXT
        ]


def generalize_labels(page: Element, shared_hashes: Container[str]) -> None:
    """Assign a generic label to each named element whose hash is not in ``shared_hashes``."""
    for name_hash, element in named_elements(page):
        if name_hash not in shared_hashes:
            element.label = _generic_label(element.label)


@dataclass(slots=True)
class Term:
    """A wrapper node: either an element with child terms in ``content``, or a text node.

    A ``joined`` term forms a repeated group with its previous sibling. A text node also tracks its
    number of ``blocks``, their character counts, and the text and page hashes (``_VARIES`` once they differ).
    """

    label: str = ""
    content: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    text: int | None = None
    page: int | None = None

    @property
    def is_fixed(self) -> bool:
        """Whether the text is constant and was seen at least three times, on more than one distinct page."""
        return self.text != _VARIES and self.page == _VARIES and self.blocks >= 3

    def learn(self, element: Element, page_hash: int) -> "Term":
        """Generalize this term in place to also match ``element``, from the page with ``page_hash``."""
        if element.tag == TEXT:
            self._count(
                len(element.text), element.link_chars, digest(element.text), page_hash
            )
        else:
            for index, child in zip(
                self._align([child.label for child in element.children]),
                element.children,
            ):
                self.content[index].learn(child, page_hash)
        self.blocks += 1
        return self

    def merge(self, other: "Term") -> "Term":
        """Generalize this term in place to also match everything ``other`` matches."""
        self._count(other.chars, other.link_chars, other.text, other.page)
        indices = self._align([term.label for term in other.content])
        for index, incoming in zip(indices, other.content):
            term = self.content[index].merge(incoming)
            term.optional |= incoming.optional
            term.repeated |= incoming.repeated
        self._join(
            sorted(step)
            for step, incoming in zip(pairwise(indices), other.content[1:])
            if incoming.joined
        )
        self.blocks += other.blocks
        return self

    def completed(self, page_term: "Term", is_generic: bool = False) -> "Term":
        """Return a copy with missing terms filled in from ``page_term``, learned from a single page.

        A generic term combines elements that may be unrelated, so it contributes only its fixed text and
        named descendants. All other counts and repetition flags come from the page itself.
        """
        if self.label == TEXT:
            return (
                page_term
                if is_generic and not (self.is_fixed and self.text == page_term.text)
                else self
            )
        terms = {term.label: term for term in self.content}
        for term in page_term.content:
            if existing := terms.get(term.label):
                terms[term.label] = existing.completed(
                    term, is_generic and not _is_named(term.label)
                )
            elif generic := terms.get(_generic_label(term.label)):
                terms[term.label] = generic.completed(term, True)
            else:
                terms[term.label] = term
        return replace(page_term if is_generic else self, content=list(terms.values()))

    def _count(
        self, chars: int, link_chars: int, text_hash: int | None, page_hash: int | None
    ) -> None:
        self.chars += chars
        self.link_chars += link_chars
        self.text, self.page = _merge_value(self.text, text_hash), _merge_value(
            self.page, page_hash
        )

    def _within(self, spans: Iterable[tuple[int, int]]) -> Iterator["Term"]:
        """Yield each term in the given slices of ``content`` once, even if the slices overlap."""
        cursor = 0
        for start, stop in sorted(spans):
            yield from self.content[max(start, cursor) : stop]
            cursor = max(cursor, stop)

    def _join(self, groups: Iterable[Sequence[int]]) -> None:
        for term in self._within((first + 1, last + 1) for first, last in groups):
            term.joined = True

    def _admit(self, known_labels: Sequence[str], labels: Sequence[str]) -> None:
        """Insert a term for each new label, directly after the term of the preceding label."""
        successors = dict(zip([None, *known_labels], [*self.content, None]))
        for prev, label in pairwise([None, *labels]):
            if label not in successors:
                next_term = successors[label] = successors[prev]
                successors[prev] = Term(
                    label,
                    optional=self.blocks > 0,
                    joined=bool(next_term and next_term.joined),
                )
        self.content, term = [], successors[None]
        while term:
            self.content.append(term)
            term = successors[term.label]

    def _align(self, labels: Sequence[str]) -> Sequence[int]:
        """Align ``content`` with the labels, resolve mismatches, and return each label's index in ``content``."""
        known_labels = [term.label for term in self.content]
        if known_labels == labels:
            return range(len(labels))
        if not set(labels).issubset(known_labels):
            self._admit(known_labels, labels)
        index_by_label = {term.label: index for index, term in enumerate(self.content)}
        indices = [index_by_label[label] for label in labels]
        # A forward step marks the skipped terms optional; a backward step marks a repeated group.
        steps = list(pairwise([-1, *indices, len(index_by_label)]))
        for skipped in self._within(
            (cursor + 1, index) for cursor, index in steps if index > cursor
        ):
            skipped.optional = True
        self._join((index, cursor) for cursor, index in steps if index < cursor)
        for index, occurrences in Counter(indices).items():
            self.content[index].repeated |= occurrences > 1
        return indices

    def expression(self) -> str:
        """Render the term as a regular expression over tags, with ``#fixed`` or ``#slot`` for each text node."""
        if self.label == TEXT:
            return "#fixed" if self.is_fixed else "#slot"
        groups: list[list[Term]] = []
        for term in self.content:
            if not term.joined:
                groups.append([])
            groups[-1].append(term)
        inner = "".join(map(_group_expression, groups))
        return f"<{self.label}>{inner}</{self.label}>" if self.label else inner

    def to_json(self) -> str:
        names = [f.name for f in fields(self)]
        return json.dumps(
            self,
            default=lambda term: [getattr(term, name) for name in names],
            separators=",:",
        )

    @staticmethod
    def from_json(source: str) -> "Term":
        def build_term(label: str, content: list | None, *rest) -> Term:
            return Term(label, [build_term(*term) for term in content or ()], *rest)

        return build_term(*json.loads(source))


def _group_expression(group: Sequence[Term]) -> str:
    if len(group) > 1:
        return "(" + "".join(f"({term.expression()})?" for term in group) + ")+"
    (term,) = group
    if term.repeated:
        return f"({term.expression()})" + ("*" if term.optional else "+")
    return f"({term.expression()})?" if term.optional else term.expression()
