"""Parses HTML pages into sequences of leaf text blocks and computes their feature vectors."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickmood.llm.arrays import Ragged
from tickmood.llm.words import WordSpans

LABEL_ATTRIBUTE = "data-main"
WORD_BUCKETS = 32
# Inline elements that are hidden or have one of these names become separate blocks, so they get their own label.
AD_NAMES = "ad ads advert advertisement sponsored adsbygoogle".split()

# Inline elements don't break a line of text, void elements have no content, and skipped ones never render as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big blink cite code data del dfn em font i ins kbd map mark meter nobr output "
    "picture progress q rb rp rt rtc ruby s samp slot small span strike strong sub sup time tt u var".split()
)
_INLINE_VOID_TAGS = frozenset("br img input source wbr".split())
_VOID_TAGS = frozenset("area base col embed hr link meta param track".split())
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|video|audio|canvas|noembed|noframes|datalist"
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_PARAGRAPH_CHILD_TAGS = frozenset("button label math object select svg".split())
# Elements that identify a page region even without a class.
_LANDMARK_TAGS = frozenset(
    "address article aside dialog footer form header main menu nav".split()
)
_AD_OR_HIDDEN_TERMS = frozenset([":hidden", *(f".{name}" for name in AD_NAMES)])

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Heading ids are ignored because they are anchors generated from the heading text.
_ID_ATTRIBUTE = re.compile(r"""\sid\s*=\s*(?:"[^"]*"|'[^']*'|\S+)""", re.IGNORECASE)
# Classes such as "has-sidebar" or "category-ads" describe an element's contents or topic, not its role.
_MODIFIER = re.compile(
    r"""(?<![^\s"'])(?:has|with|without|no|category|tag)(?=[-_A-Z])\S*"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z][a-z]|[A-Z]{2,}")
_HIDDEN_ATTRIBUTE = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_LABEL = re.compile(rf"""\s{LABEL_ATTRIBUTE}=["']?([01])""")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element containing blocks. ``path`` is a bitmask of its own and its ancestors' vocabulary terms.

    ``region`` covers only the nearest element that is a landmark or has a name in the vocabulary. This distinguishes
    an article inside a "content-sidebar-wrap" from a sidebar inside the content.

    An element's non-link text counts towards the ``plain_chars`` of its ``holder``: its parent, or the first ancestor
    above any unnamed single-leaf wrappers. ``in_richest`` flags the element with the highest count and its descendants.
    """

    tag: str
    parent: Element | None
    path: int
    region: int
    labelled_main: bool
    n_leaves: int = 0
    n_nested: int = 0
    holder: Element | None = None
    plain_chars: int = 0
    in_richest: bool = False


@dataclass(slots=True)
class Leaf:
    """Text between block boundaries, with the number of elements closed and opened since the previous leaf."""

    text: str
    element: Element
    path: int
    region: int
    link_share: float
    closed: int
    opened: int


def extract_element_terms(tag: str, attributes: str) -> list[str]:
    """Return a start tag's terms: the tag name, the words in its class, id, role and itemprop, and a hidden flag."""
    if not attributes:
        return [tag]
    if tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        attributes = _ID_ATTRIBUTE.sub("", attributes)
    attribute_values = _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    name_terms = [f".{word.lower()}" for word in _NAME_WORD.findall(attribute_values)]
    return [
        tag,
        *name_terms,
        *([":hidden"] if _HIDDEN_ATTRIBUTE.search(attributes) else []),
    ]


def extract_page_terms(page: str) -> set[str]:
    """Return the distinct terms of all elements in a page."""
    tags = _MARKUP.findall(page)
    return {
        term
        for _, _, tag, attributes in tags
        if tag
        for term in extract_element_terms(tag.lower(), attributes)
    }


def extract_leaves(page: str, vocabulary: Mapping[str, int]) -> list[Leaf]:
    """Extract a page's text blocks, decoding character references and collapsing whitespace. Tolerates malformed HTML."""
    parser = _LeafParser(vocabulary)
    parts = _MARKUP.split(page)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            parser.add_tag(tag.lower(), attributes, closing=bool(slash))
        if text:
            parser.add_text(text)
    return parser.finish()


class _LeafParser:
    """Builds leaves from a page's tags and text, using a stack of open elements."""

    def __init__(self, vocabulary: Mapping[str, int]) -> None:
        self._vocabulary = vocabulary
        self._top = Element("", None, 0, 0, False)
        self._elements = [self._top]
        self._leaves = []
        self._open = Counter()
        self._run = []
        self._in_link = False
        self._link_chars = 0
        self._closed = 0
        self._opened = 0
        # An inline element that wraps all of a leaf's text counts as part of the leaf's path.
        self._inline_tag, self._inline_path = None, 0

    def add_text(self, text: str) -> None:
        if not self._run and text.isspace():
            return
        self._run.append(
            html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
            if "&" in text
            else text
        )
        if self._inline_path and not self._inline_tag and text.strip():
            self._inline_path = 0
        if self._in_link:
            self._link_chars += len(self._run[-1].strip())

    def add_tag(self, tag: str, attributes: str, closing: bool) -> None:
        if tag in _INLINE_TAGS:
            self._add_inline_tag(tag, attributes, closing)
        elif tag in _INLINE_VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
        elif not closing:
            self._end_leaf()
            implied_end_tags = (
                ()
                if tag in _PARAGRAPH_CHILD_TAGS
                else ("p", "head", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._top.tag in implied_end_tags:
                self._pop()
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._push(tag, attributes)
        elif self._open[tag] or tag == "p":
            self._end_leaf()
            while self._open[tag] and self._pop() != tag:
                pass

    def finish(self) -> list[Leaf]:
        self._end_leaf()
        self._weigh_elements()
        # Some frameworks wrap the whole page in one form, which makes the form terms uninformative.
        form_mask = self._bits(["form", ".form"])
        if all(leaf.path & form_mask for leaf in self._leaves) and any(
            leaf.element.tag == "h1" for leaf in self._leaves
        ):
            for leaf in self._leaves:
                leaf.path &= ~form_mask
                leaf.region &= ~form_mask
        return self._leaves

    def _add_inline_tag(self, tag: str, attributes: str, closing: bool) -> None:
        attribute_terms = extract_element_terms(tag, attributes)[1:]
        if not _AD_OR_HIDDEN_TERMS.isdisjoint(
            attribute_terms
        ) and not attributes.endswith("/"):
            self._end_leaf()
            self._push(tag, attributes)
        elif tag == self._top.tag:
            self._top.n_nested += -1 if closing else 1
            if self._top.n_nested < 0:
                self._end_leaf()
                self._pop()
        elif closing and tag == self._inline_tag:
            self._inline_tag = None
        elif attributes and not self._inline_tag and not self._run:
            self._inline_tag, self._inline_path = tag, self._bits(attribute_terms)
        self._in_link = not closing if tag == "a" else self._in_link

    def _weigh_elements(self) -> None:
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.n_leaves += element.n_leaves
        for element in descendants:
            parent = element.parent
            parent_is_wrapper = (
                parent is not root
                and parent.n_leaves == 1
                and parent.region == parent.parent.region
            )
            element.holder = parent.holder if parent_is_wrapper else parent
        for leaf in self._leaves:
            (leaf.element.holder or root).plain_chars += round(
                len(leaf.text) * (1 - leaf.link_share)
            )
        largest_container = max(self._elements, key=lambda element: element.plain_chars)
        for element in self._elements:
            element.in_richest = element is largest_container or bool(
                element.parent and element.parent.in_richest
            )

    def _bits(self, terms: list[str]) -> int:
        return sum(
            {
                1 << self._vocabulary[known_term]
                for term in terms
                for known_term in self._known_parts(term)
            }
        )

    def _known_parts(self, term: str) -> Sequence[str]:
        """Return the term if it is in the vocabulary, else try to split it into two known terms (e.g. "commentlist")."""
        if term in self._vocabulary:
            return [term]
        splits = (
            (term[:i], f".{term[i:]}")
            for i in range(3, min(len(term), 16))
            if term[0] == "."
        )
        return next(
            (
                pair
                for pair in splits
                if pair[0] in self._vocabulary and pair[1] in self._vocabulary
            ),
            (),
        )

    def _push(self, tag: str, attributes: str) -> None:
        # Ignore terms on <html> and <body>, which carry page-wide layout classes such as "sidebar-left".
        term_mask = (
            0
            if tag in ("html", "body")
            else self._bits(extract_element_terms(tag, attributes))
        )
        is_region = tag in _LANDMARK_TAGS or term_mask.bit_count() > (
            tag in self._vocabulary
        )
        path = self._top.path | term_mask
        region = term_mask if is_region else self._top.region
        label = attributes and _LABEL.search(attributes)
        self._top = Element(
            tag,
            self._top,
            path,
            region,
            label[1] == "1" if label else self._top.labelled_main,
        )
        self._elements.append(self._top)
        self._open[tag] += 1
        self._opened += 1

    def _pop(self) -> str:
        tag, self._top, self._in_link = self._top.tag, self._top.parent, False
        self._open[tag] -= 1
        self._closed, self._opened = self._closed + (not self._opened), max(
            self._opened - 1, 0
        )
        return tag

    def _end_leaf(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            link_chars = min(self._link_chars, len(text))
            path = self._top.path | self._inline_path
            region = self._top.region | self._inline_path
            self._leaves.append(
                Leaf(
                    text,
                    self._top,
                    path,
                    region,
                    link_chars / len(text),
                    self._closed,
                    self._opened,
                )
            )
            self._top.n_leaves += 1
            self._closed = self._opened = 0
        self._run, self._link_chars, self._inline_tag, self._inline_path = (
            [],
            0,
            None,
            0,
        )


def vectorize_leaves(pages: Sequence[Sequence[Leaf]], n_terms: int) -> np.ndarray:
    """Return one uint8 feature vector per leaf, scaled to 0-255: hashed words, tag path, region and layout features."""
    leaves = [leaf for page in pages for leaf in page]
    word_hashes = WordSpans.of(
        Ragged.of_bytes(pa.array([leaf.text for leaf in leaves], pa.large_string()))
    ).hashes()
    flat_indices = word_hashes.row_numbers() * WORD_BUCKETS + (
        word_hashes.values.view(np.int64) & (WORD_BUCKETS - 1)
    )
    counts = np.bincount(flat_indices, minlength=len(leaves) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    byte_width = 2 * n_terms // 8 + 1
    paths = b"".join(
        (leaf.region << n_terms | leaf.path).to_bytes(byte_width, "little")
        for leaf in leaves
    )
    paths = np.frombuffer(paths, np.uint8).reshape(-1, byte_width)
    term_flags = np.unpackbits(paths, axis=1, count=2 * n_terms, bitorder="little")

    features = np.array(
        [row for page in pages for row in _compute_leaf_features(page)], np.float32
    ).reshape(-1, 7)
    length = features[:, :1]
    closed = features[:, 1:2]
    opened = features[:, 2:3]
    features = np.hstack(
        [
            np.log1p(length) / 8,
            closed > np.arange(4),
            opened > np.arange(4),
            features[:, 3:],
        ]
    )
    word_freqs = counts / (word_hashes.lengths[:, None] + 2)
    features = np.minimum(features, 1)
    return np.hstack(
        [
            (word_freqs * 255).astype(np.uint8),
            term_flags * np.uint8(255),
            (features * 255).astype(np.uint8),
        ]
    )


def _compute_leaf_features(leaves: Sequence[Leaf]) -> Iterator[tuple]:
    """Yield each leaf's length, tree distance from the previous leaf, link density, container features and position."""
    container_chars = [
        (leaf.element.holder or leaf.element).plain_chars for leaf in leaves
    ]
    max_chars = max(container_chars, default=0) or 1
    for position, (leaf, n_chars) in enumerate(zip(leaves, container_chars)):
        ratios = (
            leaf.link_share,
            n_chars / max_chars,
            leaf.element.in_richest,
            position / len(leaves),
        )
        yield len(leaf.text), leaf.closed, leaf.opened, *ratios
