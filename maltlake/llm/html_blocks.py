"""Split HTML into text blocks and extract features from each block's tag path and words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maltlake.llm.batches import offsets_to_parent_indices
from maltlake.llm.words import hash_words, split_words


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories: inline, void, and skipped because they contain no page text.
_INLINE_TAGS = _tag_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": _tag_set("li"),
    "dt": _tag_set("dt dd"),
    "dd": _tag_set("dt dd"),
    "td": _tag_set("td th tr"),
    "th": _tag_set("td th tr"),
    "tr": _tag_set("tr"),
    "option": _tag_set("option"),
}

# Tag path features: these tags, and these keyword categories in a class, id or role attribute.
PATH_TAGS = (
    "article main section div p h1 h2 h3 h4 ul ol li dl blockquote pre table td th figure "
    "nav header footer aside form button label select dialog address menu"
).split()
HINTS = {
    "content": "article body content entry main page post prose story text".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination".split(),
    "header": "banner brand header hdr logo masthead topbar".split(),
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar widget".split(),
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup".split(),
    "advert": "ad ads adsense advert advertisement promo sponsor sponsored".split(),
    "form": "form login newsletter search share signup social subscribe".split(),
    "comments": "comment comments discussion replies reply respond responses thread".split(),
}
_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*PATH_TAGS, *(f".{k}" for k in HINTS), "!"])
}
_HINT_FLAGS = {
    word: _FLAGS[f".{kind}"] for kind, words in HINTS.items() for word in words
}
_HIDDEN_FLAG = _FLAGS["!"]
_LANDMARK_MASK = sum(
    _FLAGS[name]
    for name in [
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        *(f".{kind}" for kind in HINTS),
    ]
    if name != ".content"
)

WORD_BUCKETS = 32
_N_NUMERIC_FEATURES = 14
N_FEATURES = 2 * len(_FLAGS) + _N_NUMERIC_FEATURES + WORD_BUCKETS

# Every alternative can also stop at the end of input, so malformed markup cannot cause backtracking.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:{_SKIPPED_TAGS_PATTERN})(?=[\s/])[^<>]*+(?<=/)>"
    rf"|<(?P<unseen>{_SKIPPED_TAGS_PATTERN})(?=[\s>]).*?(?:</(?P=unseen)[^>]*+>?|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element with its own flags, its tag path's flags, and running character counts.

    ``landmark`` is the depth of the innermost element on the path that is flagged as boilerplate.
    """

    tag: str
    marks: int = 0
    path: int = 0
    landmark: int = 0
    parent: _Element | None = None
    chars: int = 0
    link_chars: int = 0


@dataclass(slots=True)
class Block:
    """The text between two line-breaking tags, and its position as a leaf of the element tree."""

    text: str
    chars: int
    link_chars: int
    element: _Element
    landmark: _Element | None
    closed: int
    opened: int

    def container(self) -> _Element:
        """Return the innermost enclosing element that also has other text, skipping wrappers."""
        element = self.element
        while element.chars == self.chars and element.parent:
            element = element.parent
        return element


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles, SVG, comments and the title produce no blocks. Missing end tags are
    inferred, and unmatched ones are ignored.
    """
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row of ``N_FEATURES`` per block, in page order.

    Each row holds the flags of the block's tag path and of its own element, numeric features of
    the block and its enclosing elements, and relative word frequencies in hash buckets.
    """
    flags, numeric_features, texts = [], [], []
    for blocks in pages:
        page_chars = sum(block.chars for block in blocks)
        containers = [block.container() for block in blocks]
        non_link_chars = Counter()
        for block, container in zip(blocks, containers):
            non_link_chars[container] += block.chars - block.link_chars
        for block, container, previous_container in zip(
            blocks, containers, [None, *containers]
        ):
            texts.append(block.text)
            flags.append((block.element.path, block.element.marks))
            numeric_features.append(
                (
                    *(
                        block.chars,
                        container.chars,
                        min(block.closed, 3),
                        min(block.opened, 3),
                    ),
                    block.link_chars / block.chars,
                    container.link_chars / container.chars,
                    container.chars / page_chars,
                    non_link_chars[container] / page_chars,
                    block.chars / page_chars,
                    block.landmark.chars / page_chars if block.landmark else 0,
                    bool(block.landmark) and block.landmark.chars < page_chars,
                    container is previous_container,
                    block.text[-1] in ".!?",
                    "\N{COPYRIGHT SIGN}" in block.text,
                )
            )
    numeric_features = np.array(numeric_features, np.float32).reshape(
        -1, _N_NUMERIC_FEATURES
    )
    numeric_features[:, :4] = np.log1p(numeric_features[:, :4]) / (8, 8, 1, 1)
    bits = np.array(flags, np.int64).reshape(-1, 2, 1) >> np.arange(len(_FLAGS)) & 1

    words, offsets = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
    flat_indices = offsets_to_parent_indices(offsets) * WORD_BUCKETS + (
        hash_words(words) % WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    frequencies = counts / np.diff(offsets)[:, None]
    return np.hstack(
        [bits.reshape(-1, 2 * len(_FLAGS)), numeric_features, frequencies],
        dtype=np.float32,
    )


class _BlockParser:
    """Builds blocks from a stream of tags and text, tracking the stack of open elements."""

    def __init__(self) -> None:
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._blocks, self._parts = [], []
        self._in_link, self._link_chars = False, 0
        self._last_depth = self._least_depth = len(self._open)

    def text(self, raw: str) -> None:
        self._parts.append(unescape(raw))
        if self._in_link:
            self._link_chars += len(raw)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            return
        self._break_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while (
            open_tag := self._open[-1].tag
        ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
            self._close()
        flags = _FLAGS.get(tag, 0) | (
            _parse_attribute_flags(attributes) if attributes else 0
        )
        parent = self._open[-1]
        landmark = len(self._open) if flags & _LANDMARK_MASK else parent.landmark
        self._open.append(_Element(tag, flags, parent.path | flags, landmark, parent))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self._break_line()
        while self._open_tags[tag] and self._close() != tag:
            pass

    def finish(self) -> list[Block]:
        self._break_line()
        while len(self._open) > 1:
            self._close()
        return self._blocks

    def _close(self) -> str:
        element = self._open.pop()
        self._open[-1].chars += element.chars
        self._open[-1].link_chars += element.link_chars
        self._open_tags[element.tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        return element.tag

    def _break_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element, depth = self._open[-1], len(self._open)
            chars = len(text)
            link_chars = min(self._link_chars, len(text))
            element.chars += chars
            element.link_chars += link_chars
            closed = self._last_depth - self._least_depth
            opened = depth - self._least_depth
            landmark = self._open[element.landmark] if element.landmark else None
            self._blocks.append(
                Block(text, chars, link_chars, element, landmark, closed, opened)
            )
            self._last_depth = self._least_depth = depth
        self._parts, self._link_chars = [], 0


@lru_cache(maxsize=1_024)
def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(value):
                flags |= _HINT_FLAGS.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            flags |= _HIDDEN_FLAG
    return flags
