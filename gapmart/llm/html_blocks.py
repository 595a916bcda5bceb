"""Parse HTML into leaf text blocks and compute features from their tag paths and words."""

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np

from gapmart.llm.batches import hash_words

# Standard HTML elements that are inline, void, or contain no readable text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|svg|iframe|select"
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:({_SKIPPED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LABEL_WORD_PATTERN = re.compile(r"(?:(?:has|with|no)[-_])?(?:[A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Keywords in class, id or role attributes that hint at an element's purpose.
HINT_KEYWORDS = {
    "content": "article content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags toc",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
_PATH_TAGS = (
    "article main section div nav aside header footer form button dialog p h1 h2 h3 ul ol li table "
    "blockquote pre figure"
).split()
_TAG_ALIASES = {
    "h4": "h3",
    "h5": "h3",
    "h6": "h3",
    "menu": "nav",
    "label": "button",
    "dl": "ul",
}

# A tag path is a bitmask of its tags, its hints and the type of its nearest content or boilerplate ancestor.
_FEATURE_FLAGS = [
    *_PATH_TAGS,
    *[f".{hint}" for hint in HINT_KEYWORDS],
    "nearest_content",
    "nearest_furniture",
]
_FLAG_BITS = {
    flag: 1 << index for index, flag in enumerate([*_FEATURE_FLAGS, "link", "hidden"])
}
_HINT_BIT = {
    word: _FLAG_BITS[f".{hint}"]
    for hint, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_TAG_BIT = {
    tag: _FLAG_BITS[_TAG_ALIASES.get(tag, tag)] for tag in [*_PATH_TAGS, *_TAG_ALIASES]
}
_TAG_BIT["a"] = _FLAG_BITS["link"]


def build_flag_mask(flag_names: str) -> int:
    return sum(_FLAG_BITS[name] for name in flag_names.split())


CONTENT_MASK = build_flag_mask("article main .content")
BOILERPLATE_MASK = build_flag_mask("nav aside header footer form button dialog")
BOILERPLATE_MASK |= build_flag_mask(
    " ".join(f".{hint}" for hint in HINT_KEYWORDS if hint != "content")
)
_NEAREST_ANCESTOR_MASK = build_flag_mask("nearest_content nearest_furniture")

_NUM_WORD_BUCKETS = 32
_NUM_SHAPE_FEATURES = 8
NUM_FEATURES = len(_FEATURE_FLAGS) + _NUM_SHAPE_FEATURES + _NUM_WORD_BUCKETS


class TextBlock(NamedTuple):
    """A run of text between two block-level tags.

    `closed` and `opened` count the block-level elements closed and opened since the previous block.
    `container` identifies the parent of the block's own element.
    """

    text: str
    path: int
    link_share: float
    closed: int
    opened: int
    container: int


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Return visible blocks in page order, with HTML entities decoded and whitespace collapsed.

    Malformed HTML is tolerated: unclosed elements end with their parent, and unmatched end tags
    are skipped.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


def featurize_blocks(pages: list[list[TextBlock]]) -> np.ndarray:
    """Return one feature row per block: tag path flags, shape features and a hashed bag of words."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32)
    texts, paths, link_densities, closed, opened, _ = zip(*blocks)
    hashes, offsets = hash_words([text.encode(errors="replace") for text in texts])
    n_words = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(blocks)), n_words) * _NUM_WORD_BUCKETS
    flat_indices += (hashes % np.uint64(_NUM_WORD_BUCKETS)).view(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _NUM_WORD_BUCKETS
    ).reshape(-1, _NUM_WORD_BUCKETS)
    columns = [
        np.array(paths)[:, None] >> np.arange(len(_FEATURE_FLAGS)) & 1,
        np.minimum(np.log1p(n_words) / 3, 1.7),
        link_densities,
        np.minimum(closed, 4) / 2,
        np.minimum(opened, 4) / 2,
        np.maximum(closed, opened) > 1,
        [text.endswith((".", "!", "?", "。")) for text in texts],
        ["©" in text for text in texts],
        [ratio for page in pages for ratio in _compute_container_text_ratios(page)],
        bucket_counts / (n_words[:, None] + 2),
    ]
    return np.column_stack([np.asarray(column, np.float32) for column in columns])


class _Element(NamedTuple):
    tag: str
    path: int
    depth: int
    number: int
    container: int


class _BlockParser:
    """Track the stack of open elements and the current text block while parsing a page."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._stack = [_Element("", 0, 0, 0, 0)]
        self._open_tags = Counter()
        self._parts, self._linked, self._path = [], 0, -1
        self._last_depth = self._lowest_depth = 0

    def add_text(self, text: str) -> None:
        path = self._stack[-1].path
        if not path & _FLAG_BITS["hidden"]:
            self._parts.append(html.unescape(text))
            if text.strip():
                self._path &= path
                self._linked += len(text) if path & _FLAG_BITS["link"] else 0

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block:
            self._leave("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
                self._leave(self._stack[-1].tag)

        _, path, *tree_position = parent = self._stack[-1]
        flags = _TAG_BIT.get(tag, 0) | (
            _parse_attribute_flags(attributes) if attributes else 0
        )
        if flags & (CONTENT_MASK | BOILERPLATE_MASK):
            path &= ~_NEAREST_ANCESTOR_MASK
            flags |= _FLAG_BITS[
                "nearest_furniture" if flags & BOILERPLATE_MASK else "nearest_content"
            ]
        if is_block:
            tree_position = parent.depth + 1, element_id, parent.number
        self._stack.append(_Element(tag, path | flags, *tree_position))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        self._leave(tag)

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            _, _, depth, _, container = self._stack[-1]
            closed = self._last_depth - self._lowest_depth
            opened = depth - self._lowest_depth
            link_density = min(self._linked / len(text), 1.0)
            self.blocks.append(
                TextBlock(text, self._path, link_density, closed, opened, container)
            )
            self._last_depth = self._lowest_depth = depth
        self._parts, self._linked, self._path = [], 0, -1

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        open_count = self._open_tags.get(tag)
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._stack.pop().tag] -= 1
            self._lowest_depth = min(self._lowest_depth, self._stack[-1].depth)


def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _LABEL_WORD_PATTERN.findall(value):
                flags |= _HINT_BIT.get(word.lower(), 0)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= _FLAG_BITS["hidden"]
    return flags


def _compute_container_text_ratios(page: list[TextBlock]) -> list[float]:
    """For each block, return its container's non-link text length relative to the page maximum."""
    length_by_container = Counter()
    for block in page:
        length_by_container[block.container] += len(block.text) * (1 - block.link_share)
    max_length = max([1, *length_by_container.values()])
    return [length_by_container[block.container] / max_length for block in page]
