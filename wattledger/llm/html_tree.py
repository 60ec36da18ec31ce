"""Parse HTML pages into trees of block elements whose leaves are blocks of visible text.

The parser is lenient and single-pass: it tolerates missing or unmatched end tags and truncated
pages. A line break ends a block. Inline elements create no nodes but set flags on their text.
Unambiguous inline adverts are dropped without splitting the surrounding paragraph.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import batched, product

# Block-level tags, grouped into the families used as classifier features.
TAG_FAMILIES = {
    "text": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd",
    "list": "ul ol dl menu",
    "cell": "td th caption",
    "table": "table thead tbody tfoot tr",
    "quote": "blockquote pre figure figcaption",
    "landmark": "article main",
    "section": "section",
    "box": """div center details summary hgroup address header footer nav aside form fieldset legend
        dialog""",
}

# Keywords in tag names and class, id and role attributes that indicate an element's purpose.
HINT_KEYWORDS = {
    "content": "article main content post entry story body text prose",
    "menu": """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager
        skip""",
    "header": "header masthead topbar logo brand tagline",
    "footer": "footer foot contentinfo copyright legal colophon imprint",
    "sidebar": """aside sidebar side rail widget complementary related recommended popular trending
        teaser""",
    "notice": "dialog cookie cookies consent gdpr notice alert banner modal popup disclaimer",
    "advert": "ad ads adv advert advertisement adsbygoogle sponsor sponsored promo promotion",
    "form": "form label search login signup subscribe newsletter",
    "comment": "comment comments reply replies respond responses discussion disqus feedback",
    "meta": "share sharing social byline author meta tags toolbar",
}
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINT_KEYWORDS)}
BOILERPLATE_MASK = sum(HINT_BITS.values()) - HINT_BITS["content"]
# `OUTRIGHT` flags unambiguous boilerplate: the tag or one of its names indicates only boilerplate.
OUTRIGHT, _LINK, _HIDDEN = (1 << len(HINT_KEYWORDS) + bit for bit in range(3))
# Words that do not affect the hints of a name such as `site-footer` or `commentlist`.
NEUTRAL_WORDS = (
    "top bottom site user reader box bar list area slot block section links".split()
)

_FAMILY_BY_TAG = {
    tag: n for n, tags in enumerate(TAG_FAMILIES.values()) for tag in tags.split()
}
_HINT_BY_WORD = {
    word: HINT_BITS[name]
    for name, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_KNOWN_WORDS = dict.fromkeys(NEUTRAL_WORDS, 0) | _HINT_BY_WORD
# Also match two known words concatenated without a separator.
_NAME_HINTS = {
    first + second: _KNOWN_WORDS[first] | _KNOWN_WORDS[second]
    for first, second in product(_KNOWN_WORDS, repeat=2)
} | _KNOWN_WORDS
_TAG_FLAGS = {
    tag: bit | OUTRIGHT if bit & BOILERPLATE_MASK else bit
    for tag, bit in _HINT_BY_WORD.items()
}

# Void or no-op elements, followed by elements whose content is not readable text.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
# Elements that cannot nest, so a second start tag implicitly closes the first.
_NON_NESTING_TAGS = frozenset({"a", "button", "select"})
_ADVERT_FLAGS = HINT_BITS["advert"] | OUTRIGHT
_COMMENT_FLAGS = HINT_BITS["comment"] | OUTRIGHT
_HEADING_FAMILIES = {_FAMILY_BY_TAG["h1"], _FAMILY_BY_TAG["h2"]}
_CONTAINER_FAMILIES = {
    _FAMILY_BY_TAG[tag] for tag in ("article", "section", "div", "ul")
}
# Open elements that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|textarea|noscript|iframe|(?:style|title)(?![^<>]*/>))(?=[\s>])
            .*?(?:</\1[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
# Modifier class names, which describe a state or topic rather than the element's purpose.
_MODIFIER_PATTERN = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Section-numbering words in ids such as `sec4-discussion`.
_NUMBERING_WORDS = frozenset(
    "s sec sect section ch chap chapter part h heading toc".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_CAPTION_PATTERN = re.compile(
    r"""(\d+\ |reader\ |user\ )?(comments?|replies|kommentare|commentaires|comentarios)\W*(\d+\W*)?
        | \d+\ responses? | leave\ a\ (comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
# Article titles can match too, so a match only counts if it ends with an earlier heading's text.
_COMMENTS_ON_TITLE_PATTERN = re.compile(
    r"(?:\d+|one) (?:thoughts?|responses?|comments?|reply|replies) (?:on|to) (.+)",
    re.IGNORECASE,
)
_QUOTE_CHARS = "\"'“”„‘’«» "
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Forest:
    """Nodes of multiple pages as parallel lists in pre-order. Elements without text are omitted."""

    roots: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)  # A root is its own parent.
    depths: list[int] = field(default_factory=list)
    families: list[int] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)  # Empty for non-leaf nodes.
    link_shares: list[float] = field(default_factory=list)

    def add_page(self, html: bytes) -> None:
        _PageParser(self).read(html.decode("utf-8-sig", "replace"))

    def add_node(self, parent: int | None, family: int, hints: int) -> int:
        node = len(self.parents)
        self.parents.append(node if parent is None else parent)
        self.depths.append(0 if parent is None else self.depths[parent] + 1)
        self.families.append(family)
        self.hints.append(hints)
        self.texts.append("")
        self.link_shares.append(0.0)
        return node


class _PageParser:
    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        # Stacks of open blocks as (tag, flags, inline stack depth, attributes) and of their nodes.
        self._blocks = [("", 0, 1, "")]
        self._nodes = [forest.add_node(None, _FAMILY_BY_TAG["div"], 0)]
        # Stack of open inline elements as (tag, flags). Each inherits the enclosing elements' flags.
        self._inline = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._run: list[tuple[str, int]] = []
        # Comment section heading nodes, keyed by parent node.
        self._captions: dict[int, int] = {}
        self._headings: set[str] = set()
        forest.roots.append(self._nodes[0])

    def read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for _, closing_slash, raw_tag, attributes, text in batched(
            parts[1:], _MARKUP_PATTERN.groups + 1
        ):
            if raw_tag and (tag := raw_tag.lower()) not in _IGNORED_TAGS:
                if tag in ("br", "hr"):
                    self._end_run()
                elif not closing_slash:
                    self._open(tag, attributes)
                elif self._n_open[tag]:
                    self._close(tag)
            if text:
                self._add_text(text)
        while len(self._blocks) > 1:
            self._close_block()
        self._end_run()

    def _add_text(self, text: str) -> None:
        flags = self._inline[-1][1]
        if not (flags | self._blocks[-1][1]) & _HIDDEN:
            self._run.append((unescape(text), flags))

    def _open(self, tag: str, attributes: str) -> None:
        flags = _get_tag_flags(tag) | (
            _get_attribute_flags(attributes) if attributes else 0
        )
        if flags and (self._n_open["pre"] or self._n_open["code"]):
            # Class names inside code are only for syntax highlighting, so discard their hints.
            flags &= _HIDDEN
        if _get_tag_family(tag) is not None:
            while self._blocks[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_block()
            self._end_run()
            flags |= self._blocks[-1][1] & _HIDDEN
            self._blocks.append((tag, flags, len(self._inline), attributes))
        elif attributes.endswith("/") and (tag in _SKIPPED_CONTENT_TAGS or "-" in tag):
            return
        else:
            if tag in _NON_NESTING_TAGS and self._n_open[tag]:
                self._close(tag)
            skip_content = (
                tag in _SKIPPED_CONTENT_TAGS or flags & _ADVERT_FLAGS == _ADVERT_FLAGS
            )
            flags |= _HIDDEN if skip_content else _LINK if tag == "a" else 0
            self._inline.append((tag, flags | self._inline[-1][1]))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        close_innermost = (
            self._close_inline if _get_tag_family(tag) is None else self._close_block
        )
        while close_innermost() != tag:
            pass

    def _close_inline(self) -> str:
        tag, _ = self._inline.pop()
        self._n_open[tag] -= 1
        return tag

    def _close_block(self) -> str:
        self._end_run(fills_block=len(self._nodes) < len(self._blocks))
        tag, _, inline_depth, _ = self._blocks.pop()
        del self._nodes[len(self._blocks) :]
        while len(self._inline) > inline_depth:
            self._close_inline()
        self._n_open[tag] -= 1
        return tag

    def _end_run(self, fills_block: bool = False) -> None:
        """Flush buffered text to a leaf. If `fills_block`, the enclosing element is the leaf."""
        if not self._run:
            return
        fragments, self._run, forest = self._run, [], self._forest
        text = " ".join("".join([fragment for fragment, _ in fragments]).split())
        if not text:
            return
        for tag, flags, *_ in self._blocks[len(self._nodes) :]:
            if (
                self._nodes[-1] in self._captions
                and _get_tag_family(tag) in _CONTAINER_FAMILIES
            ):
                forest.hints[self._captions[self._nodes[-1]]] |= _COMMENT_FLAGS
                flags = _COMMENT_FLAGS
            self._nodes.append(
                forest.add_node(self._nodes[-1], _get_tag_family(tag), flags)
            )
        leaf = (
            self._nodes[-1] if fills_block else forest.add_node(self._nodes[-1], 0, 0)
        )
        forest.texts[leaf] = text
        for fragment, flags in fragments:
            if flags:
                share = min(len(fragment.strip()) / len(text), 1.0)
                forest.link_shares[leaf] += share if flags & _LINK else 0.0
                forest.hints[leaf] |= flags & BOILERPLATE_MASK if share > 0.5 else 0
        if forest.families[leaf] in _HEADING_FAMILIES:
            self._read_heading(leaf, text)

    def _read_heading(self, heading: int, text: str) -> None:
        """Record a comment section heading, or discard hints from ids derived from any other heading.

        Such ids name the section's topic, not the element's purpose.
        """
        parent = self._forest.parents[heading]
        title_match = _COMMENTS_ON_TITLE_PATTERN.fullmatch(text)
        if (
            _COMMENTS_CAPTION_PATTERN.fullmatch(text)
            or title_match
            and title_match[1].strip(_QUOTE_CHARS) in self._headings
        ):
            self._captions[parent] = heading
            return
        self._captions.pop(parent, None)
        self._headings.add(text.strip(_QUOTE_CHARS))
        for stack_index in (-1, -2) if heading == parent + 1 else (-1,):
            tag, flags, _, attributes = self._blocks[stack_index]
            if flags & BOILERPLATE_MASK:
                flags = _get_tag_flags(tag) | _get_attribute_flags(
                    attributes, _split_name_words(text)
                )
                self._forest.hints[self._nodes[stack_index]] = flags


def _get_tag_flags(tag: str) -> int:
    """Return a tag's hint flags, ignoring the vendor prefix of custom elements such as `amp-ad`."""
    return (
        _get_name_flags(tag.partition("-")[2]) if "-" in tag else _TAG_FLAGS.get(tag, 0)
    )


def _get_tag_family(tag: str) -> int | None:
    """Return a tag's family index, or None for an inline element.

    A custom element is treated as a div if its name is unambiguous boilerplate other than an advert.
    """
    is_custom_block = "-" in tag and _get_tag_flags(tag) & _ADVERT_FLAGS == OUTRIGHT
    return _FAMILY_BY_TAG.get("div" if is_custom_block else tag)


def _split_name_words(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _get_attribute_flags(attributes: str, heading_words: set[str] | None = None) -> int:
    flags = 0
    for raw_name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = raw_name.lower()
        if (
            heading_words
            and name == "id"
            and _split_name_words(value) - _NUMBERING_WORDS <= heading_words
        ):
            continue
        if name in _NAMING_ATTRIBUTES:
            for token in _MODIFIER_PATTERN.sub("", value).split():
                flags |= _get_name_flags(token)
        elif name == "aria-label":
            flags |= _get_name_flags(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= _HIDDEN
    return flags


def _get_name_flags(name: str) -> int:
    flags, all_words_known = 0, True
    for word in map(str.lower, _NAME_WORD_PATTERN.findall(name)):
        flags |= _NAME_HINTS.get(word, 0)
        all_words_known &= word in _NAME_HINTS
    return (
        flags | OUTRIGHT
        if flags and all_words_known and not flags & ~BOILERPLATE_MASK
        else flags
    )
