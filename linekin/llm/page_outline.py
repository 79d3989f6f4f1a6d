"""Parse a web page into text blocks and hashed DOM subtrees, and extract its article text."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Subtree kinds, inferred from markup alone. BOX is a short container with a class or id; FURNITURE is boilerplate.
PLAIN, BOX, TITLE, ARTICLE, MAIN, FURNITURE, PROSE = range(7)

# HTML tags grouped by their role in a page.
_TEXT_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split()
)
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure main ol section table tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Treat digits as part of a word so that generated names such as "c3ad9" do not match a keyword.
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")

_BOX_CHARS = 400
_MAX_LINK_DENSITY = 0.5
_MIN_ARTICLE_FRACTION = 0.2
_LABEL_CHARS = 20


class Subtree(NamedTuple):
    """An element spanning blocks ``[first, end)``. Its digest covers tags and text only."""

    digest: int
    kind: int
    first: int
    end: int


class Outline(NamedTuple):
    """A page's text ``blocks`` in document order, link character counts per block, and subtrees in post-order."""

    blocks: list[str]
    link_chars: list[int]
    subtrees: list[Subtree]


def parse_outline(html: str) -> Outline:
    """Parse a full page, tolerating unclosed and unmatched tags as browsers do."""
    parser = _OutlineParser()
    # HTMLParser raises on unknown marked sections (comments to a browser) and on overlong numeric character references.
    parser.feed(re.sub("&#[0-9]{100,}", "&#0", html.replace("<![", "<! [")))
    # Flush trailing text. close() would also emit a truncated tag or comment as text, in quadratic time.
    parser.feed("<br>")
    return parser.finish()


def extract_article_text(
    outline: Outline, template_digests: Container[int] = ()
) -> str:
    """Return the article text after removing boilerplate and subtrees that match ``template_digests``."""
    removal_deltas = [0] * (len(outline.blocks) + 1)
    for tree in outline.subtrees:
        if tree.kind == FURNITURE or tree.digest in template_digests:
            removal_deltas[tree.first] += 1
            removal_deltas[tree.end] -= 1
    sizes = [
        0 if removed else len(block)
        for block, removed in zip(outline.blocks, accumulate(removal_deltas))
    ]
    titles = [
        tree.first
        for tree in outline.subtrees
        if tree.kind == TITLE and sizes[tree.first]
    ]
    span = _find_marked_range(outline.subtrees, ARTICLE, sizes, titles)
    if not span:
        content_sizes = [
            size * (links <= _MAX_LINK_DENSITY * size)
            for size, links in zip(sizes, outline.link_chars)
        ]
        span = _find_marked_range(outline.subtrees, MAIN, content_sizes, titles)
        if not span:
            sizes = content_sizes
            span = _find_fallback_range(
                outline.subtrees, sizes, [n for n in titles if sizes[n]]
            )
    return "\n".join(outline.blocks[n] for n in span if sizes[n])


def hash_text(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], signed=True)


def _find_marked_range(
    subtrees: Sequence[Subtree], kind: int, sizes: list[int], titles: list[int]
) -> range:
    """Return the block range of the largest ``kind`` subtree, preferring titled ones. Skip short, untitled teasers."""
    offsets = [0, *accumulate(sizes)]
    titles = sorted(titles)
    best_range = range(0)
    best_score = False, _MIN_ARTICLE_FRACTION * offsets[-1]
    for tree in subtrees:
        if tree.kind == kind:
            has_title = bisect_left(titles, tree.first) < bisect_left(titles, tree.end)
            if (
                score := (has_title, offsets[tree.end] - offsets[tree.first])
            ) > best_score:
                best_range = range(tree.first, tree.end)
                best_score = score
    return best_range


def _find_fallback_range(
    subtrees: Sequence[Subtree], sizes: list[int], titles: list[int]
) -> range:
    """Return the full page range, excluding any short label outside the subtree containing all titles and prose."""
    offsets = [0, *accumulate(sizes)]
    prose = [
        tree
        for tree in subtrees
        if tree.kind in (TITLE, PROSE) and offsets[tree.first] < offsets[tree.end]
    ]
    if titles:
        first = min(tree.first for tree in prose)
        end = max(tree.end for tree in prose)
        size_threshold = max(
            offsets[-1] - _LABEL_CHARS, sum(sizes[title] for title in titles)
        )
        for tree in subtrees:
            if (
                tree.first <= first
                and end <= tree.end
                and offsets[tree.end] - offsets[tree.first] > size_threshold
            ):
                return range(tree.first, tree.end)
    return range(len(sizes))


@dataclass
class _Element:
    tag: str
    first: int
    chars_before: int
    names: set[str]
    unseen: bool
    parts: list[str] = field(default_factory=list)
    has_title: bool = False
    has_story: bool = False


class _OutlineParser(HTMLParser):
    """Maintains a stack of open block elements. Inline elements only matter if they are links or hide their text."""

    def __init__(self) -> None:
        super().__init__()
        self.outline = Outline([], [], [])
        self.stack = [_Element("", 0, 0, set(), False)]
        self.open_tags = Counter()
        self.pending = []
        self.pending_links = 0
        self.in_link = False
        self.chars, self.titled_furniture = 0, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        while tag in _BLOCK_TAGS and (
            self.stack[-1].tag == "p"
            or self.stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        self.in_link |= tag == "a"
        keywords, hidden = _parse_attributes(attrs)
        skip_text = (
            hidden
            or tag in _HIDDEN_TAGS
            or (tag in ("a", "ins", "span") and bool(keywords & _BOILERPLATE_KEYWORDS))
        )
        if tag not in _VOID_TAGS and (
            skip_text or tag in _BLOCK_TAGS or self.open_tags[tag]
        ):
            skip_text |= self.stack[-1].unseen
            self.stack.append(
                _Element(tag, len(self.outline.blocks), self.chars, keywords, skip_text)
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag not in _CONTAINER_TAGS
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.pending.append(data)
            self.pending_links += len(data.strip()) if self.in_link else 0

    def finish(self) -> Outline:
        while len(self.stack) > 1:
            self._pop()
        self._end_block()
        # A form or "with-sidebar" wrapper containing the title and most of the text is content, not boilerplate.
        for index, chars in self.titled_furniture:
            if 2 * chars > self.chars:
                self.outline.subtrees[index] = self.outline.subtrees[index]._replace(
                    kind=PLAIN
                )
        return self.outline

    def _end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            self.outline.blocks.append(text)
            self.outline.link_chars.append(self.pending_links)
            self.stack[-1].parts.append(text)
            self.chars += len(text)
        self.pending, self.pending_links = [], 0

    def _pop(self) -> str:
        if self.stack[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self.stack.pop()
        end = len(self.outline.blocks)
        self.open_tags[element.tag] -= 1
        if end > element.first and not element.unseen:
            element.has_title |= element.tag == "h1"
            element.has_story |= element.tag == "main" or (
                element.tag == "article" and element.has_title
            )
            digest = hash_text("\n".join([element.tag, *element.parts]))
            kind = self._kind(element)
            if kind == FURNITURE and element.has_title and element.tag != "header":
                self.titled_furniture.append(
                    (len(self.outline.subtrees), self.chars - element.chars_before)
                )
            self.outline.subtrees.append(Subtree(digest, kind, element.first, end))
            parent = self.stack[-1]
            parent.parts.append(str(digest))
            parent.has_title |= element.has_title
            parent.has_story |= element.has_story
        return element.tag

    def _kind(self, element: _Element) -> int:
        boilerplate_hints = (element.names & _BOILERPLATE_KEYWORDS) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if element.has_title and (
            self.open_tags["article"]
            or self.open_tags["main"]
            or element.names & _ARTICLE_KEYWORDS
        ):
            boilerplate_hints.discard("header")
        if boilerplate_hints and not element.has_story and element.tag != "body":
            return FURNITURE
        is_box = (
            element.names
            and element.tag in _CONTAINER_TAGS
            and self.chars - element.chars_before <= _BOX_CHARS
        )
        default_kind = (
            BOX
            if is_box and not element.has_title
            else PROSE if element.tag in _TEXT_TAGS else PLAIN
        )
        return {"h1": TITLE, "article": ARTICLE, "main": MAIN}.get(
            element.tag, default_kind
        )


def _parse_attributes(attrs: list[tuple[str, str | None]]) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    keywords, hidden = set(), False
    for name, value in attrs:
        if name in ("class", "id", "role"):
            keywords.update(
                word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(value or "")
            )
        elif name == "hidden" or (
            name == "style" and re.search(r"display\s*:\s*none", value or "")
        ):
            hidden = True
    return keywords, hidden
