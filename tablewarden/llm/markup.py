"""Parse an HTML page into text blocks and hashes of the element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Void elements have no end tag, ignored elements have no readable text, and block elements start a new text block.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)
CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure html main ol section summary table ul".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# Prose elements that are part of a list, table or figure.
ITEM_TAGS = set("caption dd dt figcaption li td th tr".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate or as article content.
ADVERT_NAMES = set(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | set(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply share "
    "sidebar social subscribe widget".split()
)
ARTICLE_NAMES = {"article", "articlebody", "main"}

# Names with these prefixes, such as "has-sidebar" or "tag-social", describe the page rather than the element.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches raw text elements, comments, tags, declarations and text. Unterminated tokens extend to the end of the page.
TOKEN_PATTERN = re.compile(
    r"""<(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <!(?=--).*?(?:--!?>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?|/\Z""")


class _ElementTraits(NamedTuple):
    """Element properties derived from its start tag."""

    role: str = "box"
    marks: frozenset[str] = frozenset()
    unread: bool = False
    link: bool = False
    article: bool = False
    self_closing: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int
    parts: list[str]
    role: str = "box"
    unread: bool = False
    linked: bool = False
    in_article: bool = False
    marked: bool = False
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    children: dict[tuple[str, str], list[dict]] = field(default_factory=dict)


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> tuple[str, _ElementTraits]:
    """Return the element's classes and traits. Cached because a site's pages repeat the same few tags."""
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    markers = {tag} & BOILERPLATE_TAGS | BOILERPLATE_NAMES.intersection(
        re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", labels))
    )
    is_hidden = "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_inline_advert = tag not in BLOCK_TAGS and not ADVERT_NAMES.isdisjoint(markers)
    return attrs.get("class", ""), _ElementTraits(
        role="prose" if tag in PROSE_TAGS and not labels.strip() else "box",
        marks=frozenset(() if tag in ("html", "body") else markers),
        unread=tag in IGNORED_TAGS or is_hidden or is_inline_advert,
        link=tag == "a" and "href" in attrs,
        article=tag in ARTICLE_NAMES or not ARTICLE_NAMES.isdisjoint(labels.split()),
        self_closing="" in attrs,
    )


class PageOutline:
    """A page's text ``blocks`` in document order and its ``subtrees``, each spanning blocks ``[first, end)``.

    A subtree's hash covers its tags, classes and text, but not its position in the DOM. Its role is ``prose``
    for a plain paragraph, heading, item or cell, ``frame`` if its markup or link density indicates
    boilerplate, and ``box`` otherwise. Missing and unmatched end tags are tolerated.

    Its ``place`` is ``item`` for part of a list, table or quotation, ``article`` for a paragraph directly
    inside an ``<article>``, ``flow`` for any other paragraph, and ``apart`` for a container that is not in a
    series of paragraphs. Its parent spans blocks ``[parent_first, parent_end)``.
    """

    def __init__(self, html: str):
        self.blocks: list[dict] = []
        self.subtrees: list[dict] = []
        self._named_frames: list[dict] = []
        self._open = [_Element("", 0, [])]
        self._depths = Counter()
        self._boxes = self._open[:]
        self._text = []
        self._link_chars = 0
        for _, closing, tag, attributes, text in TOKEN_PATTERN.findall(html):
            if text:
                self._add_text(text)
            elif closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        while len(self._open) > 1:
            self._end_element()
        self._end_block()
        self._place_children(self._open[0])
        self._flag_frame()
        if all(block["frame"] for block in self.blocks):
            self._unwrap_article()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self._boxes[-1].tag == "p" or self._boxes[
                -1
            ].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                if self._open[-1].unread and not self._boxes[-1].unread:
                    break
                self._end_tag(self._boxes[-1].tag)
        parent = self._open[-1]
        if (tag in BLOCK_TAGS or tag in ("br", "hr")) and not parent.unread:
            self._end_block()
        if tag in VOID_TAGS:
            return

        classes, traits = _parse_start_tag(tag, attributes)
        if traits.self_closing:
            return
        has_boilerplate_marker = bool(
            traits.marks - {"header"} if parent.in_article else traits.marks
        )
        is_article = traits.article and not has_boilerplate_marker
        element = _Element(
            tag,
            len(self.blocks),
            parts=[tag, classes],
            role=traits.role,
            unread=parent.unread or traits.unread,
            linked=parent.linked or traits.link,
            in_article=parent.in_article or is_article,
            marked=has_boilerplate_marker,
            holds_article=is_article
            and tag != "article"
            or tag == "h1"
            and parent.in_article,
        )
        self._open.append(element)
        self._depths[tag] += 1
        if tag in BLOCK_TAGS:
            self._boxes.append(element)

    def _end_tag(self, tag: str) -> None:
        if (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or tag == "a"
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            while self._depths[tag] and self._end_element() != tag:
                pass

    def _add_text(self, text: str) -> None:
        if not self._open[-1].unread:
            self._text.append(unescape(text))
            if self._open[-1].linked:
                self._link_chars += len(self._text[-1].strip())

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            container = self._boxes[-1]
            container.parts.append(text)
            container.chars += len(text)
            container.link_chars += self._link_chars
            self.blocks.append(
                {
                    "text": text,
                    "in_article": self._open[-1].in_article,
                    "headline": container.tag == "h1",
                }
            )
        self._text, self._link_chars = [], 0

    def _flag_frame(self) -> None:
        """Set each block's ``frame`` flag to whether it is inside a boilerplate subtree."""
        end_by_start = {
            tree["first"]: tree["end"]
            for tree in self.subtrees
            if tree["role"] == "frame"
        }
        boilerplate_end = 0
        for index, block in enumerate(self.blocks):
            boilerplate_end = max(boilerplate_end, end_by_start.get(index, 0))
            block["frame"] = index < boilerplate_end

    def _unwrap_article(self) -> None:
        """Treat wrappers like "sidebar-layout" around the first article as containers when all blocks are boilerplate."""
        article_start = next(
            (index for index, block in enumerate(self.blocks) if block["in_article"]),
            -1,
        )
        for tree in self._named_frames:
            if tree["first"] <= article_start < tree["end"]:
                tree["role"] = "box"
        self._flag_frame()

    def _end_element(self) -> str:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS:
            if not element.unread:
                self._end_block()
            self._boxes.pop()
            if element.chars:
                self._place_children(element)
                self._report(element, self._boxes[-1])
        self._depths[self._open.pop().tag] -= 1
        return element.tag

    def _place_children(self, parent: _Element) -> None:
        for (tag, _), siblings in parent.children.items():
            is_paragraph_like = (
                tag in PROSE_TAGS
                or sum(tree["end"] - tree["first"] == 1 for tree in siblings) > 2
            )
            for tree in siblings:
                if tag in ITEM_TAGS or tag in PROSE_TAGS and parent.tag in PROSE_TAGS:
                    placement = "item"
                elif is_paragraph_like:
                    placement = "article" if parent.tag == "article" else "flow"
                else:
                    placement = "apart"
                tree.update(
                    place=placement,
                    parent_first=parent.first_block,
                    parent_end=len(self.blocks),
                )

    def _report(self, element: _Element, parent: _Element) -> None:
        digest = xxh64_intdigest("\0".join(element.parts).encode(errors="replace")) >> 1
        has_high_link_density = (
            element.role == "box" and element.link_chars > 0.7 * element.chars
        )
        role = (
            "frame"
            if (element.marked or has_high_link_density) and not element.holds_article
            else element.role
        )
        self.subtrees.append(
            {
                "hash": digest,
                "role": role,
                "first": element.first_block,
                "end": len(self.blocks),
            }
        )
        if (
            element.marked
            and element.tag not in BOILERPLATE_TAGS
            and not element.in_article
        ):
            self._named_frames.append(self.subtrees[-1])
        parent.children.setdefault((element.tag, element.parts[1]), []).append(
            self.subtrees[-1]
        )
        parent.parts.append(str(digest))
        parent.holds_article |= element.holds_article
        parent.chars += element.chars
        parent.link_chars += element.link_chars * (role != "frame")
